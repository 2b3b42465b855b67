"""Error metrics for rating predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An absolute error above this many stars counts as significant.
SIGNIFICANT_ERROR_THRESHOLD = 1.5

OUTCOME_COUNT_METRICS = ("false_positives", "false_negatives", "true_positives")
ERROR_REPORT_METRICS = (
    "n_predictions",
    "sum_error",
    "mae",
    "rmse",
    "significant_errors",
    *OUTCOME_COUNT_METRICS,
    "accuracy",
)


def abs_error(prediction_col: str = "prediction") -> Column:
    """Return the absolute error between ``prediction_col`` and ``rating``."""
    return F.abs(F.col(prediction_col) - F.col("rating"))


def classify_prediction(prediction_col: str = "prediction") -> Column:
    """Label as ``true_positive`` (close), ``false_positive`` (high) or ``false_negative`` (low)."""
    error = F.col(prediction_col) - F.col("rating")
    return (
        F.when(F.abs(error) <= SIGNIFICANT_ERROR_THRESHOLD, "true_positive")
        .when(error > 0, "false_positive")
        .when(error < 0, "false_negative")
    )


def error_metric(
    name: str, prediction_col: str = "prediction", weight: str = "1"
) -> Column:
    """Return the aggregate for metric ``name``, comparing ``prediction_col`` with ``rating``.

    Rows are weighted by ``weight``. Rows with a null prediction count only toward ``n_rows`` and
    ``n_dropped``. With no predictions, ``mae`` and ``rmse`` are null and the other metrics are 0.
    """
    error = f"({prediction_col} - rating)"

    def weighted_count_if(condition: str) -> str:
        return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"

    n_predictions = weighted_count_if(f"{prediction_col} IS NOT NULL")
    n_accurate = weighted_count_if(f"abs({error}) <= {SIGNIFICANT_ERROR_THRESHOLD}")
    sum_abs_error = f"sum({weight} * abs({error}))"
    sum_squared_error = f"sum({weight} * {error} * {error})"
    metric_exprs = {
        "n_rows": weighted_count_if("true"),
        "n_predictions": n_predictions,
        "n_dropped": weighted_count_if(f"{prediction_col} IS NULL"),
        "sum_error": f"coalesce({sum_abs_error}, 0)",
        "sum_squared_error": f"coalesce({sum_squared_error}, 0)",
        "mae": f"try_divide({sum_abs_error}, {n_predictions})",
        "rmse": f"sqrt(try_divide({sum_squared_error}, {n_predictions}))",
        "significant_errors": weighted_count_if(
            f"abs({error}) > {SIGNIFICANT_ERROR_THRESHOLD}"
        ),
        "false_positives": weighted_count_if(
            f"{error} > {SIGNIFICANT_ERROR_THRESHOLD}"
        ),
        "false_negatives": weighted_count_if(
            f"{error} < -{SIGNIFICANT_ERROR_THRESHOLD}"
        ),
        "true_positives": n_accurate,
        "accuracy": f"coalesce(try_divide({n_accurate}, {n_predictions}), 0)",
    }
    return F.expr(metric_exprs[name])


def error_metrics(*names: str, weight: str = "1") -> list[Column]:
    """Return an ``error_metric`` on the ``prediction`` column per name, aliased to that name."""
    return [error_metric(name, weight=weight).alias(name) for name in names]
