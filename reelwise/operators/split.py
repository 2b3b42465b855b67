"""Train/test split that halves each user's ratings, with the extra one in train for odd counts."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.ratings import USER_MOVIE_KEY
from reelwise.operators import ranking
from reelwise.operators.catalog import filter_to_catalog
from reelwise.operators.joins import prepare_skew_join_lookup
from reelwise.operators.tallies import collapse_duplicate_ratings
from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import materialize

SEED = 42
TRAIN, TEST = "train", "test"

_MAX_USERS_IN_ERROR = 20


class UnbalancedSplitError(ValueError):
    """Raised when a user's train and test counts differ by more than one rating."""


@dataclass(frozen=True)
class Split:
    """Tallies of ``user_id, movie_id, rating, copies``, each with its ``half``."""

    tallies: DataFrame

    def half(self, name: str) -> DataFrame:
        """Return the rating counts of the named half."""
        return self.tallies.where(F.col("half") == name).drop("half")

    @property
    def train(self) -> DataFrame:
        """The rating counts used for training."""
        return self.half(TRAIN)

    @property
    def test(self) -> DataFrame:
        """The rating counts used for evaluation."""
        return self.half(TEST)

    def stored(self) -> Split:
        """Return a materialized copy of the split, for jobs that read it several times."""
        return Split(materialize(self.tallies))


def balanced_split(
    ratings: DataFrame, seed: int = SEED, catalog: DataFrame | None = None
) -> Split:
    """Order each user's movies by a seeded hash and assign the first half of the ratings to train.

    The result is independent of the order and partitioning of ``ratings``. Regular users are
    aggregated and sorted after a single shuffle; skewed users are aggregated before any shuffle.
    If ``catalog`` is given, only its movies are kept, and each rating is looked up in it once.
    """
    digest = F.md5(F.concat_ws("|", F.lit(seed), *USER_MOVIE_KEY))
    window_args = (["user_id"], [digest, "rating"], F.col("copies"))
    regular, skewed = ranking.split_skewed_groups(ratings, ["user_id"])
    if catalog is not None:
        regular = filter_to_catalog(regular, catalog)
        skewed = None if skewed is None else filter_to_catalog(skewed, catalog)
    totals = ranking.windowed_total(
        collapse_duplicate_ratings(regular.repartition("user_id")), *window_args
    )
    if skewed is not None:
        # Slicing by the hash's hex prefix gives evenly sized slices, several per task.
        prefix_length = 2 + int(
            math.log(get_shuffle_partitions(ratings.sparkSession), 16)
        )
        slices = F.substring(digest, 1, prefix_length)
        totals = totals.unionByName(
            ranking.sliced_total(
                collapse_duplicate_ratings(skewed), *window_args, slices
            )
        )

    train_overflow = "running_total - (group_total + 1) div 2"
    with_test_counts = totals.withColumn(
        "n_test", F.expr(f"least(copies, greatest({train_overflow}, 0))")
    )
    unpivot_expr = (
        f"stack(2, '{TRAIN}', copies - n_test, '{TEST}', n_test) AS (half, copies)"
    )
    return Split(
        with_test_counts.selectExpr(*USER_MOVIE_KEY, "rating", unpivot_expr).where(
            "copies > 0"
        )
    )


def assign_split(ratings: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``half``, ordering each user's ratings by a seeded hash of their unique ``key``."""
    order = [F.xxhash64(F.lit(seed), key), key]
    totals = ranking.running_total(ratings, ["user_id"], order, F.lit(1))
    is_train = F.expr("running_total <= (group_total + 1) div 2")
    return totals.select(
        *ratings.columns, F.when(is_train, TRAIN).otherwise(TEST).alias("half")
    )


def assign_split_incrementally(
    new_ratings: DataFrame, prior_counts: DataFrame, order: ranking.Order
) -> DataFrame:
    """Alternate ``new_ratings`` between train and test, resuming from ``prior_counts.n_ratings``.

    Adds ``half`` and the user's running totals ``n_train`` and ``n_test``, including that row.
    """
    numbered = ranking.add_row_numbers(new_ratings, ["user_id"], place=order)
    total = "(coalesce(n_ratings, 0) + place)"
    return numbered.join(
        prepare_skew_join_lookup(prior_counts), "user_id", "left"
    ).selectExpr(
        *new_ratings.columns,
        f"if({total} % 2 = 1, '{TRAIN}', '{TEST}') AS half",
        f"({total} + 1) div 2 AS n_train",
        f"{total} div 2 AS n_test",
    )


def compute_split_balance(split: Split) -> DataFrame:
    """Count each user's train and test ratings and flag whether they are ``balanced``."""
    counts = split.tallies.groupBy("user_id").agg(
        F.expr(f"sum(if(half = '{TRAIN}', copies, 0)) AS n_train"),
        F.expr(f"sum(if(half = '{TEST}', copies, 0)) AS n_test"),
    )
    return counts.selectExpr(
        "*", "n_train - n_test AS difference", "abs(n_train - n_test) <= 1 AS balanced"
    )


def require_balanced(balance: DataFrame) -> None:
    """Raise ``UnbalancedSplitError``, listing the first unbalanced users, if there are any.

    ``balance`` is the output of ``compute_split_balance``.
    """
    unbalanced = balance.where("NOT balanced")
    sample_rows = unbalanced.orderBy("user_id").head(_MAX_USERS_IN_ERROR)
    if sample_rows:
        users = (
            f"{row.user_id} ({row.n_train} train, {row.n_test} test)"
            for row in sample_rows
        )
        raise UnbalancedSplitError(
            f"{unbalanced.count()} unbalanced users, beginning with: {', '.join(users)}"
        )
