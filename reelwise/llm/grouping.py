"""Round-robin partitioning of equally sized, numbered groups across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

MAX_TASKS = 100_000


def group_round_robin(
    df: DataFrame, num_groups: int, *subgroup_cols: str
) -> GroupedData:
    """Group by the zero-based ``group`` column, assigning groups to tasks round-robin.

    Hash partitioning would give some tasks several groups and others none, and adaptive query
    execution would coalesce groups that are small in bytes but expensive to process.
    ``subgroup_cols`` split a group further within its task.
    """
    num_tasks = min(num_groups, MAX_TASKS)
    assigned = df.withColumn("task", (F.col("group") % num_tasks).cast("int"))
    return assigned.repartitionById(num_tasks, "task").groupBy(
        "task", "group", *subgroup_cols
    )
