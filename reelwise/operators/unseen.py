"""Select each user's top unseen items from a global ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.operators import ranking
from reelwise.sources.workspace import materialize


def top_unseen_items(users: DataFrame, items: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the top ``wanted`` items that each user has not seen.

    Items are ranked by all their columns, ascending from left to right. ``seen`` has two columns:
    the key of ``users`` and the key of ``items``. The result has the columns of both, plus
    ``place``. A user who has seen s items needs only the first ``wanted`` + s candidates, so the
    cost scales with history size rather than with users times items.
    """
    user_key, item_key = seen.columns
    users = materialize(users)
    history = seen.join(users, user_key, "left_semi").distinct()
    depths = users.join(history.groupBy(user_key).count(), user_key, "left").selectExpr(
        *users.columns, "wanted + coalesce(count, 0L) AS depth"
    )
    max_list_size, max_depth = (
        depths.agg(F.max("wanted"), F.max("depth")).fillna(0).first()
    )
    if max_depth <= ranking.HOT_GROUP_ROWS:
        ranked = ranking.first_n_rows(items, max_depth)
    else:
        items = materialize(items)
        ranked = ranking.add_row_numbers(items, [], place=items.columns)
        depths = depths.withColumn("depth", F.least("depth", F.lit(items.count())))
    candidates = ranking.repeat_rows(depths, "depth", "place").join(ranked, "place")
    unseen = candidates.join(history, [user_key, item_key], "left_anti")
    return ranking.top_n(unseen, [user_key], ["place"], max_list_size).where(
        "place <= wanted"
    )
