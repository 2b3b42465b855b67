"""Test exact deduplication against an in-memory reference that groups by normalised text."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelwise.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.corpora import edge_case_rows, documents, canonicalize_rows, split_words

ROWS = [
    (5, "ab c"),
    (4, "a bc"),
    (3, "abc"),
    (None, "ab\tc"),
    (6, "abd"),
    (7, "ab\u00a0c"),
    (8, "ABC"),
    (9, "é\U0001f600"),
    (10, "é \U0001f600"),
    *[(100 + i, "hot text" + " " * (i % 7)) for i in range(200)],
    *edge_case_rows(),
]


def reference_dedup(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for group in groups.values():
        canonical_row = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield from (
            (row[0], canonical_row[0], len(group), row == canonical_row)
            for row in group
        )


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    result = find_exact_duplicates(documents(spark, ROWS), digest=digest)
    actual = result.select("doc_id", "keep_id", "group_size", "kept").collect()
    assert canonicalize_rows(actual) == canonicalize_rows(reference_dedup(ROWS))


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = session.range(0, 9000, numPartitions=6)
    docs = ids_df.selectExpr("id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text")
    rows = (
        find_exact_duplicates(docs).withColumn("task", F.spark_partition_id()).collect()
    )
    partition_counts = Counter(
        row.task for row in rows if (row.keep_id, row.group_size) == (0, 3000)
    )
    assert (
        len(rows) == 9000
        and partition_counts.total() == 3000
        and max(partition_counts.values()) <= 1500
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
