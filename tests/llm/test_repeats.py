"""Test both repeated-passage removal algorithms against a brute-force count of all windows."""

import random
from collections import defaultdict
from itertools import groupby

import pyarrow as pa
import pytest

from reelwise.llm.corpus import select_keyed_texts
from reelwise.llm.sparse_suffixes import remove_repeated_passages
from reelwise.llm.suffix_trees import PrefixPartitioner, remove_repeated_windows
from reelwise.sources.literals import literal_table
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    random_text,
    canonicalize_rows,
    split_words,
)


def repetitive_rows(window):
    rng = random.Random(window)
    shared_text = random_text(rng, window + 9)
    long_text = random_text(rng, 4 * window)
    window_text = random_text(rng, window)
    texts = [
        f"{random_text(rng, rng.randrange(40))} {shared_text}\n{random_text(rng, 9)}"
        for _ in range(30)
    ]
    for _ in range(12):
        start = rng.randrange(3 * window)
        excerpt = long_text.split()[start : start + window + rng.randrange(-2, window)]
        texts.append(" \t".join([random_text(rng, 5), *excerpt, random_text(rng, 5)]))
    texts += [
        window_text,
        window_text,
        window_text.upper(),
        window_text.rpartition(" ")[0],
        "ha " * (window + 1),
    ]
    texts += [
        "ho " * window,
        "a b c " * 3 * window,
        f"{random_text(rng, window + 3)} stop " * 4,
    ]
    texts += [random_text(rng, 150, vocabulary=2) for _ in range(6)]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def reference_repeat_search(rows, window):
    """Return two mappings from row to the word positions covered by repeated windows.

    The first includes all occurrences; the second excludes each window's first occurrence.
    """
    occurrences_by_window = defaultdict(list)
    for row, (_, text) in enumerate(rows):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            occurrences_by_window[tuple(words[start : start + window])].append(
                (rows[row], start)
            )
    repeated = defaultdict(set)
    later_repeats = defaultdict(set)
    for occurrences in (
        group for group in occurrences_by_window.values() if len(group) > 1
    ):
        for i, (row, start) in enumerate(occurrences):
            repeated[row].update(range(start, start + window))
            later_repeats[row].update(range(start, start + window) if i else ())
    return repeated, later_repeats


def to_ranges(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def remove_words_at(text, positions):
    return [
        word
        for position, word in enumerate(split_words(text))
        if position not in positions
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(35, 250_000), (9, 160), (1, 250_000)]
)
def test_suffix_trees_remove_every_repeated_window(spark, window, group_suffixes):
    rows = repetitive_rows(window)
    repeated, _ = reference_repeat_search(rows, window)
    expected = [
        (
            row[0],
            len(split_words(row[1])),
            len(removed),
            to_ranges(removed),
            " ".join(remove_words_at(row[1], removed)),
        )
        for row in rows
        for removed in [repeated[row]]
    ]
    result = remove_repeated_windows(
        documents(spark, rows), window, group_suffixes
    ).collect()
    actual = [
        (*row[:3], [tuple(span) for span in row.repeats], row.text) for row in result
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_partitioner_extends_prefixes_until_suffix_count_is_within_limit(spark):
    texts = ["a x", "a y", "b x", "b x", "b y", "b z", *["c x"] * 4]
    partitioner = PrefixPartitioner.of(
        literal_table(spark, zip(texts), "text string"), window=2, limit=3
    )
    prefixes, over_limit = partitioner.descend(partitioner.spell(pa.array(texts))[2])
    subtrees = defaultdict(list)
    for text, prefix in zip(texts[:6], prefixes):
        subtrees[prefix].append(text)
    assert list(subtrees.values()) == [["a x", "a y"], ["b x", "b x"], ["b y"], ["b z"]]
    assert over_limit.tolist() == [6, 7, 8, 9]


@pytest.mark.parametrize(
    ("window", "bucket_suffixes"), [(50, 10_000), (50, 96), (9, 128)]
)
def test_sparse_suffixes_find_every_repeat_and_keep_first_occurrence(
    spark, window, bucket_suffixes
):
    docs = documents(spark, repetitive_rows(window))
    keyed_df = select_keyed_texts(docs)
    keyed_df = keyed_df.orderBy(keyed_df.doc_id.asc_nulls_last(), "row_key")
    rows = [(row.doc_id, row.text) for row in keyed_df.collect()]
    repeated, later_repeats = reference_repeat_search(rows, window)
    expected = [
        (
            row[0],
            len(split_words(row[1])),
            len(repeated_positions),
            len(removed),
            to_ranges(repeated_positions),
            remove_words_at(row[1], removed),
        )
        for row in rows
        for repeated_positions, removed in [(repeated[row], later_repeats[row])]
    ]
    result = remove_repeated_passages(docs, window, bucket_suffixes).collect()
    actual = [
        (*row[:4], [tuple(span) for span in row.repeats], split_words(row.text))
        for row in result
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(expected)


def test_passage_removal_preserves_other_whitespace(spark):
    rows = [
        (1, "a b c d\n"),
        (2, " x\ty\n\na b  c d\nz\n"),
        (3, "w a b c d "),
        (4, "\tclean  text"),
    ]
    result = remove_repeated_passages(documents(spark, rows, 1), min_words=4)
    assert {row.doc_id: row.text for row in result.collect()} == {
        1: "a b c d\n",
        2: " x\ty\n\nz\n",
        3: "w ",
        4: "\tclean  text",
    }


@pytest.mark.parametrize(
    "operator", [remove_repeated_windows, remove_repeated_passages]
)
def test_empty_input_returns_no_repeats(spark, operator):
    assert operator(documents(spark, [])).collect() == []
