"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re

from reelwise.sources.literals import literal_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row_key digest count score label start length ids seed salt size spans kept".split()


def split_words(text: str | None) -> list[str]:
    """Tokenize ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, vocabulary: int = 500) -> str:
    """Generate ``n_words`` random words of at least two syllables each."""
    syllables = "ka lo mi ne su ta re vé".split()
    word_ids = (rng.randrange(vocabulary) + 8 for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )


def documents(spark, rows, num_partitions: int = 3):
    """Build a (doc_id, text) DataFrame with extra all-null columns and conflicting column names."""
    df = literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    conflicting_cols = [f"'x' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return df.selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars", *conflicting_cols
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long text, edge-case ids and duplicates."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, random_text(rng, 30_000, 100_000)),
        (9005, "y" * 100_000),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9007, random_text(rng, 60)),
        (9007, random_text(rng, 60)),
        (None, random_text(rng, 60)),
        (None, None),
        (-(2**63), "naïve\u00a0café \U0001f600 漢字\x00 e\u0301\u2003 end\u0085"),
        (2**63 - 1, "one"),
    ]


def canonicalize_rows(rows) -> list[str]:
    """Return sorted row representations for order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)
