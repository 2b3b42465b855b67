"""Small synthetic tables that cover edge cases in the input data."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelwise.sources import schemas

GUEST_USER_ID = 1
BASE_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)

# Some IDs are negative, and some collide when truncated to 32 bits.
USER_IDS = [-3, 0, *range(2, 32), 2**32 + 2, 2**40 + 3]
MOVIE_IDS = [*range(10, 38), -1, 0, 2**32 + 10, 2**50]
UNLISTED, UNRATED = 99, 98

VALID_RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]
INVALID_RATING_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 5.5]

# Synthetic CSV lines, deliberately corrupted for the tests.
RATING_LINES = [
    '" 007 ", 10 ,"4.50",\r',
    "2,10,5,9999999999",
    "2,10,5,9999999999",
    "999999999999999999,10,0.5,0",
    "2,77,3.0,1",
    "2,11,0,1",
    "2,11,-1.5,1",
    "2,11,5.01,1",
    None,
    "",
    "\r",
    "userId,movieId,rating,timestamp",
    "﻿2,10,4.0,1",
    "2,10,4.0",
    "2,10,4,5,1",
    "2;10;4.0;1",
    "2,10,NaN,1",
    "2,10,4.,1",
    "2,10,.5,1",
    "2,10,4e0,1",
    "2,10,+4,1",
    "2 2,10,4,1",
    '2,1"0,4,1',
    "2,\t10,4,1",
    "-2,10,4,1",
    "٢,10,4,1",
    "1234567890123456789,10,4,1",
    "2,10,4,12345678901",
    "2,10,4," + "1" * 50_000,
]
MOVIE_LINES = [
    '10,"Cellar, The (1999)",Drama\r',
    '"11","The ""Quoted"" One",""',
    " 012 , padded ,Back\\slash",
    '13,Keeps "its" quotes,',
    "13,,Later line wins",
    '14,"",Two returns\r\r',
    '500,"' + 'long "" ' * 10_000 + '",New',
    '15,"Unclosed,Drama',
    '15,"Stray"quote,Drama',
    "15,Too,Many,Fields",
    "15,Too few",
    "x15,Word,Drama",
    "movieId,title,genres",
    "",
    None,
]


def write_tables(directory: Path, **tables: Sequence[Sequence]) -> str:
    """Write each list of rows as a Parquet table named after its keyword; return the directory."""
    for name, rows in tables.items():
        write_parquet_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    """Write one Parquet file with the schema of ``table_name``."""
    schema = to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    ratings = _make_ratings(rng)
    feed = _make_rating_feed(rng)
    requester_ids = [*USER_IDS, GUEST_USER_ID, GUEST_USER_ID, GUEST_USER_ID, None, 777]
    list_sizes = [None, -1, 0, 1, 2, 3, 4, 7, 8, 20, 300]
    return {
        "ratings": ratings,
        "movies": _make_movies(),
        "rating_feed": feed,
        "rating_lines": _make_line_rows(
            a=RATING_LINES,
            b=[f"{u},{m},{rating},1" for u, m, rating, _ in ratings],
            header_only=[],
        ),
        "movie_lines": _make_line_rows(
            a=MOVIE_LINES, b=[f"{m},Film {m},Drama" for m in range(16, 36)]
        ),
        "user_factors": _vectors(
            rng, [*USER_IDS[::2], *USER_IDS[1:20:2], GUEST_USER_ID, 888]
        ),
        "movie_factors": _vectors(
            rng, [*MOVIE_IDS[:20], *MOVIE_IDS[24:], UNLISTED, UNRATED]
        ),
        "score_requests": _make_score_requests(rng, feed),
        "list_requests": [
            (request_id, rng.choice(requester_ids), rng.choice(list_sizes), BASE_TIME)
            for request_id in range(80)
        ]
        + [(80, GUEST_USER_ID, 2**31 - 1, BASE_TIME), (81, None, 2**31 - 1, BASE_TIME)],
    }


def _make_movies() -> list[tuple]:
    titles = {
        10: None,
        11: "",
        12: ' Café, "the" \\ ',
        13: "Twin",
        14: "Twin",
        15: "a\nb",
    }
    return [
        (movie, titles.get(movie, f"Film {movie}"), None if movie == 12 else "Drama")
        for movie in (*MOVIE_IDS, UNRATED, 90, 91)
    ]


def _random_timestamp(rng: random.Random) -> datetime | None:
    days = rng.choice([None, -20_000, -400, 0, 0, 1, 2, 5])
    return (
        None
        if days is None
        else BASE_TIME + timedelta(days=days, seconds=rng.choice([-1, 0]))
    )


def _random_movie_id(rng: random.Random) -> int:
    return rng.choices(MOVIE_IDS, [1 / rank for rank in range(1, len(MOVIE_IDS) + 1)])[
        0
    ]


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = [
        (user, _random_movie_id(rng), rng.choice(VALID_RATING_VALUES))
        for user in USER_IDS
        for _ in range(rng.choice([1, 2, 3, 8, 13, 24]))
    ]
    rows += [
        (GUEST_USER_ID, rng.choice(MOVIE_IDS[:12]), rng.choice(VALID_RATING_VALUES[5:]))
        for _ in range(150)
    ]
    rows += [(GUEST_USER_ID, 10, 4.0)] * 40
    rows += [(user, 10, rating) for user, rating in ((40, 2.0), (41, 2.0), (42, 4.0))]
    rows += [(43, 90, 3.3), (44, 91, 1e-12), (44, 91, 1e-12), (45, UNLISTED, 3.0)]
    rows += [(4, movie, 3.0) for movie in (*MOVIE_IDS, UNLISTED)]
    rows += [(2, 11, rating) for rating in INVALID_RATING_VALUES] + [(46, UNRATED, 0.0)]
    rows += [(None, 10, 4.0), (2, None, 4.0), (None, None, None)]
    rng.shuffle(rows)
    return [(*row, _random_timestamp(rng)) for row in rows]


def _make_rating_feed(rng: random.Random) -> list[tuple]:
    users = [*USER_IDS[:16], *[GUEST_USER_ID] * 10, 50, 51, None]
    events = [
        (
            event_id,
            rng.choice(users),
            (
                rng.choice([None, UNLISTED, 555])
                if event_id % 15 == 0
                else _random_movie_id(rng)
            ),
            rng.choice([*VALID_RATING_VALUES * 3, 0.0, 0.0, *INVALID_RATING_VALUES]),
            _random_timestamp(rng),
            BASE_TIME + timedelta(days=rng.randrange(4)),
        )
        for event_id in range(300)
    ]
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _make_score_requests(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    """Build requests at and near both bounds of the week before an event, plus unrelated ones."""
    lead_times = [-TICK, timedelta(0), timedelta(days=1), WEEK, WEEK + TICK]
    requests = [
        (u, m, (ts or BASE_TIME) - rng.choice(lead_times))
        for _, u, m, _, ts, _ in feed[:250]
    ]
    requests += [
        (rng.choice([*USER_IDS, 43]), rng.choice(MOVIE_IDS), BASE_TIME)
        for _ in range(40)
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    """Build factor rows with duplicate and zero vectors, quantized so that many scores tie."""
    vectors = [[rng.choice([0, 0, 0.25, 0.5, 1]) for _ in range(30)] for _ in ids]
    vectors[3] = vectors[7] = [0.0] * 30
    vectors[8:16] = [vectors[0]] * 8
    return list(zip(ids, vectors))


def _make_line_rows(**texts_by_file: list[str | None]) -> list[tuple]:
    lines = [
        (f"{name}.csv", line_no, text)
        for name, texts in texts_by_file.items()
        for line_no, text in enumerate(["﻿header", *texts], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
