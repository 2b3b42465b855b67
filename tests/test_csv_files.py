"""Test that header-based CSV parsing accounts for every record. Malformed lines are synthetic."""

from datetime import datetime, timezone

import pytest

from reelwise.plans import loading, preparing
from reelwise.sources import csv_lines, schemas
from reelwise.sources.headers import HeaderError
from reelwise.sources.literals import literal_table
from tests.comparing import assert_same_rows, to_rows

EPOCH_PLUS_ONE_MINUTE = datetime(1970, 1, 1, 0, 1, tzinfo=timezone.utc)
CSV_FILES = {
    "ratings.csv/no time.csv": "\ufeffuserId,movieId,rating\r\n1,10,4.0\r\n1,11,3.0,60\r\n",
    "ratings.csv/swapped [2].csv": 'movieId,userId,"Rating",timestamp\n10,2,2.5,60\n12,2,1,\n',
    "ratings.csv/wide.csv": (
        'source,rating,user_id,movie_id\n"a,b",5,3,11\nc,7,3,11\nd,x,3,11\ne,1,,11\n'
    ),
    "movies.csv/a.csv": 'title,movieId\nOld,10\n"  Comma, ""quote"" \\",11\nNameless,\n',
    "movies.csv/b.csv": 'movieId,genres,title\n10,Drama,"Two\nlines"\nten,Drama,Word\n',
}


def write_files(directory, contents_by_path):
    for path, text in contents_by_path.items():
        (directory / path).parent.mkdir(exist_ok=True)
        (directory / path).write_bytes(text.encode())
    return str(directory)


def test_imports_mixed_schemas_and_quarantines_rejected_records(spark, tmp_path, out):
    imported_df = loading.import_csv_by_header(
        spark, write_files(tmp_path, CSV_FILES), out
    )
    expected = [
        (1, 10, 4.0, None, "Two\nlines", "Drama"),
        (2, 10, 2.5, EPOCH_PLUS_ONE_MINUTE, "Two\nlines", "Drama"),
        (3, 11, 5.0, None, '  Comma, "quote" \\', None),
    ]
    assert_same_rows(to_rows(imported_df), expected)
    assert_same_rows(
        to_rows(
            spark.read.parquet(f"{out}/rejected_ratings").select(
                "file_name", "record", "reason"
            )
        ),
        [
            ("no time.csv", "1,11,3.0,60", "malformed"),
            ("swapped [2].csv", None, "unlisted_movie"),
            ("wide.csv", None, "out_of_range"),
            ("wide.csv", "d,x,3,11", "malformed"),
            ("wide.csv", None, "missing_id"),
        ],
    )
    assert_same_rows(
        to_rows(spark.read.parquet(f"{out}/rejected_movies").select("title", "reason")),
        [("Old", "superseded"), ("Nameless", "missing_id"), (None, "malformed")],
    )


def test_line_loader_parses_each_file_by_its_header(spark, tmp_path, out):
    lines_df = loading.load_ratings_csv(spark, write_files(tmp_path, CSV_FILES), out)
    assert_same_rows(
        to_rows(lines_df.where("status = 'ok'").select(*schemas.RATINGS.names)),
        [
            (1, 10, 4.0, None),
            (2, 10, 2.5, EPOCH_PLUS_ONE_MINUTE),
            (2, 12, 1.0, None),
            (3, 11, 5.0, None),
        ],
    )
    rejected_df = spark.read.parquet(f"{out}/rejected_rating_lines").select("line_text")
    assert sorted(to_rows(rejected_df)) == [
        ("1,11,3.0,60\r",),
        ("c,7,3,11",),
        ("d,x,3,11",),
        ("e,1,,11",),
    ]


def test_quality_report_accounts_for_every_record(spark, tmp_path, out):
    report_df = preparing.ratings_quality_report(
        spark, write_files(tmp_path, CSV_FILES), out
    )
    counts = dict(to_rows(report_df.where("n_rows > 0").select("finding", "n_rows")))
    assert counts == {
        "first_rating": 3,
        "unlisted_movie": 1,
        "out_of_range": 1,
        "missing_id": 1,
    }
    assert spark.read.parquet(f"{out}/unreadable_ratings").count() == 2


@pytest.mark.parametrize(
    "job", [loading.import_csv_by_header, loading.load_ratings_csv]
)
@pytest.mark.parametrize(
    "header", ["userId,stars,movieId", "1,10,4.0", "userId,movieId,rating,rating"]
)
def test_invalid_header_raises_error_with_file_name(spark, tmp_path, job, header):
    data_dir = write_files(
        tmp_path, CSV_FILES | {"ratings.csv/odd one.csv": f"{header}\n1,2,3\n"}
    )
    with pytest.raises(HeaderError, match="odd one.csv"):
        job(spark, data_dir)


def test_training_and_loading_use_separate_parsing_rules(spark):
    def get_valid_movie_ids(parse, lines, rules):
        rows = [
            (line_id, "file", line_id + 2, text) for line_id, text in enumerate(lines)
        ]
        parsed_df = parse(literal_table(spark, rows, schemas.LINES.toDDL()), rules)
        return sorted(
            movie for movie, in to_rows(csv_lines.get_valid_rows(parsed_df, "movie_id"))
        )

    movies = ['11,B,"G"\r\r', ' "12" ,C,G', '" 13 ",D,G\r', '"14,E,G']
    ratings = ["1\r,10,3.0,1", '"1", 11 ,3.0,1\r\r']
    assert get_valid_movie_ids(
        csv_lines.parse_movies, movies, csv_lines.TRAINING_RULES
    ) == [11, 12, 13]
    assert get_valid_movie_ids(
        csv_lines.parse_movies, movies, csv_lines.LOADING_RULES
    ) == [13]
    assert get_valid_movie_ids(
        csv_lines.parse_ratings, ratings, csv_lines.TRAINING_RULES
    ) == [11]
    assert get_valid_movie_ids(
        csv_lines.parse_ratings, ratings, csv_lines.LOADING_RULES
    ) == [10, 11]
