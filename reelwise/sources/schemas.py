"""Explicit schemas for all input tables. Readers never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampType()
_VECTOR = ArrayType(FloatType())


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATINGS = _build_schema(user_id=_ID, movie_id=_ID, rating=DoubleType(), rated_at=_TIME)
MOVIES = _build_schema(movie_id=_ID, title=_TEXT, genres=_TEXT)
RATING_FEED = _build_schema(
    event_id=_ID,
    user_id=_ID,
    movie_id=_ID,
    rating=DoubleType(),
    rated_at=_TIME,
    received_at=_TIME,
)
LINES = _build_schema(line_id=_ID, file_name=_TEXT, line_no=LongType(), line_text=_TEXT)
USER_FACTORS = _build_schema(user_id=_ID, features=_VECTOR)
MOVIE_FACTORS = _build_schema(movie_id=_ID, features=_VECTOR)
SCORE_REQUESTS = _build_schema(
    request_id=_ID, user_id=_ID, movie_id=_ID, requested_at=_TIME
)
LIST_REQUESTS = _build_schema(
    request_id=_ID, user_id=_ID, list_size=IntegerType(), requested_at=_TIME
)

SCHEMAS_BY_TABLE = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_feed": RATING_FEED,
    "rating_lines": LINES,
    "movie_lines": LINES,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
    "score_requests": SCORE_REQUESTS,
    "list_requests": LIST_REQUESTS,
}
