"""Strict line-by-line parsing of CSV files with headers, using an explicit schema.

The input is a table of raw lines (``schemas.LINES``). Spark's CSV reader repairs stray quotes and
accepts ``NaN`` or ``1e3`` as numbers. This parser requires each line to match its format in full
and keeps the raw text of invalid lines, so that no data is silently coerced or dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from reelwise.functions.ratings import is_rating_in_range
from reelwise.operators.ranking import running_total
from reelwise.sources import schemas
from reelwise.sources.headers import file_name, locate_columns
from reelwise.sources.workspace import materialize

OK = "ok"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
SUPERSEDED = "superseded"

_ID_PATTERN = "[0-9]{1,18}"
_RATING_FIELD_PATTERNS = (
    _ID_PATTERN,
    _ID_PATTERN,
    r"-?[0-9]++(?:\.[0-9]++)?",
    "[0-9]{0,10}",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long titles.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'


@dataclass(frozen=True)
class LineParsingRules:
    """Regexes for line endings and movie IDs, and the padding characters allowed around numbers."""

    line_end: str
    padding: str
    movie_id: str


# Loading treats carriage returns in ratings as padding; a movie ID must be a valid CSV field.
LOADING_RULES = LineParsingRules(
    line_end=r"\r\z",
    padding=' "\r',
    movie_id=rf' *+{_ID_PATTERN} *+|" *+{_ID_PATTERN} *+"',
)
# Training allows carriage returns only at line ends, and also strips extra quotes from movie IDs.
TRAINING_RULES = LineParsingRules(
    line_end=r"(?<!\r)\r++\z",
    padding=' "',
    movie_id=rf'(?!")[ "]*+{_ID_PATTERN}[ "]*+|"(?: |"")*+{_ID_PATTERN}(?: |"")*+" *+',
)


def parse_ratings(
    lines: DataFrame, rules: LineParsingRules = LOADING_RULES
) -> DataFrame:
    """Parse each non-header line, adding ``status`` and the ``schemas.RATINGS`` columns.

    The status is ``ok``, ``out_of_range`` or ``malformed``; malformed lines have null values. The
    result is materialized so that lines are parsed only once.
    """
    text = _extract_record(lines, rules)
    padding = f"[{rules.padding}]*+"
    pattern = ",".join(f"{padding}{field}{padding}" for field in _RATING_FIELD_PATTERNS)
    values = F.split(F.translate(text, rules.padding, ""), ",")
    fields = F.when(text.rlike(rf"\A{pattern}\z"), values)
    status = (
        F.when(F.col("user_id").isNull(), MALFORMED)
        .when(is_rating_in_range(), OK)
        .otherwise(OUT_OF_RANGE)
    )
    parsed = _cast_to_schema(lines, fields, schemas.RATINGS).withColumn(
        "status", status
    )
    text_if_rejected = F.when(F.col("status") != OK, F.col("line_text"))
    return materialize(parsed.withColumn("line_text", text_if_rejected))


def parse_movies(
    lines: DataFrame, rules: LineParsingRules = LOADING_RULES
) -> DataFrame:
    """Parse each non-header line, adding ``status`` and the ``schemas.MOVIES`` columns.

    The last line for each movie is marked ``ok`` and earlier duplicates ``superseded``;
    ``malformed`` lines have null values.
    """
    text = _extract_record(lines, rules)
    pattern = rf"\A({rules.movie_id}),{_CSV_FIELD_PATTERN},{_CSV_FIELD_PATTERN}\z"
    movie_id, *text_fields = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    values = F.array(F.translate(movie_id, ' "', ""), *map(_unquote, text_fields))
    fields = F.when(text.rlike(pattern), values)
    parsed = materialize(_cast_to_schema(lines, fields, schemas.MOVIES))
    last_lines = parsed.groupBy("movie_id").agg(F.max("line_id").alias("line_id"))
    last_lines = last_lines.select("line_id", F.lit(True).alias("is_last"))
    status = (
        F.when(F.col("movie_id").isNull(), MALFORMED)
        .when(F.col("is_last"), OK)
        .otherwise(SUPERSEDED)
    )
    return (
        parsed.join(last_lines, "line_id", "left")
        .withColumn("status", status)
        .drop("is_last")
    )


def get_valid_rows(parsed: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the lines that passed validation."""
    return parsed.where(F.col("status") == OK).select(*columns)


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their source location, raw text and status."""
    is_rejected = F.col("status").isin(MALFORMED, OUT_OF_RANGE)
    return parsed.where(is_rejected).select(*schemas.LINES.names, "status")


def read_lines(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read text files into a table of raw lines, numbered in file name order.

    Large files are read in splits. Lines are numbered within each split and offset by the line
    counts of the preceding splits, so only one row per split needs to be sorted.

    If ``schema`` is given, its columns are matched by name to each file's header, and ``record``
    holds each line's fields in schema order. Raises ``HeaderError`` if a required one is missing.
    """
    raw_lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = raw_lines.groupBy("file", "piece").agg(
        F.count("*").alias("size"),
        F.min("serial").alias("first_serial"),
        F.min_by("line_text", "serial").alias("first_line"),
    )
    file_window = "OVER (PARTITION BY file ORDER BY piece)"
    offsets = running_total(
        split_stats, [], ["file", "piece"], F.col("size")
    ).selectExpr(
        "file",
        "piece",
        f"first(first_line) {file_window} AS header",
        "running_total - size + 1 - first_serial AS id_shift",
        f"sum(size) {file_window} - size + 1 - first_serial AS no_shift",
    )
    offsets = materialize(offsets.withColumn("file_name", file_name("file")))
    lines = raw_lines.join(offsets, ["file", "piece"]).withColumns(
        {"line_id": F.expr("serial + id_shift"), "line_no": F.expr("serial + no_shift")}
    )
    if schema is None:
        return lines.select(*schemas.LINES.names)
    record = F.lit(None).cast("string")
    for header, sample_file in (
        offsets.groupBy("header").agg(F.min("file_name")).collect()
    ):
        reordered = _reorder_fields(*locate_columns(header, schema, sample_file))
        record = F.when(F.col("header") == header, reordered).otherwise(record)
    return lines.select(*schemas.LINES.names, record.alias("record"))


def _reorder_fields(num_fields: int, field_indices: list[int | None]) -> Column:
    """Rebuild a line from the fields at ``field_indices``, leaving missing fields empty.

    If reordering is needed, lines without exactly ``num_fields`` fields become null.
    """
    if field_indices == list(range(num_fields)):
        return F.col("line_text")
    text = F.regexp_replace("line_text", TRAINING_RULES.line_end, "")
    pattern = r"\A{}\z".format(",".join([_CSV_FIELD_PATTERN] * num_fields))
    replacement = ",".join(
        "" if index is None else f"${index + 1}" for index in field_indices
    )
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def _extract_record(lines: DataFrame, rules: LineParsingRules) -> Column:
    text_col = "record" if "record" in lines.columns else "line_text"
    return F.regexp_replace(text_col, rules.line_end, "")


def _cast_to_schema(lines: DataFrame, fields: Column, schema: StructType) -> DataFrame:
    """Drop header lines and cast the string array ``fields`` to the columns of ``schema``."""
    columns = {}
    for index, column in enumerate(schema):
        text = F.nullif(F.col("fields")[index], F.lit(""))
        is_timestamp = isinstance(column.dataType, TimestampType)
        columns[column.name] = (
            F.timestamp_seconds(text.cast("long"))
            if is_timestamp
            else text.cast(column.dataType)
        )
    data_lines = lines.where("line_no != 1")
    return (
        data_lines.withColumn("fields", fields)
        .withColumns(columns)
        .drop("fields", "record")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
