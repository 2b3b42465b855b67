"""Map schema columns to CSV field positions using the header row."""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Header aliases for schema columns. The schema name also matches; case and underscores are ignored.
HEADER_NAMES = {"user_id": "userId", "movie_id": "movieId", "rated_at": "timestamp"}
OPTIONAL_COLUMNS = ("rated_at", "genres")


class HeaderError(ValueError):
    """Raised when a header is missing a required column or contains a duplicate column."""


def locate_columns(
    header: str, schema: StructType, source_file: str
) -> tuple[int, list[int | None]]:
    """Return the header's field count and each ``schema`` column's index (None if absent)."""
    header_names = [
        _normalize_column_name(name)
        for name in next(csv.reader([header.replace("\r", "")]), [])
    ]
    field_indices = []
    for column in schema.names:
        alias = HEADER_NAMES.get(column, column)
        matches = [
            index
            for index, name in enumerate(header_names)
            if name in (_normalize_column_name(column), _normalize_column_name(alias))
        ]
        if len(matches) > 1 or not (matches or column in OPTIONAL_COLUMNS):
            raise HeaderError(
                f"{source_file} needs exactly one column {alias}, but begins {header[:200]!r}"
            )
        field_indices.append(matches[0] if matches else None)
    return len(header_names), field_indices


def file_name(url_col: str) -> Column:
    """Extract the URL-decoded file name from a column of file URLs."""
    return F.expr(
        f"url_decode(replace(substring_index({url_col}, '/', -1), '+', '%2B'))"
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r'[\s"_\ufeff]', "", name).lower()
