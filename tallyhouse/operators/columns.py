"""Column name normalization and schema validation."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.errors import ColumnMismatchError

# Matches a byte-order mark, or its mojibake form when UTF-8 is decoded as Latin-1.
LEADING_BYTE_ORDER_MARK = r"^(?:\ufeff|ï»¿)"


def normalize_headers(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Strip byte-order marks from the column names, then rename those in `column_mapping`.

    Header matching ignores case, spaces and underscores.
    """
    new_names = {
        _header_lookup_key(header): name for header, name in column_mapping.items()
    }
    headers = [re.sub(LEADING_BYTE_ORDER_MARK, "", header) for header in df.columns]
    return df.toDF(
        *(new_names.get(_header_lookup_key(header), header) for header in headers)
    )


def require_columns(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the columns in `schema` order, raising ColumnMismatchError if names or types differ."""
    expected = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected):
        raise ColumnMismatchError(
            f"{source} has the columns {df.dtypes}, not {expected}"
        )
    return df.select(*schema.names)


def _header_lookup_key(header: str) -> str:
    return re.sub("[ _]", "", header).lower()
