"""Parse CSV files stored in a string column, one file per row.

Spark's CSV reader cannot trace a record to its line in the source file, and it pads or repairs
malformed lines. This module numbers every line and either parses it strictly or rejects it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from tallyhouse.functions.text import equals_ignoring_case, is_blank, matches_fully
from tallyhouse.operators.columns import LEADING_BYTE_ORDER_MARK

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Matches a field and its trailing comma in a valid line. The capture group omits enclosing quotes.
_FIELD_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'


def split_numbered_lines(
    files: DataFrame, text_column: str, header: Sequence[str]
) -> DataFrame:
    """Explode each file's text into rows with `line_number`, `line` and `reason` columns.

    `reason` holds the rejection reason, or null for a valid line. A file that is empty or has an
    invalid header produces a single rejected row. Empty lines and repeated headers are skipped
    but still count towards line numbers. Multiline fields are not supported.
    """
    file_columns = [name for name in files.columns if name != text_column]
    text = col(text_column)
    line = col("line")
    file_reason = col("file_reason")

    def is_header(candidate: Column) -> Column:
        return equals_ignoring_case(candidate, ",".join(header))

    first_line = regexp_replace(
        substring_index(text, "\n", 1), LEADING_BYTE_ORDER_MARK, ""
    )
    file_error = when(is_blank(text), "empty_file").when(
        ~is_header(first_line), "bad_header"
    )
    line_error = (
        when(matches_fully(line, f"{_FIELD}(?:,{_FIELD}){{{len(header) - 1}}}"), None)
        .when(matches_fully(line, f"{_FIELD}(?:,{_FIELD})*+"), "wrong_field_count")
        .otherwise("stray_quote")
    )
    lines = when(file_reason.isNull(), split(text, "\n")).otherwise(array(first_line))
    is_data_line = (col("index") > 0) & (line != "") & ~is_header(line)
    return (
        files.withColumn(text_column, replace(text, lit("\r\n"), lit("\n")))
        .withColumn("file_reason", file_error)
        .select(*file_columns, file_reason, posexplode(lines).alias("index", "line"))
        .filter(file_reason.isNotNull() | is_data_line)
        # Repartition by line so that a very large file is not parsed by a single task.
        .repartition(*file_columns, "index")
        .select(
            *file_columns,
            (col("index") + 1).alias("line_number"),
            line,
            coalesce(file_reason, line_error).alias("reason"),
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines from the output of `split_numbered_lines`."""
    return lines.filter(col("reason").isNotNull())


def records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the valid lines from `split_numbered_lines` into string columns.

    Empty fields become null, whether quoted or not.
    """
    fields = regexp_extract_all(concat("line", lit(",")), lit(_FIELD_CONTENT))
    escaped_quote = lit('""')
    quote = lit('"')
    empty = lit("")
    parsed_columns = {
        name: replace(nullif(get("fields", index), empty), escaped_quote, quote)
        for index, name in enumerate(columns)
    }
    return (
        lines.filter(col("reason").isNull())
        .withColumn("fields", fields)
        .withColumns(parsed_columns)
        .drop("line", "reason", "fields")
    )
