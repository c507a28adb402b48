"""Read labelled text from CSV files with one record per line.

Fields are comma-delimited and may be double-quoted. Inside quotes, commas are literal and a
backslash escapes a quote or a backslash. Missing and empty fields are null, extra fields are
ignored, and whitespace is preserved. Lines are parsed independently, so a malformed line cannot
affect other records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from termlens.functions.expressions import let
from termlens.operators.partitioning import lookup_join
from termlens.sources.lines import read_lines, read_numbered_lines
from termlens.storage import checkpoint

HEADER = ("label", "text")

_QUOTED_TEXT = r'(?:[^"\\]++|\\.)*+'
_FIELD_AND_COMMA = rf'(?s)((?:"{_QUOTED_TEXT}")?+[^,]*+),'


def parse_labelled_csv(lines: DataFrame, header: Sequence[str] = HEADER) -> DataFrame:
    """Parse CSV lines into one string column per name in ``header``, which all files must share.

    Blank lines and header rows are skipped at any position, so files may be concatenated or split
    freely.
    """
    records = _filter_nonblank_lines(lines).filter(col("content") != ",".join(header))

    def build_record(fields: Column) -> Column:
        return struct(
            *(_parse_field(get(fields, i)).alias(name) for i, name in enumerate(header))
        )

    return records.select(
        inline(array(let(_split_fields(col("content")), build_record)))
    )


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines using each file's header, adding ``label``, ``text`` and ``outcome``.

    The header is a file's first non-blank line; blank lines and repeated headers are skipped. The
    outcome is ``bad_header`` if the header does not contain both columns exactly once, and
    otherwise ``no_label``, ``no_text`` or ``ok``.
    """
    lines = _filter_nonblank_lines(lines)
    # Find the header line numbers first, then fetch those lines, to avoid shuffling other text.
    header_line_nos = checkpoint(
        lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    )
    headers = (
        lookup_join(lines, header_line_nos, ["file_name", "line_no"], ["content"])
        .groupBy("file_name")
        .agg(F.min("content").alias("header"))
        .withColumn("names", transform(_split_fields(col("header")), _parse_field))
        .withColumns({f"{name}_at": _unique_column_index(name) for name in HEADER})
        .drop("names")
    )
    records = lookup_join(lines, checkpoint(headers), ["file_name"], ["line_no"])
    has_valid_header = col("label_at").isNotNull() & col("text_at").isNotNull()

    def build_record(fields: Column) -> Column:
        return struct(
            *(_parse_field(get(fields, f"{name}_at")).alias(name) for name in HEADER)
        )

    parsed = when(has_valid_header, let(_split_fields(col("content")), build_record))
    outcome = (
        when(~has_valid_header, "bad_header")
        .when(col("label").isNull(), "no_label")
        .when(col("text").isNull(), "no_text")
        .otherwise("ok")
    )
    return (
        records.filter("content != header")
        .select("*", inline(array(parsed)))
        .select("file_name", "line_no", *HEADER, outcome.alias("outcome"), "line")
    )


def read_labelled_csv(
    spark: SparkSession, path: str, header: Sequence[str] | None = None
) -> DataFrame:
    """Read ``label`` and ``text`` using each file's header, or all columns of a shared ``header``.

    Raises:
        ValueError: If a file has records but its header does not contain both columns exactly once.
    """
    if header is not None:
        return parse_labelled_csv(read_lines(spark, path), header)
    records = validate_csv_lines(read_numbered_lines(spark, path))
    if (
        invalid_file := records.filter("outcome = 'bad_header'")
        .select("file_name")
        .first()
    ):
        raise ValueError(
            f"the header of {invalid_file[0]} must name label and text exactly once"
        )
    return records.select(*HEADER)


def _filter_nonblank_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``content``, the line without its trailing carriage return."""
    raw = col("line")
    content = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
    return lines.filter(raw.rlike(r"\S")).withColumn("content", content)


def _split_fields(content: Column) -> Column:
    return regexp_extract_all(concat(content, lit(",")), lit(_FIELD_AND_COMMA))


def _parse_field(field: Column) -> Column:
    quoted_text = regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})', 1)
    unquoted = when(
        field.startswith('"'), regexp_replace(quoted_text, r'\\(["\\])', "$1")
    )
    return when(~field.isin("", '""'), unquoted.otherwise(field))


def _unique_column_index(name: str) -> Column:
    is_unique = size(F.filter("names", lambda col_name: col_name == name)) == 1
    return when(is_unique, array_position("names", name).cast("int") - 1)
