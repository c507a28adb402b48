"""Read reviews from JSON Lines. Lines are parsed independently, so a bad one never fails a job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
)

from termlens.functions import json_values
from termlens.functions.text import is_blank, is_present
from termlens.profiles import REPORT
from termlens.sources.lines import read_lines
from termlens.storage import checkpoint

# Maps the JSON field names of an exported review to column names.
REVIEW_FIELDS = {
    "category": "category",
    "summary": "summary",
    "reviewText": "review_text",
}


def parse_json_strict(
    lines: DataFrame, fields: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Parse string-valued fields into columns, dropping lines that are not JSON objects."""
    record = json_values.string_fields("line", *fields)
    return _with_fields(lines, record, fields).filter("is_object").drop("is_object")


def parse_json(
    lines: DataFrame, fields: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Like ``parse_json_strict``, but keep non-string values as JSON text."""
    return parse_json_keep_invalid(lines, fields).filter("is_object").drop("is_object")


def parse_json_keep_invalid(
    lines: DataFrame, fields: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Like ``parse_json``, but keep invalid lines, with null fields and ``is_object`` false."""
    return _with_fields(lines, json_values.fields_as_text("line", *fields), fields)


def read_json_strict(
    spark: SparkSession, path: str, fields: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Read the string fields of JSON Lines files."""
    return parse_json_strict(read_lines(spark, path), fields).select(*fields.values())


def read_json(
    spark: SparkSession, path: str, fields: Mapping[str, str] = REVIEW_FIELDS
) -> DataFrame:
    """Read fields of JSON Lines files as nullable strings, regardless of their JSON type."""
    return parse_json(read_lines(spark, path), fields).select(*fields.values())


def validate_json_lines(lines: DataFrame) -> DataFrame:
    """Add the strictly parsed review fields and a validation ``outcome`` to every line.

    Rejected lines have the outcome ``blank``, ``malformed``, ``not_object`` or ``no_category``.
    Accepted reviews have the outcome ``no_text`` or ``ok``.
    """
    not_object = ~col("is_object")
    parsed = _with_fields(
        lines, json_values.string_fields("line", *REVIEW_FIELDS), REVIEW_FIELDS
    )
    outcome = (
        when(not_object & is_blank(col("line")), "blank")
        .when(not_object & ~json_values.is_json("line"), "malformed")
        .when(not_object, "not_object")
        .when(~is_present(col("category"), REPORT.label), "no_category")
        .when(is_blank(col("summary")) & is_blank(col("review_text")), "no_text")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome).drop("is_object")


def is_accepted() -> Column:
    """Return a predicate that matches lines that passed validation."""
    return col("outcome").isin("ok", "no_text")


def accepted_reviews(validated: DataFrame) -> DataFrame:
    """Return the reviews that passed validation, with their source file name and line number."""
    return validated.filter(is_accepted()).select(
        "file_name", "line_no", *REVIEW_FIELDS.values()
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number and rejection reason."""
    return validated.filter(~is_accepted()).select(
        "file_name", "line_no", "outcome", "line"
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Count JSON object lines by top-level field and JSON type.

    ``share`` is the fraction of all object lines. ``is_mixed`` flags fields with multiple non-null
    types, which would cause type mismatches when read with a fixed schema.
    """
    # The appended null counts the object line itself; non-object lines explode to zero rows.
    fields = concat(json_values.field_types("line"), array(lit(None)))
    counts = checkpoint(
        lines.select(inline(fields))
        .groupBy("field_name", "json_type")
        .agg(count("*").alias("n_lines"))
    )
    is_field = col("json_type").isNotNull()
    n_objects = counts.filter(~is_field).select(F.sum("n_lines")).scalar()
    n_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return counts.filter(is_field).withColumns(
        {"share": col("n_lines") / n_objects, "is_mixed": n_types > 1}
    )


def _with_fields(
    lines: DataFrame, record: Column, fields: Mapping[str, str]
) -> DataFrame:
    # Wrap the parse in a generator so Catalyst cannot inline it into every downstream filter.
    parsed = lines.withColumn("_record", explode(array(record)))
    columns = {column: col("_record")[field] for field, column in fields.items()}
    columns["is_object"] = col("_record").isNotNull()
    return parsed.withColumns(columns).drop("_record")
