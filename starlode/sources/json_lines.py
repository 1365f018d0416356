"""Strict parsing of JSON lines against a declared schema.

Spark's JSON reader is permissive: it coerces numbers to strings and ignores anything after the
first object on a line. This parser marks a line ``malformed`` unless it is exactly one object,
and ``bad_field`` if any declared field is missing or has the wrong JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlode.sources.lines import STATUS_OK, ParsedLines, read_lines

Schema = Mapping[str, str]

# Accepts integers of any size and casts them to double. Use where precision loss is acceptable.
ANY_INTEGER = "integer"

REVIEW_FIELDS = {
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "useful": "bigint",
    "text": "string",
}
REVIEW_PROFILE_FIELDS = {**REVIEW_FIELDS, "useful": ANY_INTEGER}
REVIEW_RATING_FIELDS = {"user_id": "string", "business_id": "string", "stars": "double"}
REVIEW_STARS_FIELDS = {"business_id": "string", "stars": "double"}
BUSINESS_FIELDS = {"business_id": "string", "state": "string"}

# JSON types accepted for each column type, as regexes matched against schema_of_variant.
_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def _validate_and_cast(
    value: Column, name: str, data_type: str
) -> tuple[Column, Column]:
    """Return whether a field's value matches ``data_type``, and the value cast to that type."""
    if data_type != ANY_INTEGER:
        is_valid = F.schema_of_variant(value).rlike(_TYPE_PATTERNS[data_type])
        return is_valid, F.try_variant_get(value, "$", data_type)
    # A variant cannot distinguish a huge integer from a decimal, so reparse these rare lines.
    is_number, number = _validate_and_cast(value, name, "double")
    is_bigint, _ = _validate_and_cast(value, name, "bigint")
    token = F.from_json("line", f"`{name}` string", _STRICT_JSON_OPTIONS)[name]
    return F.when(is_bigint, True).when(is_number, token.rlike(r"\A-?[0-9]+\z")), number


def parse_json(lines: DataFrame, fields: Schema) -> DataFrame:
    """Parse the ``line`` column, adding ``status`` and one typed column per field."""
    # Wrap the line in an array, followed by a sentinel element containing the line's hash. The
    # parser reaches the sentinel only if the line is one complete value with no trailing content.
    sentinel = F.xxhash64("line").cast("string")
    wrapped = F.concat(F.lit("["), "line", F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    fields_ddl = "".join(f"`{name}` variant, " for name in fields)
    elements = F.from_json(
        wrapped, f"array<struct<{fields_ddl}_seal string>>", _STRICT_JSON_OPTIONS
    )

    record = F.get("_elements", 0)
    is_object = record.isNotNull() & F.get("_elements", 1)["_seal"].eqNullSafe(sentinel)
    status = F.when(~is_object, "malformed")
    value_columns = []
    for name, data_type in fields.items():
        is_valid, value = _validate_and_cast(record[name], name, data_type)
        status = status.when(~is_valid.eqNullSafe(True), "bad_field")
        value_columns.append(value.alias(name))
    return lines.withColumn("_elements", elements).select(
        *lines.columns, status.otherwise(STATUS_OK).alias("status"), *value_columns
    )


def read_json_lines(
    spark: SparkSession, path: str, fields: Schema, table_path: str | None = None
) -> ParsedLines:
    """Read JSON lines; fields outside the schema are ignored."""
    return read_lines(spark, path, partial(parse_json, fields=fields), table_path)
