"""Helpers for parsing and building semi-structured JSON documents using ``VARIANT`` columns.

Unlike a fixed schema, a variant preserves unknown keys and distinguishes JSON null from a missing key.
SQL null represents a malformed document or a missing value. Paths use dot notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import join_sorted, first_matching_name
from leadflow.session import prepare

WHITESPACE_ONLY_PATTERN = r"\A[ \t\r\n]*+\z"
LEADING_SCALAR_PATTERN = r"\A[ \t\r\n]*+(true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_SCORE_PATTERN = r"\A(?:100|0?[0-9]{1,2})\z"
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340
_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def read_json(text: Column) -> Column:
    """Parse the first JSON value in a string, ignoring trailing content. Blank input parses as JSON null.

    Duplicate keys require a session configured by :func:`leadflow.session.prepare`.
    """
    # Spark's parser rejects blank input and bare scalars immediately followed by other text.
    scalar = F.when(text.rlike(WHITESPACE_ONLY_PATTERN), "null").otherwise(
        F.regexp_extract(text, LEADING_SCALAR_PATTERN, 1)
    )
    return F.coalesce(F.try_parse_json(text), F.try_parse_json(scalar))


def extract_embedded_object(text: Column | str) -> Column:
    """Parse the JSON object starting at the first opening brace, e.g. inside a code fence or after prose.

    Truncated JSON is never completed, since that would fabricate content.
    """
    return F.try_parse_json(F.regexp_extract(text, r"(?s)\{.*", 0))


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, repair: bool = False
) -> DataFrame:
    """Add a variant column by parsing ``text`` once per row. With ``repair``, fall back to an embedded object."""
    prepare(df.sparkSession)
    document = read_json(text)
    return with_pushdown_barrier(
        df,
        col_name,
        F.coalesce(document, extract_embedded_object(text)) if repair else document,
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so downstream filters do not recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push a filter below the generator that produces the column.
    """
    return df.withColumn(col_name, F.explode_outer(F.array(value)))


def _get(value: Column | str, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, f"$.{path}" if path else "$", target_type)


def get_variant(value: Column | str, path: str) -> Column:
    """Return the value at ``path`` as a variant."""
    return _get(value, path, "variant")


def has_key(value: Column | str, path: str) -> Column:
    """Check whether ``path`` exists, even if its value is JSON null."""
    return F.isnotnull(get_variant(value, path))


def is_object(value: Column | str, path: str = "") -> Column:
    return F.isnotnull(_get(value, path, "struct<>"))


def entries(value: Column | str, path: str = "") -> Column:
    """Return a JSON object as a map of variants, or null for other types."""
    return _get(value, path, "map<string,variant>")


def get_array(value: Column | str, path: str = "") -> Column:
    """Return a JSON array as an array of variants, or null for other types."""
    return _get(value, path, "array<variant>")


def get_string(value: Column | str, path: str = "") -> Column:
    """Return the value of a JSON string, or null for other types."""
    # Every JSON value casts to a string, but only a string casts to binary.
    return _get(value, path, "binary").cast("string")


def is_string(value: Column | str, path: str = "") -> Column:
    return F.isnotnull(_get(value, path, "binary"))


def is_string_array(value: Column | str, path: str = "") -> Column:
    """Check whether the value is a possibly empty array containing only strings."""
    return F.forall(
        get_array(value, path), lambda element: is_string(element)
    ).eqNullSafe(True)


def get_string_array(value: Column | str, path: str = "") -> Column:
    """Return the string elements of a JSON array in order, or null if the value is not an array."""
    return F.array_compact(
        F.transform(get_array(value, path), lambda element: get_string(element))
    )


def scalar_to_string(value: Column) -> Column:
    """Convert a JSON scalar to a string, with numbers in their shortest plain notation. Return null otherwise."""
    data_type = F.schema_of_variant(value)
    plain_number = F.call_function(
        "format_number", _get(value, "", "double"), F.lit(_PLAIN_NUMBER_FORMAT)
    )
    is_scalar = ~data_type.rlike(r"\A(?:OBJECT|ARRAY)")
    return F.when(data_type == "DOUBLE", plain_number).when(
        is_scalar, _get(value, "", "string")
    )


def parse_score(value: Column | str, path: str = "") -> Column:
    """Parse a 0-100 score from a JSON integer or a string of up to three digits. Return null if invalid."""
    digits = _get(value, path, "string")
    is_valid = F.schema_of_variant(get_variant(value, path)).isin(
        "STRING", "BIGINT"
    ) & digits.rlike(_SCORE_PATTERN)
    return F.when(is_valid, digits.try_cast("int"))


def json_type(value: Column) -> Column:
    """Return the type name: ``object``, ``array``, ``string``, ``boolean``, ``null``, ``number`` or ``broken``."""
    return first_matching_name(
        {
            "broken": value.isNull(),
            "string": is_string(value),
            "object": is_object(value),
            "array": get_array(value).isNotNull(),
            "null": F.is_variant_null(value),
            "boolean": F.schema_of_variant(value) == "BOOLEAN",
        },
        otherwise="number",
    )


def format_object_keys(value: Column | str) -> Column:
    """Return an object's keys as a sorted, comma-separated string, or null for other types."""
    return join_sorted(F.map_keys(entries(value)))


def to_json_string(value: Column | str) -> Column:
    """Serialise a variant, struct, map or array to JSON, including null fields."""
    return F.to_json(value, _JSON_OPTIONS)


def build_json_object(**fields: Column) -> Column:
    """Build a JSON object string containing exactly the given fields."""
    return to_json_string(
        F.struct(*[value.alias(key) for key, value in fields.items()])
    )


def set_string_field(value: Column | str, key: str, text: Column) -> Column:
    """Add or replace a top-level string field and return the object as JSON, preserving all other fields."""
    other_fields = F.map_filter(entries(value), lambda k, _: k != key)
    return to_json_string(
        F.map_concat(other_fields, F.create_map(F.lit(key), text.cast("variant")))
    )
