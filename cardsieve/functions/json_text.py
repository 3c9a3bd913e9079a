"""Validate and parse JSON documents stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnan,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
    xxhash64,
)

from cardsieve.functions.barrier import bind, evaluate_once
from cardsieve.functions.csv_text import parse_decimal_sql

# The value the parser returns for an unquoted NaN in a string field.
NAN_AS_TEXT = '"NaN"'

# Strict JSON, except for the unquoted NaN that Python writes for a diverged loss.
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object.

    ``from_json`` ignores anything after the first value and returns nulls for both malformed and empty
    objects. Parsing the text as the first element of a two-element array detects both cases. The second
    element is a sentinel containing the hash of the input, so the input cannot forge it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"_end":'), sentinel, lit("}]"))

    def has_object_and_sentinel(parsed: Column) -> Column:
        return get(parsed, 0).isNotNull() & get(parsed, 1)["_end"].eqNullSafe(sentinel)

    return bind(
        from_json(wrapped_json, "array<struct<_end: string>>", _OPTIONS),
        has_object_and_sentinel,
    )


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse a JSON object into a struct, or null if malformed. A type mismatch nulls only the affected field."""
    return evaluate_once(when(is_json_object(text), from_json(text, schema, _OPTIONS)))


def json_number(variant: Column) -> Column:
    """Extract a JSON number from a variant as a double. Strings, booleans and NaN become null."""
    data_type = schema_of_variant(variant)
    number = try_variant_get(variant, "$", "double")
    return when(~data_type.isin("STRING", "BOOLEAN") & ~isnan(number), number)


def cast_field_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string field to ``data_type``. Numbers may be quoted; integer casts truncate."""
    return (
        expr
        if data_type == "string"
        else f"try_cast({parse_decimal_sql(f'trim({expr})')} AS {data_type})"
    )
