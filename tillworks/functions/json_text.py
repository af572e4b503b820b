"""Read and update fields of schemaless JSON objects stored as Spark variants."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    get_json_object,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    parse_json,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillworks.functions.text import matches

# Maps Spark type name prefixes to the non-numeric JSON types.
_JSON_TYPES = {
    "STR": "string",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}

# Captures the text before the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
# Variants store numbers with an exponent or too many digits as doubles, which may lose precision.
_MAYBE_INEXACT_PATTERN = "[0-9][eE]|[0-9.]{38}"


def field(record: Column, name: str, data_type: str = "variant") -> Column:
    """Extract a top-level field as ``data_type``, or null if missing, null or not castable."""
    return try_variant_get(record, f"$.{name}", data_type)


def variant_to_map(record: Column) -> Column:
    """Return a map of top-level field names to their variant values."""
    return record.cast("map<string,variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, object, array, boolean or null."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    type_name = try_element_at(type_map, substring(schema_of_variant(value), 1, 3))
    return coalesce(type_name, when(value.isNotNull(), "number"))


def get_field_as_string(raw_json: Column, record: Column, name: str) -> Column:
    """Extract a field of ``record``, returning strings unchanged and other values as JSON text.

    Variants render 1.50 as 1.5, so numbers other than plain integers are read from ``raw_json``.
    """
    text = field(record, name, "string")
    data_type = schema_of_variant(field(record, name))
    may_be_number = substring(text, 1, 1).isin(*"-0123456789I")
    may_be_reformatted = matches(data_type, "DOUBLE|DECIMAL.*") | (text == "0")
    raw_value = get_json_object(quote_json_numbers(raw_json), f"$.{name}")
    return when(may_be_number & may_be_reformatted, raw_value).otherwise(text)


def is_string(record: Column, name: str) -> Column:
    """Check whether a field is a JSON string."""
    return schema_of_variant(field(record, name)) == "STRING"


def is_string_or_number(record: Column, name: str, text: Column) -> Column:
    """Check whether a field, whose string value is ``text``, is a JSON string or number.

    The type lookup is expensive, so it runs only if ``text`` could be an object, array or boolean.
    """
    return ~substring(text, 1, 1).isin("{", "[", "t", "f") | is_string(record, name)


def set_json_fields(
    raw_json: Column, record: Column, fields: Mapping[str, Column]
) -> Column:
    """Add or overwrite ``fields`` in ``record`` (parsed ``raw_json``) and return single-line JSON.

    Other fields are preserved, including nulls, nested values and numbers of any size. A null record
    is treated as empty. Numbers are temporarily encoded as prefixed strings if rounding is possible.
    """
    prefix = concat(F.hex(xxhash64(raw_json)), lit(":"))
    quoted_json = _serialize_with_fields(
        try_parse_json(quote_json_numbers(raw_json, prefix)), fields
    )
    lossless_json = regexp_replace(
        quoted_json, concat(lit('"'), prefix, lit('([^"]*)"')), lit("$1")
    )
    default_json = _serialize_with_fields(
        coalesce(record, parse_json(lit("{}"))), fields
    )
    return when(
        record.isNotNull() & raw_json.rlike(_MAYBE_INEXACT_PATTERN), lossless_json
    ).otherwise(default_json)


def _serialize_with_fields(record: Column, fields: Mapping[str, Column]) -> Column:
    unchanged_fields = map_filter(
        variant_to_map(record), lambda name, _: ~name.isin(*fields)
    )
    new_fields = map_from_arrays(
        lit(list(fields)), array(*(value.cast("variant") for value in fields.values()))
    )
    return to_json(map_concat(unchanged_fields, new_fields))


def quote_json_numbers(raw_json: Column, prefix: Column | str = "") -> Column:
    """Convert each number in well-formed JSON to a string that starts with ``prefix``."""
    replacement = concat(lit('$1"'), lit(prefix), lit('$2"'))
    return regexp_replace(raw_json, lit(_NEXT_NUMBER_PATTERN), replacement)
