"""Strict JSON parsing at nearly the speed of ``from_json``.

``from_json`` alone is too permissive for raw input: it coerces any value to a string, ignores
trailing content, and reports type mismatches as syntax errors. Spark's variant type distinguishes
these cases at about twice the cost. Every record is therefore parsed with ``from_json`` first and
reparsed as a variant only if the result is ambiguous.

Both parsers treat numbers longer than 1,000 digits, and other oversized elements, as syntax errors.
Rejected records that are long enough to contain such an element fall back to the Python parser.
All other records stay in the JVM.

The fields to extract are given as a *schema*: a dict for an object, a single-element list for an
array, and a `Leaf` for a single value. Missing fields and type mismatches become null.
"""

import json
import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.functions.columns import evaluate_once, is_finite
from orderlake.functions.json_text import JVM_MAX_SAFE_BYTES, RawNumber, parse_object
from orderlake.session import ship_library

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_CHECKSUM_FIELD = "_checksum"
# Matches an array, object, boolean or number that ``from_json`` has coerced to a string.
_AMBIGUOUS_STRING_PATTERN = r"\A([\[{]|(true|false|-?\d[\d.eE+-]*+|\"-?Infinity\")\z)"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.isNotNull(), "number")
    )


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is an unquoted 64-bit integer literal, else return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def _as_number(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def _as_text(value: Column) -> Column:
    # A direct cast would format 2.0 as 2, making it indistinguishable from an integer.
    has_fraction = F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE)")
    as_double = value.try_cast("double").cast("string")
    return F.when(has_fraction, as_double).otherwise(value.try_cast("string"))


def _convert_integer(value: object) -> int | None:
    is_integer = isinstance(value, RawNumber) and re.fullmatch(r"-?\d{1,19}", value)
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _convert_number(value: object) -> float | None:
    return float(value) if isinstance(value, RawNumber) else None


def _convert_string(value: object) -> str | None:
    return value.encode(errors="replace").decode() if type(value) is str else None


def _convert_text(value: object) -> str | None:
    if isinstance(value, str):
        return _convert_string(str(value))
    return None if value is None else _to_json_or_placeholder(value)


def _to_json_or_placeholder(value: object) -> str:
    """Serialize a short scalar to JSON. Other values become an empty placeholder of their type."""
    if isinstance(value, RawNumber):
        return str(value) if len(value) < JVM_MAX_SAFE_BYTES else "0e0"
    is_oversized = isinstance(value, str) and len(value) >= JVM_MAX_SAFE_BYTES
    return json.dumps(
        type(value)() if is_oversized or isinstance(value, list | dict) else value
    )


class Leaf(NamedTuple):
    """A leaf field's SQL type for ``from_json`` and its variant and Python converters."""

    sql_type: str
    from_variant: Callable[[Column], Column]
    from_parsed: Callable[[object], object]


INTEGER = Leaf("bigint", as_integer, _convert_integer)
NUMBER = Leaf("double", _as_number, _convert_number)
STRING = Leaf("string", _as_string, _convert_string)
# A string's content, or any other non-null value serialized as JSON.
TEXT = Leaf("string", _as_text, _convert_text)
# Any value as a variant, which distinguishes JSON null from a missing field. In oversized records,
# arrays, objects and long values keep only their type.
ANY = Leaf("variant", lambda value: value, _to_json_or_placeholder)

JsonSchema = Leaf | list | dict


def with_json_object(
    df: DataFrame, col_name: str, text: Column, schema: dict
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the struct column ``col_name``, in batch or streaming.

    The struct is null unless the text is exactly one JSON object.
    """
    element_type = _to_sql_type({**schema, _CHECKSUM_FIELD: INTEGER})
    first_pass = F.from_json(
        _wrap_with_checksum(text),
        f"pair array<{element_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )
    value, trailer = (F.get(F.col(col_name)["pair"], position) for position in (0, 1))
    is_valid = F.col(col_name)["error"].isNull() & (
        trailer[_CHECKSUM_FIELD] == F.xxhash64(text)
    )
    is_unambiguous = is_valid & ~_has_ambiguous_string(value, schema)
    variant_fallback = _let(
        _try_parse_variant(text), lambda root: _from_variant(root, schema)
    )
    parsed = F.when(is_unambiguous, value.dropFields(_CHECKSUM_FIELD)).otherwise(
        variant_fallback
    )
    df = _with_parsed_column(df.withColumn(col_name, first_pass), col_name, parsed)

    udf_type = _to_sql_type(schema).replace(f"` {ANY.sql_type}", "` string")
    python_fallback = _parse_oversized_json(
        df, col_name, text, udf_type, lambda obj: _convert_parsed_value(obj, schema)
    )
    return _with_parsed_column(
        df,
        col_name,
        F.coalesce(col_name, _parse_variant_fields(python_fallback, schema)),
    )


def with_json_entries(df: DataFrame, col_name: str, text: Column) -> DataFrame:
    """Like `with_json_object`, but the column maps every top-level key to a variant."""

    def convert_entries(parsed: dict) -> dict[str, str]:
        return {
            _convert_string(key): _to_json_or_placeholder(value)
            for key, value in parsed.items()
        }

    df = _with_parsed_column(
        df, col_name, _try_parse_variant(text).try_cast("map<string, variant>")
    )
    python_fallback = _parse_oversized_json(
        df, col_name, text, "map<string, string>", convert_entries
    )
    variant_map = F.transform_values(
        python_fallback, lambda _, value: F.parse_json(value)
    )
    return _with_parsed_column(df, col_name, F.coalesce(col_name, variant_map))


def needs_python_fallback(text: Column, parsed: Column) -> Column:
    """Return true if the JVM parser rejected ``text`` and its size could be the cause."""
    return parsed.isNull() & (F.octet_length(text) > JVM_MAX_SAFE_BYTES)


def try_parse_integer(text: Column) -> Column:
    """Parse a `TEXT` value as a 64-bit integer, ignoring surrounding spaces, or return null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def try_parse_number(text: Column) -> Column:
    """Parse a `TEXT` value as a finite number, ignoring surrounding spaces, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def _with_parsed_column(df: DataFrame, col_name: str, parsed: Column) -> DataFrame:
    # Duplicate keys resolve to the last value. Variants require this session setting to allow that.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(col_name, parsed).withColumn(
        col_name, evaluate_once(F.col(col_name))
    )


def _parse_oversized_json(
    df: DataFrame,
    col_name: str,
    text: Column,
    sql_type: str,
    convert: Callable[[dict], object],
) -> Column:
    """Parse and convert rows matching `needs_python_fallback` in a UDF. Others are sent as null."""
    ship_library(df.sparkSession)
    data_type = DataType.fromDDL(sql_type)
    arrow_type = to_arrow_type(data_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), arrow_type)
        objects = (text and parse_object(text) for text in texts.to_pylist())
        return pa.array(
            [None if obj is None else convert(obj) for obj in objects], arrow_type
        )

    rejected_text = F.when(
        needs_python_fallback(text, F.col(col_name)), F.make_valid_utf8(text)
    )
    return F.arrow_udf(parse_batch, data_type)(rejected_text)


def _convert_parsed_value(value: object, schema: JsonSchema) -> object:
    if isinstance(schema, Leaf):
        return schema.from_parsed(value)
    if not isinstance(value, type(schema)):
        return None
    if isinstance(schema, list):
        return [_convert_parsed_value(element, schema[0]) for element in value]
    return {
        key: _convert_parsed_value(value[key], subschema)
        for key, subschema in schema.items()
        if key in value
    }


def _parse_variant_fields(value: Column, schema: JsonSchema) -> Column:
    """Parse the fields that the Python fallback returns as JSON strings into variants."""
    if schema is ANY:
        return F.parse_json(value)
    if not isinstance(schema, dict) or ANY.sql_type not in _to_sql_type(schema):
        return value
    fields = [
        _parse_variant_fields(value[key], subschema).alias(key)
        for key, subschema in schema.items()
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return F.transform(F.array(value), func)[0]


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap ``text`` in a JSON object with an array of the text followed by its checksum.

    Trailing content after the first value either invalidates the array or displaces the checksum.
    """
    checksum_prefix = F.lit(f',{{"{_CHECKSUM_FIELD}":')
    return F.concat(
        F.lit('{"pair":['), text, checksum_prefix, F.xxhash64(text), F.lit("}]}")
    )


def _try_parse_variant(text: Column) -> Column:
    def verify_and_unwrap(wrapped: Column) -> Column:
        checksum = F.try_variant_get(wrapped, f"$.pair[1].{_CHECKSUM_FIELD}", "bigint")
        value = F.try_variant_get(wrapped, "$.pair[0]", "variant")
        return F.when(checksum == F.xxhash64(text), value)

    return _let(F.try_parse_json(_wrap_with_checksum(text)), verify_and_unwrap)


def _to_sql_type(schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        return f"struct<{', '.join(f'`{key}` {_to_sql_type(subschema)}' for key, subschema in schema.items())}>"
    return (
        f"array<{_to_sql_type(schema[0])}>"
        if isinstance(schema, list)
        else schema.sql_type
    )


def _from_variant(value: Column, schema: JsonSchema) -> Column:
    if isinstance(schema, Leaf):
        return schema.from_variant(value)
    if isinstance(schema, list):
        return F.transform(
            value.try_cast("array<variant>"), lambda e: _from_variant(e, schema[0])
        )

    def convert_fields(struct: Column) -> Column:
        fields = [
            _from_variant(struct[key], subschema).alias(key)
            for key, subschema in schema.items()
        ]
        return F.when(struct.isNotNull(), F.struct(*fields))

    return _let(
        value.try_cast(_to_sql_type(dict.fromkeys(schema, ANY))), convert_fields
    )


def _has_ambiguous_string(value: Column, schema: JsonSchema) -> Column:
    """Return true if ``from_json`` may have coerced a non-string value into a `STRING` field."""
    if isinstance(schema, dict):
        return reduce(
            or_,
            [
                _has_ambiguous_string(value[key], subschema)
                for key, subschema in schema.items()
            ],
        )
    if isinstance(schema, list):
        any_ambiguous = F.exists(
            value, lambda element: _has_ambiguous_string(element, schema[0])
        )
        return any_ambiguous.eqNullSafe(True)
    return (
        value.rlike(_AMBIGUOUS_STRING_PATTERN).eqNullSafe(True)
        if schema is STRING
        else F.lit(False)
    )
