"""Strict parsing of individual CSV and JSON records.

Spark's built-in readers tolerate malformed records: they close unterminated quotes, pad short rows
and ignore content after an object. That is unsafe for orders, so these parsers return null instead.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from orderloom.functions.columns import all_of

# One RFC 4180 field, quoted or not. Possessive quantifiers avoid stack overflows on long fields.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}

# Common formats for each type that are guaranteed to parse. Others need a full parse to validate.
_MONTH_AND_DAY = (
    r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR = r"[1-9]\d(?:0[48]|[2468][048]|[13579][26])|2000"
_DATE = rf"(?:[1-9]\d\d\d-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)"
_SIGN = r"-?(?!0\d)"  # JSON allows no leading zeros.
_TYPE_PATTERNS = {
    "boolean": "true|false",
    "int": _SIGN + r"\d{1,9}",
    "bigint": _SIGN + r"\d{1,18}",
    "double": _SIGN + r"\d{1,18}(?:\.\d{1,20})?(?:[eE][-+]?\d{1,3})?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?",
}
_UNESCAPED = (
    r'[^"\\\x00-\x1f\x{FFFD}]*'  # The regex engine sees invalid UTF-8 as U+FFFD.
)
_FAST_PATH_JSON_STRING = (
    rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
)


def parse_csv_record(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of strings; null if malformed or the field count differs."""
    pattern = r"\A" + ",".join([_CSV_FIELD] * len(fields)) + r"(?:\r?\n)?\z"

    def extract_field(group_index: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(payload, pattern, group_index), r'\A"|"\z', ""
        )
        return F.replace(unquoted, F.lit('""'), F.lit('"'))

    values = [
        extract_field(group_index).alias(name)
        for group_index, name in enumerate(fields, start=1)
    ]
    return F.when(payload.rlike(pattern), F.struct(*values))


def parse_json_record(payload: Column, fields: Sequence[str]) -> Column:
    """Parse a single JSON object into a struct of strings.

    Returns null unless the record is well-formed and each field is a string, null or absent.
    """
    schema = ", ".join([*(f"`{name}` VARIANT" for name in fields), "_broken STRING"])

    def validate_record(parsed: Column) -> Column:
        has_valid_types = all_of(
            parsed[name].isNull()
            | F.schema_of_variant(parsed[name]).isin("STRING", "VOID")
            for name in fields
        )
        values = [parsed[name].cast("string").alias(name) for name in fields]
        return F.when(parsed["_broken"].isNull() & has_valid_types, F.struct(*values))

    # Wrap in a single-element array so the JSON is parsed once, rather than once per field access.
    record = F.transform(
        F.array(F.from_json(payload, schema, _STRICT_JSON)), validate_record
    )[0]
    return F.when(_is_single_json_value(payload), record)


def flat_json_pattern(unquoted_fields: Sequence[str]) -> str:
    """Build a fast-path regex for a flat object of strings or nulls, apart from `unquoted_fields`.

    Text that starts with valid JSON and matches needs no further validation by `parse_json_record`.
    """
    names_pattern = "|".join(map(re.escape, unquoted_fields))
    member_pattern = (
        rf'"(?:{names_pattern})": ?[-+.\w]++|{_JSON_STRING}: ?(?:{_JSON_STRING}|null)'
    )
    return rf"\A\{{(?:(?:{member_pattern})(?:, ?)?)*+\}}\z"


def fast_path_csv_pattern(schema: StructType) -> str:
    """Build a regex for CSV lines guaranteed to parse as one record of `schema`.

    Whitespace-only lines never match.
    """
    field_patterns = [
        (
            _CSV_FIELD
            if field.dataType.simpleString() == "string"
            else f"{_get_type_pattern(field.dataType)}?"
        )
        for field in schema
    ]
    return r"\A(?![\x00- ]+\z)" + ",".join(field_patterns) + r"\z"


def fast_path_json_pattern(schema: StructType) -> str:
    """Build a regex for JSON lines guaranteed to parse as one record of `schema`."""

    def get_value_pattern(data_type: DataType) -> str:
        if data_type.simpleString() in ("date", "timestamp_ntz"):
            return f'"{_get_type_pattern(data_type)}"'
        return (
            _FAST_PATH_JSON_STRING
            if data_type.simpleString() == "string"
            else _get_type_pattern(data_type)
        )

    member_pattern = "|".join(
        f"{re.escape(json.dumps(field.name))}: ?(?:{get_value_pattern(field.dataType)}|null)"
        for field in schema
    )
    return rf'\A\{{(?:(?:{member_pattern})(?:, ?(?=")|(?=\}})))*+\}}\z'


def _get_type_pattern(data_type: DataType) -> str:
    """Return a regex for a type's common formats. For unsupported types it never matches."""
    if isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision:
        return rf"(?:{_SIGN}\d{{1,{data_type.precision - data_type.scale}}}(?:\.\d{{1,{data_type.scale}}})?)"
    return f"(?:{_TYPE_PATTERNS.get(data_type.simpleString(), '(?!)')})"


def _is_single_json_value(payload: Column) -> Column:
    """Check that the payload parses as exactly one JSON array element without closing the array."""

    def get_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), payload, F.lit(suffix)))

    return (get_array_length("]") == 1) & (get_array_length(",0]") == 2)
