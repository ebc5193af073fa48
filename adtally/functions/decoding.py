"""Strict parsing of untrusted CSV lines and JSON strings using only built-in expressions."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from adtally.schemas import EVENT_FIELDS, EVENT_SCHEMA

# CSV dialect for batches and reports: quotes are escaped by doubling, backslashes are
# literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# CSV line validation errors, in order of precedence.
LINE_ERROR_TYPES = ("blank", "short", "long", "bad_integer")

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"?'
_ANY_FIELD = rf"(?:{_QUOTED_FIELD})?+[^,]*+"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
# Prefix for every string in tagged JSON. Other JSON values and the sentinel never start with it.
_STRING_TAG = "s"


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV in ``line``, adding the six event fields and a ``fault`` column.

    Fields are mapped by position. Empty or missing fields and invalid integers become null, and
    extra fields are dropped. ``fault`` is one of :data:`LINE_ERROR_TYPES`, or null if valid.
    """
    line, cells = col("line"), col("_cells")
    raw_values = {
        name: get(cells, position) for position, name in enumerate(EVENT_FIELDS)
    }
    values = [
        _cast_field(raw_values[field.name], field).alias(field.name)
        for field in EVENT_SCHEMA
    ]
    cast_failures = (
        (raw_values[field.name] != "") & col(field.name).isNull()
        for field in EVENT_SCHEMA
        if not _is_string_field(field)
    )
    n_fields = size(cells)
    n_expected = len(EVENT_FIELDS)
    checks = (
        trim(line) == "",
        n_fields < n_expected,
        n_fields > n_expected,
        reduce(or_, cast_failures),
    )
    error_type = coalesce(
        *(when(check, name) for check, name in zip(checks, LINE_ERROR_TYPES))
    )
    return (
        _split_csv_fields(lines)
        .select("*", *values)
        .withColumn("fault", error_type)
        .drop("_cells")
    )


def passes_fast_validation(line: Column) -> Column:
    """Apply a cheap regex check that accepts most valid CSV lines and rejects all invalid ones."""
    return line.rlike(r'\A1?\d{0,9},\d?(?:,[^,"]*+){4}\z')


def parse_json_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the JSON in ``column``, adding a ``readable`` flag and the fields in ``schema``.

    ``readable`` is true if the input is exactly one JSON object. A missing field or type mismatch
    yields null without affecting other fields. Most inputs match the schema exactly and take a
    fast path that splits on commas, which is cheaper than full JSON parsing.
    """
    tokens, parsed, output_columns = _build_json_expressions(column, schema)
    return (
        df.select("*", tokens).select("*", parsed).select(*df.columns, *output_columns)
    )


def parse_event_payloads(messages: DataFrame) -> DataFrame:
    """Parse the events in ``payload`` with :func:`parse_json_objects`."""
    return parse_json_objects(messages, "payload", EVENT_SCHEMA)


def _with_pushdown_barrier(column: Column, name: str) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it."""
    return inline(array(struct(column.alias(name))))


def _split_csv_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ``_cells``, keeping at least one extra field if it has too many.

    Only lines with quotes need the CSV parser. The parser pads short lines, so the field count
    is computed separately from the commas outside quoted fields. It also has a column limit, so
    its input is truncated to at most one extra field.
    """
    line = col("line")
    names = [*EVENT_FIELDS, "extra"]
    has_quotes = line.contains('"')
    prefix = regexp_extract(
        line, rf"\A(?:{_ANY_FIELD},){{0,{len(EVENT_FIELDS)}}}{_ANY_FIELD}", 0
    )
    parsed = from_csv(
        prefix, ", ".join(f"{name} string" for name in names), CSV_DIALECT
    )
    n_fields = size(split(regexp_replace(prefix, _QUOTED_FIELD, ""), ","))
    unquoted = F.slice(array(*(f"_quoted.{name}" for name in names)), 1, n_fields)
    cells = when(has_quotes, unquoted).otherwise(split(line, ","))
    with_parsed = lines.select(
        "*", _with_pushdown_barrier(when(has_quotes, parsed), "_quoted")
    )
    return with_parsed.select("*", _with_pushdown_barrier(cells, "_cells")).drop(
        "_quoted"
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if _is_string_field(field):
        return when(text != "", text)
    return when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(field.dataType))


@cache
def _build_json_expressions(
    column: str, schema: StructType
) -> tuple[Column, Column, list[Column]]:
    """Build the expressions for :func:`parse_json_objects`, cached across micro-batches."""
    text = col(column)
    tokens = col("_pieces")
    parsed = col("_parsed")
    is_fast_path = tokens.isNotNull()
    field_columns = (
        when(is_fast_path, _parse_fast_path_field(tokens[position], field))
        .otherwise(parsed[field.name])
        .alias(field.name)
        for position, field in enumerate(schema)
    )
    return (
        _with_pushdown_barrier(
            when(text.rlike(_build_fast_path_pattern(schema)), split(text, ",")),
            "_pieces",
        ),
        _with_pushdown_barrier(
            when(~is_fast_path, _parse_tagged_json(text, schema)), "_parsed"
        ),
        [(is_fast_path | parsed.isNotNull()).alias("readable"), *field_columns],
    )


def _build_fast_path_pattern(schema: StructType) -> str:
    """Build a regex for objects with exactly the schema's fields, in order, and one-word values."""

    def build_field_pattern(field: StructField) -> str:
        value_pattern = r'"\w*+"' if _is_string_field(field) else r"0|-?[1-9]\d{0,9}+"
        return f'"{field.name}": ?(?:{value_pattern}|null)'

    return r"\A\{" + ", ?".join(map(build_field_pattern, schema)) + r"\}\z"


def _parse_fast_path_field(token: Column, field: StructField) -> Column:
    value = ltrim(substring_index(substring_index(token, ":", -1), "}", 1))
    if _is_string_field(field):
        return when(
            token.endswith('"') | token.endswith('"}'), replace(value, lit('"'))
        )
    return value.try_cast(field.dataType)


def _parse_tagged_json(text: Column, schema: StructType) -> Column:
    """Parse every field as a string before casting, so a type mismatch cannot affect other fields.

    JSON strings are first prefixed with a tag. This distinguishes them from numbers and objects
    after parsing and prevents keys from colliding with the end sentinel.
    """
    tagged_schema = ", ".join(f"{_STRING_TAG}{name} string" for name in schema.names)

    def cast_fields(parsed: Column) -> Column:
        values = (
            _cast_json_field(parsed[_STRING_TAG + field.name], field)
            for field in schema
        )
        return struct(*(value.alias(name) for value, name in zip(values, schema.names)))

    def parse_if_valid(tagged: Column) -> Column:
        record = transform(array(from_json(tagged, tagged_schema)), cast_fields)[0]
        return when(_is_single_json_object(tagged), record)

    tagged = regexp_replace(text, _JSON_STRING, f'"{_STRING_TAG}$1"')
    return transform(array(tagged), parse_if_valid)[0]


def _is_single_json_object(text: Column) -> Column:
    """Check for exactly one object by parsing ``[text, sentinel]``; the sentinel must be second.

    Spark otherwise ignores anything after the first JSON value. It also tolerates invalid syntax
    inside requested fields, so this check's schema includes none of the data fields.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))
    values = from_json(
        wrapped, f"array<struct<{_END_SENTINEL}: boolean>>", _STRICT_JSON_OPTIONS
    )
    expected_flags = (
        lit(flag).cast("boolean").alias(_END_SENTINEL) for flag in (None, True)
    )
    return values == array(*map(struct, expected_flags))


def _cast_json_field(value: Column, field: StructField) -> Column:
    if _is_string_field(field):
        return when(value.startswith(_STRING_TAG), substr(value, lit(2)))
    return _cast_field(value, field)


def _is_string_field(field: StructField) -> bool:
    return field.dataType == StringType()
