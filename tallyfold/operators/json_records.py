"""Strict parsing of JSON documents stored in a string column."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.schemas import ColumnTypes, to_ddl, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_mismatch",
}
# Randomly generated so that no input document can contain or spoof it.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex}"
# A double is enough to detect an integer unless the number has an exponent or over 15 digits.
_LONG_NUMBER_PATTERN = r":\s*+-?(?:[0-9.]{16}|[0-9.]++[eE])"
# Used to quote numbers, so that Spark preserves their original text.
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][-+.0-9eE]*)'
# SQL that converts a JSON number, given as a double and as text, to an exact bigint or null.
_SIGNIFICANT_DIGITS_SQL = (
    "length(trim(BOTH '0' FROM regexp_replace(text, '[-.]|[eE].*', '')))"
)
_DECIMAL_CAST_SQL = "try_cast(text AS decimal(38,19))"
_EXACT_INTEGER_SQL = f"""
    CASE WHEN number = 0 AND {_SIGNIFICANT_DIGITS_SQL} = 0 THEN 0L
         WHEN abs(number) BETWEEN 1 AND 1e19 AND {_SIGNIFICANT_DIGITS_SQL} <= 19 AND {_DECIMAL_CAST_SQL} = floor({_DECIMAL_CAST_SQL})
         THEN try_cast({_DECIMAL_CAST_SQL} AS bigint) END"""


def _parse_with_sentinel(
    json_column: str, fields: ColumnTypes, is_array: bool
) -> Column:
    """Parse the document as the first element of an array that ends with a sentinel.

    ``from_json`` alone would accept trailing text, and an object in place of an array. The
    sentinel is the second and last element only if the document is exactly one JSON value.
    """
    value_type = f"struct<{to_ddl({**fields, _SENTINEL_FIELD: 'int'})}>"
    sentinel = f'{{"{_SENTINEL_FIELD}":1}}'
    if is_array:
        value_type = f"array<{value_type}>"
        sentinel = f"[{sentinel}]"
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['), F.col(json_column), F.lit(f",{sentinel}]}}")
    )
    return F.from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<{value_type}>, _mismatch string",
        _STRICT_JSON_OPTIONS,
    )


def _parse_json(
    df: DataFrame, json_column: str, fields: ColumnTypes, is_array: bool
) -> DataFrame:
    # Spark inlines plain expressions into downstream filters; a generator is evaluated only once.
    expanded = df.select(
        "*", F.inline(F.array(_parse_with_sentinel(json_column, fields, is_array)))
    )
    value = F.get(_SENTINEL_FIELD, 0)
    sentinel = F.get(_SENTINEL_FIELD, 1)
    has_sentinel = (F.size(_SENTINEL_FIELD) == 2) & (
        F.get(sentinel, 0) if is_array else sentinel
    )[_SENTINEL_FIELD].isNotNull()
    # Type mismatches and syntax errors are reported alike. Reparse with no fields to check syntax.
    is_well_formed = (
        F.col("_mismatch").isNull()
        | _parse_with_sentinel(json_column, {}, is_array)["_mismatch"].isNull()
    )
    if is_array:
        is_well_formed &= F.forall(value, lambda element: element.isNotNull())
    return expanded.select(
        *df.columns, F.when(has_sentinel & is_well_formed, value).alias("parsed")
    )


def parse_json_object(
    df: DataFrame, json_column: str, fields: ColumnTypes
) -> DataFrame:
    """Add a ``parsed`` struct of ``fields``, null unless the document is one well-formed object.

    A value of the wrong type becomes null without affecting other fields. For duplicate keys, the
    last value is used.
    """
    return _parse_json(df, json_column, fields, is_array=False)


def parse_json_array(df: DataFrame, json_column: str, fields: ColumnTypes) -> DataFrame:
    """Like :func:`parse_json_object`, for a document that is a single array of objects."""
    return _parse_json(df, json_column, fields, is_array=True)


def _extract_exact_integers(json_column: str, keys: list[str]) -> Column:
    """Return exact integer values of ``keys`` per ``parsed`` record; empty if doubles suffice."""
    names = [quoted(key) for key in keys]
    quoted_json = f"""regexp_replace({quoted(json_column)}, r'{_STRING_OR_NUMBER_PATTERN}', '"$1$2"')"""
    text_records = f"from_json({quoted_json}, 'array<struct<{to_ddl(dict.fromkeys(keys, 'string'))}>>')"
    numbers, texts = (
        ", ".join(f"{record}.{name}" for name in names) for record in ("a", "b")
    )
    exact_sql = f"""zip_with(parsed, {text_records}, (a, b) ->
        zip_with(array({numbers}), array({texts}), (number, text) -> {_EXACT_INTEGER_SQL}))"""
    return F.when(
        F.col(json_column).rlike(_LONG_NUMBER_PATTERN), F.expr(exact_sql)
    ).otherwise(F.array())


def explode_json_records(
    df: DataFrame, json_column: str, columns: ColumnTypes
) -> DataFrame:
    """Explode ``json_column``, an array of objects with upper-case keys, into one row per element.

    Each row gets a 1-based ``position`` and the typed ``columns``. Integers may be written as
    ``7.0`` or ``7e0``; a value with any fractional part or outside the bigint range becomes null.
    A document with no records yields one row with a null ``position``, where ``readable``
    distinguishes an empty array from malformed JSON. ``json_column`` keeps the raw text of
    malformed documents and is null otherwise.
    """
    integer_keys = [
        name.upper() for name, data_type in columns.items() if data_type == "bigint"
    ]
    fields = {name.upper(): data_type for name, data_type in columns.items()}
    parsed = parse_json_array(
        df, json_column, fields | dict.fromkeys(integer_keys, "double")
    )
    exact_integers = (
        _extract_exact_integers(json_column, integer_keys)
        if integer_keys
        else F.array()
    )

    def build_column_expr(name: str) -> str:
        value = f"_record.parsed.{quoted(name.upper())}"
        if name.upper() in integer_keys:
            from_double = f"bigint(if({value} = rint({value}), {value}, NULL))"
            from_text = f"_record.exact[{integer_keys.index(name.upper())}]"
            value = f"if(_record.exact IS NULL, {from_double}, {from_text})"
        return f"{value} AS {quoted(name)}"

    passthrough_columns = [quoted(name) for name in df.columns if name != json_column]
    elements = parsed.select(
        *passthrough_columns,
        F.arrays_zip("parsed", exact_integers.alias("exact")).alias("_records"),
        F.col("parsed").isNotNull().alias("readable"),
        F.when(F.col("parsed").isNull(), F.col(json_column)).alias(json_column),
    )
    passthrough_columns += ["readable", quoted(json_column)]
    elements = elements.selectExpr(
        *passthrough_columns, "posexplode_outer(_records) AS (_index, _record)"
    )
    return elements.selectExpr(
        *passthrough_columns, "_index + 1 AS position", *map(build_column_expr, columns)
    )
