"""Strict decoding of JSON objects against a declared schema.

``from_json`` alone is too permissive for a message feed: it ignores trailing content after the
first value, and it coerces any value to a string. Here a payload is valid only if it is exactly one
object, and a field of the wrong JSON type becomes null without affecting the other fields.
Integers in string fields are accepted and converted to strings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, struct, to_json

from firegrid.operators.frames import compute_once

Fields = Mapping[str, "str | Fields"]
"""Maps field names to Spark SQL types; a nested mapping describes a nested object."""

_END_SENTINEL = "_end_of_payload"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAYBE_NON_STRING_PATTERN = (
    r'^(?:[\[{]|true|false|"?-?(?:NaN|Infinity)|-?\d++(?:\.|[eE][-+]?\d++\z))'
)


def decode_object(
    df: DataFrame, json_col: str, fields: Fields, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the typed struct ``output_col``; null if the payload is malformed.

    The payload is parsed as the first element of an array, followed by a sentinel containing the
    payload's hash. The sentinel is parsed last and intact only if exactly one value precedes it.
    """
    parsed = from_json(
        expr(
            f"""concat('[', {json_col}, ',{{"{_END_SENTINEL}":', xxhash64({json_col}), '}}]')"""
        ),
        f"array<{_sql_type({**fields, _END_SENTINEL: 'bigint'})}>",
        _STRICT_JSON_OPTIONS,
    )
    validated = expr(f"""if(
        size(_parsed) = 2 AND get(_parsed, 1).{_END_SENTINEL} = xxhash64({json_col}),
        {_typed_value_sql(json_col, "", fields)},
        NULL)""")
    return compute_once(df.withColumn("_parsed", parsed), output_col, validated).drop(
        "_parsed"
    )


def encode_object(*columns: Column | str) -> Column:
    """Encode the columns as a JSON object keyed by column name, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def _sql_type(dtype: str | Fields) -> str:
    if isinstance(dtype, str):
        return dtype
    return (
        f"struct<{', '.join(f'`{name}`: {_sql_type(dtype[name])}' for name in dtype)}>"
    )


def _typed_value_sql(json_col: str, path: str, dtype: str | Fields) -> str:
    """Build SQL that returns the parsed value at ``path``, or null on a type mismatch."""
    value = f"get(_parsed, 0){path}"
    if not isinstance(dtype, str):
        fields = (
            f"'{name}', {_typed_value_sql(json_col, f'{path}.{name}', dtype[name])}"
            for name in dtype
        )
        return f"if({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if dtype == "double":
        return f"if(abs({value}) < double('Infinity'), {value}, NULL)"
    if dtype == "string":
        # Reparse the payload only in the rare case that a string looks like another JSON type.
        return f"""CASE
            WHEN left({value}, 32) NOT RLIKE r'{_MAYBE_NON_STRING_PATTERN}' THEN {value}
            WHEN {value} IS NOT NULL AND {_json_type_sql(json_col, path)} = 'STRING' THEN {value}
        END"""
    return value


def _json_type_sql(json_col: str, path: str) -> str:
    """Build SQL that returns the type of the field at ``path``, ignoring all other fields."""
    dtype = "variant"
    for name in reversed(path.split(".")[1:]):
        dtype = {name: dtype}
    return f"schema_of_variant(from_json({json_col}, '{_sql_type(dtype)}'){path})"
