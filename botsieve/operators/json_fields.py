"""Extract strictly typed fields from a JSON column.

On its own, ``from_json`` is too permissive: it ignores text after the first object and coerces
numbers into string fields. Preprocessing the input catches both cases. Parsing is also a detector's
most expensive step, so the simple format that nearly all producers use takes a fast path: it is
matched by a regex and its fields are extracted as substrings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER = "bigint"
TEXT = "string"

# Values that need no JSON parser: short unsigned integers, and printable ASCII without escapes.
_PLAIN_VALUE = {INTEGER: "(?:0|[1-9][0-9]{0,17}+)", TEXT: r'"[ !#-\[\]-~]*+"'}
# Number of double quotes in a key-value pair of each type, including those around the key.
_QUOTES = {INTEGER: 2, TEXT: 4}
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def is_simple_json(text: Column, fields: Mapping[str, str]) -> Column:
    """Check that the text is an object with exactly these fields, in order, and simple values."""
    pattern = ", ?+".join(
        f'"{name}": ?+{_PLAIN_VALUE[dtype]}' for name, dtype in fields.items()
    )
    return text.rlike(rf"\A\{{{pattern}\}}\z")


def _parse_with_string_markers(text: Column, fields: Mapping[str, str]) -> Column:
    """Prefix each JSON string with ``_``, then parse the text in an array followed by a sentinel.

    The prefix distinguishes ``"7"`` from ``7`` after parsing. The sentinel's key has no prefix, so
    the input can't spoof it, and it is the second element only if the text is a single JSON value.
    """
    marked_json = F.regexp_replace(text, _STRING_TOKEN, '"_$1')
    wrapped_json = F.concat(
        F.lit('{"items":['), marked_json, F.lit(',{"closing":true}]}')
    )
    fields_ddl = ", ".join(f"_{name} string" for name in fields)
    schema = f"items array<struct<{fields_ddl}, closing boolean>>, damage string"
    return F.from_json(wrapped_json, schema, _STRICT_JSON)


def _build_typed_field_exprs(column: str, fields: Mapping[str, str]) -> list[str]:
    """Build SQL to extract each field from the raw text (fast path) or from the parsed object."""
    text = f"string({column})"
    total_quotes = sum(_QUOTES[dtype] for dtype in fields.values())

    def substring_index(expr: str, delimiter: str, count: int) -> str:
        return f"substring_index({expr}, '{delimiter}', {count})"

    exprs, quotes_seen = [], 0
    for name, dtype in fields.items():
        quotes_seen += _QUOTES[dtype]
        if dtype == INTEGER:
            after_colon = substring_index(
                substring_index(text, '"', quotes_seen + 1), ":", -1
            )
            digits = substring_index(
                after_colon, "," if quotes_seen < total_quotes else "}", 1
            )
            exprs.append(
                f"try_cast(if(_plain, {digits}, _object._{name}) AS bigint) AS {name}"
            )
        else:
            # String fields come last in a message, so searching from the end is faster.
            content = substring_index(
                substring_index(text, '"', quotes_seen - total_quotes - 2), '"', 1
            )
            unmarked = f"if(startswith(_object._{name}, '_'), substr(_object._{name}, 2), NULL)"
            exprs.append(f"if(_plain, {content}, {unmarked}) AS {name}")
    return exprs


def read_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add the top-level ``fields`` (name to ``INTEGER`` or ``TEXT``) of the JSON in ``column``.

    A field is null unless its type matches exactly, and an invalid field doesn't affect the others.
    Three validation columns are also added:

    * ``is_object``: whether the text is valid UTF-8 and exactly one JSON object;
    * ``bad_field``: the object's first missing or invalid field;
    * ``reason``: ``not_object``, ``missing_field``, ``wrong_type``, or null for a valid record.
    """
    text = F.col(column).cast("string")
    needs_parser = ~F.col("_plain") & F.is_valid_utf8(text)
    parsed_df = (
        df.withColumn("_plain", is_simple_json(text, fields))
        .withColumn(
            "_parsed", F.when(needs_parser, _parse_with_string_markers(text, fields))
        )
        .selectExpr(
            "*",
            """CASE WHEN _parsed.damage IS NULL AND get(_parsed.items, 1).closing
                    THEN _parsed.items[0] END AS _object""",
        )
    )
    # The inline() generator blocks predicate pushdown, so a downstream filter on a field reuses
    # the value instead of parsing the text again.
    exprs = [
        "_plain IS TRUE OR _object IS NOT NULL AS is_object",
        *_build_typed_field_exprs(column, fields),
    ]
    typed_df = parsed_df.selectExpr("*", f"inline(array(struct({', '.join(exprs)})))")

    reason_cases = " ".join(
        f"WHEN {name} IS NULL THEN if(_object._{name} IS NULL, 'missing_field', 'wrong_type')"
        for name in fields
    )
    bad_field_cases = " ".join(
        f"WHEN is_object AND {name} IS NULL THEN '{name}'" for name in fields
    )
    return typed_df.selectExpr(
        "*",
        f"CASE WHEN NOT is_object THEN 'not_object' {reason_cases} END AS reason",
        f"CASE {bad_field_cases} END AS bad_field",
    ).drop("_plain", "_parsed", "_object")
