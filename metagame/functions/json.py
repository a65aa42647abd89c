"""JSON text helpers built on Spark's JSON reader.

Payloads stay JSON text at rest and are parsed on use against declared
schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict reading: no single quotes, no NaN/Infinity, no unquoted names.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: str | Column, body) -> Column:
    """Bind `value` once per row and evaluate `body(value)`.

    Written as a one-element transform: the bound value (typically a parsed
    document) is computed once, even where the optimizer copies the whole
    expression, for example into a filter pushed below the projection.
    """
    return F.transform(F.array(_c(value)), body)[0]


def parse_json(text: str | Column, schema: str) -> Column:
    """from_json with strict reading; a malformed text gives NULL (or NULL fields)."""
    return F.from_json(_c(text), schema, STRICT_JSON)


def _is_field(text: Column) -> Column:
    """True when an object stays whole with the text as the value of its first field."""
    return parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')), "b int")["b"] == 0


def is_valid_json(text: str | Column) -> Column:
    """True when the whole text is exactly one JSON value.

    The text is read twice: as the first of two elements of an array, and as
    the first of two fields of an object. What closes the one early, such as
    `1]` or `1,2]`, breaks the other. So truncated documents and anything after
    the value fail, while repeated object keys (legal JSON, last one wins) pass.
    NULL text gives false.
    """
    wrapped = F.concat(F.lit("["), _c(text), F.lit(",0]"))
    one = F.size(parse_json(wrapped, "array<string>")) == 2
    return F.coalesce(one & _is_field(_c(text)), F.lit(False))


def object_fields(text: str | Column) -> Column:
    """A JSON object as map<string,string>: each value as text (nested values as JSON).

    NULL when the text is not exactly one JSON object. Keys keep document order;
    a repeated key appears once per occurrence.
    """
    wrapped = F.concat(F.lit("["), _c(text), F.lit(",{}]"))
    parsed = parse_json(wrapped, "array<map<string,string>>")
    return F.when((F.size(parsed) == 2) & _is_field(_c(text)), parsed.getItem(0))


def strict_bigint(text: str | Column) -> Column:
    """JSON scalar text to bigint: NULL stays NULL, integer text casts, anything else fails the job."""
    return let(
        text,
        lambda t: F.when(t.isNull(), F.lit(None).cast("bigint"))
        .when(t.rlike(r"^-?[0-9]+$"), t.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("not an integer: "), t)).cast("bigint")),
    )


def strict_boolean(text: str | Column) -> Column:
    """JSON scalar text to boolean: NULL stays NULL, true/false cast, anything else fails."""
    return let(
        text,
        lambda t: F.when(t.isNull(), F.lit(None).cast("boolean"))
        .when(t.isin("true", "false"), t == F.lit("true"))
        .otherwise(F.raise_error(F.concat(F.lit("not a boolean: "), t)).cast("boolean")),
    )


def dedup_map_entries(m: str | Column) -> Column:
    """Entries of a map with repeated keys merged: first position, last value.

    JSON objects may repeat a key; Spark's reader keeps every occurrence. The
    result is an array<struct<key,value>> in document order. The quadratic
    merge only runs on maps that actually repeat a key. The map is bound
    once, so an inline parse is evaluated once.
    """

    def merge(mc: Column) -> Column:
        entries = F.map_entries(mc)
        keys = F.map_keys(mc)
        n = F.size(keys)
        merged = F.filter(
            F.transform(
                entries,
                lambda e, i: F.struct(
                    e["key"].alias("key"),
                    F.element_at(entries, (n - F.array_position(F.reverse(keys), e["key"]) + 1).cast("int"))[
                        "value"
                    ].alias("value"),
                    (F.array_position(keys, e["key"]) == i + 1).alias("_first"),
                ),
            ),
            lambda e: e["_first"],
        )
        merged = F.transform(merged, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
        return F.when(F.size(F.array_distinct(keys)) == n, entries).otherwise(merged)

    return let(m, merge)
