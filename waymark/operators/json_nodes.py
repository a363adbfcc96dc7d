"""Flatten arbitrary JSON objects with Spark's built-in parser, one nesting level per iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize_counted, union_all

# Parsed as strings, "1" and 1 are indistinguishable, and 1.50 loses its trailing zero. To preserve type
# and formatting, prefix strings with a colon, and quote numbers, booleans and nulls with a colon suffix.
_SCALAR_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|([^\s\[\]{}:,"]++)'
_MARKER_REPLACEMENT = '"$2:$1"'

_JSON_TYPE_SQL = """CASE
    WHEN startswith(value, '{') THEN 'object'
    WHEN startswith(value, '[') THEN 'array'
    WHEN startswith(value, ':') THEN 'string'
    WHEN value IN ('true:', 'false:') THEN 'boolean'
    WHEN value = 'null:' THEN 'null'
    ELSE 'number' END"""
_VALUE_TEXT_SQL = """CASE
    WHEN json_type = 'array' THEN string(json_array_length(value))
    WHEN json_type = 'string' THEN substring(value, 2)
    WHEN json_type IN ('boolean', 'number') THEN replace(value, ':') END"""
_ESCAPED_KEY_SQL = "replace(replace(substring(key, 2), '~', '~0'), '/', '~1')"
_DEDUPLICATE_KEYS_SQL = """filter(members, (member, i) ->
    NOT array_contains(slice(members.key, i + 2, size(members)), member.key))"""


def flatten_json(rows: DataFrame, json_col: str) -> DataFrame:
    """Flatten each JSON object to one row per value at any depth, dropping rows without a valid object.

    Each value has a ``key_path`` (a JSON pointer without the leading slash), the paths of its
    ``ancestors``, a ``json_type``, and ``leaf_text`` (a scalar's original text or an array's length).
    Duplicate keys keep the last value.
    """
    passthrough_cols = rows.drop(json_col).columns
    objects = rows.filter(is_object(F.col(json_col))).select(
        *passthrough_cols,
        add_type_markers(F.col(json_col)).alias("value"),
        F.expr("cast(array() AS array<string>) AS ancestors"),
    )
    levels, has_nested = [], True
    while has_nested:
        members = F.map_entries(F.from_json("value", "map<string, string>"))
        nodes = (
            objects.withColumn("members", members)
            .selectExpr(
                *passthrough_cols, "ancestors", f"inline({_DEDUPLICATE_KEYS_SQL})"
            )
            .withColumn(
                "key_path",
                F.expr(
                    f"concat_ws('/', try_element_at(ancestors, -1), {_ESCAPED_KEY_SQL})"
                ),
            )
            .withColumn("json_type", F.expr(_JSON_TYPE_SQL))
        )
        nodes, has_nested = materialize_counted(nodes, "json_type = 'object'")
        levels.append(nodes)
        objects = nodes.filter("json_type = 'object'")
        objects = objects.withColumn(
            "ancestors", F.array_append("ancestors", F.col("key_path"))
        )
    return union_all(levels).selectExpr(
        *passthrough_cols,
        "key_path",
        "ancestors",
        "json_type",
        f"{_VALUE_TEXT_SQL} leaf_text",
    )


def add_type_markers(json_text: Column) -> Column:
    """Prefix JSON keys and strings with a colon, and quote other scalars with a colon suffix."""
    return F.regexp_replace(json_text, _SCALAR_PATTERN, _MARKER_REPLACEMENT)


def is_object(json_text: Column) -> Column:
    """Check whether a string is exactly one strictly valid JSON object.

    The parser ignores trailing content, so the string is parsed as the first element of an array,
    followed by a hash-based sentinel that the input cannot forge.
    """
    sentinel = F.md5(json_text)
    wrapped = F.concat(
        F.lit("["), json_text, F.lit(', {"end": "'), sentinel, F.lit('"}]')
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_sentinels = F.from_json(
        wrapped, "array<struct<end: string>>", strict_options
    )["end"]
    return json_text.rlike(r"\A\s*\{") & (
        F.slice(parsed_sentinels, 2, 2) == F.array(sentinel)
    )
