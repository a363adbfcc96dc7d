"""Deep-merge two JSON columns by exploding the documents level by level, then rebuilding them bottom-up."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_counted, stored_step
from waymark.operators.json_nodes import is_object, add_type_markers

# Truncate the lineage after this many nesting levels when rebuilding a document.
LEVELS_PER_PLAN = 8


class ConflictRule(StrEnum):
    """How to resolve a top-level key present in both documents, unless both values are objects."""

    B_REPLACE_A = "B_REPLACE_A"
    A_REPLACE_B = "A_REPLACE_B"
    CONCAT = "CONCAT"


_IS_CONTAINER_SQL = "left(value, 1) IN ('{', '[')"
_BOTH_OBJECTS_SQL = "coalesce(startswith(a, '{') AND startswith(b, '{'), false)"


@stored_step
def merge_json(
    rows: DataFrame, keys: Sequence[str], a: str, b: str, rule: ConflictRule | Column
) -> DataFrame:
    """Deep-merge JSON string columns ``a`` and ``b`` into ``merged``. ``keys`` must uniquely identify a row.

    Nulls and strings that are not valid objects are treated as empty objects; duplicate JSON keys keep the
    last value. Objects under the same key are merged recursively, with ``b`` always taking precedence.
    Other shared top-level keys are counted in ``conflicts`` and resolved by ``rule``; CONCAT combines both
    sides' elements into one array. Number formatting is preserved, and ``scalars`` counts the output's leaves.
    """
    documents = (
        F.when(is_object(F.col(name)), add_type_markers(F.col(name))).otherwise("{}")
        for name in (b, a)
    )
    rule_col = rule if isinstance(rule, Column) else F.lit(ConflictRule(rule).value)
    root = F.expr("cast(array() AS array<int>)")
    containers = rows.select(F.struct(*keys), root, rule_col, *documents).toDF(
        "row", "path", "rule", "value", "under"
    )

    levels, has_nested = [], True
    while has_nested:
        nodes, has_nested = materialize_counted(
            _explode_members(containers), _IS_CONTAINER_SQL
        )
        levels.append(nodes)
        containers = nodes.filter(_IS_CONTAINER_SQL).selectExpr(
            "row",
            "array_append(path, place) AS path",
            f"'{ConflictRule.B_REPLACE_A}' AS rule",
            "value",
            "under",
        )

    rebuilt = _rebuild_containers(
        levels.pop().selectExpr("*", "string(NULL) AS text", "bigint(NULL) AS scalars")
    )
    for height, nodes in enumerate(reversed(levels), start=1):
        parent_keys = (
            "slice(path, 1, size(path) - 1) AS path",
            "element_at(path, -1) AS place",
        )
        children = rebuilt.selectExpr("row", *parent_keys, "text", "scalars")
        rebuilt = _rebuild_containers(
            nodes.join(children, ["row", "path", "place"], "left")
        )
        if height % LEVELS_PER_PLAN == 0:
            rebuilt = materialize(rebuilt)
    return rebuilt.selectExpr(
        "row.*", "text AS merged", "int(conflicts)", "int(scalars)"
    )


def _explode_members(containers: DataFrame) -> DataFrame:
    """Explode each array or object ``value`` into members indexed by ``place``, or one null member if empty.

    An object inherits the keys of its optional base object, ``under``. After sorting, entries are deduplicated
    to the last one per key and side, which leaves the two sides of a key adjacent.
    """
    entries = " || ".join(
        f"""transform(map_entries(from_json(coalesce({name}, '{{}}'), 'map<string, string>')),
            (entry, number) -> struct(entry.key AS key, {side} AS side, number AS number, entry.value AS text))"""
        for side, name in enumerate(("under", "value"))
    )
    deduped = "filter(sorted, (e, i) -> NOT (get(sorted, i + 1).key <=> e.key AND get(sorted, i + 1).side <=> e.side))"
    pairs = """array_compact(transform(lasts, (e, i) -> CASE
        WHEN get(lasts, i - 1).key = e.key THEN struct(e.key AS key, lasts[i - 1].text AS a, e.text AS b)
        WHEN NOT get(lasts, i + 1).key <=> e.key THEN struct(e.key AS key, string(NULL) AS a, e.text AS b) END))"""
    object_members = f"transform(transform(array(sort_array({entries})), sorted -> {deduped}), lasts -> {pairs})[0]"
    array_members = "transform(from_json(value, 'array<string>'), e -> struct(string(NULL) key, string(NULL) a, e b))"
    members = containers.selectExpr(
        "row",
        "path",
        "rule",
        "startswith(value, '[') AS in_list",
        f"posexplode_outer(if(startswith(value, '['), {array_members}, {object_members})) AS (place, member)",
    )
    elements = ", ".join(
        f"""nullif(CASE left({side}, 1) WHEN '[' THEN btrim(substr({side}, 2, length({side}) - 2), ' \\t\\r\\n')
            WHEN '{{' THEN {side} ELSE {_json_quote_sql(side)} END, '')"""
        for side in "ab"
    )
    resolved_value = f"""CASE WHEN a IS NULL OR {_BOTH_OBJECTS_SQL} OR rule = '{ConflictRule.B_REPLACE_A}' THEN b
        WHEN rule = '{ConflictRule.A_REPLACE_B}' THEN a
        WHEN rule = '{ConflictRule.CONCAT}' THEN '[' || concat_ws(',', {elements}) || ']'
        ELSE raise_error(concat_ws(' ', 'unknown conflict rule', rule)) END"""
    return members.select("*", "member.*").selectExpr(
        *("row", "path", "place", "in_list", "key"),
        f"a IS NOT NULL AND NOT {_BOTH_OBJECTS_SQL} AS is_conflict",
        f"{resolved_value} AS value",
        f"if({_BOTH_OBJECTS_SQL}, a, NULL) AS under",
    )


def _rebuild_containers(members: DataFrame) -> DataFrame:
    """Serialize each container's members to JSON ``text``. Nested containers must already be serialized."""
    scalar_json = f"if(startswith(value, ':'), {_json_quote_sql('substr(value, 2)')}, replace(value, ':'))"
    member_json = f"if(in_list, '', {_json_quote_sql('substr(key, 2)')} || ':') || coalesce(text, {scalar_json})"
    joined_members = f"array_join(sort_array(collect_list(struct(place, {member_json} AS member))).member, ',')"
    return members.groupBy("row", "path", "in_list").agg(
        F.expr(
            f"if(in_list, '[', '{{') || {joined_members} || if(in_list, ']', '}}') AS text"
        ),
        F.expr("sum(coalesce(scalars, int(value IS NOT NULL))) AS scalars"),
        F.expr("count_if(is_conflict) AS conflicts"),
    )


def _json_quote_sql(expr: str) -> str:
    """Build SQL that encodes a string expression as a JSON string literal."""
    return f"btrim(to_json(array({expr})), '[]')"
