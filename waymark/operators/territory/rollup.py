"""Aggregate base-level rows to every level above them.

A *base table* has one row per zone and one column per level (the level name in lower case) holding
the zone's code at that level. Every level is aggregated directly from the base, which keeps
averages correct and avoids double counting where the hierarchy has multiple paths to an ancestor.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StructField

from waymark.execution import materialize
from waymark.functions.aggregates import common_value
from waymark.operators.ranking import most_frequent
from waymark.operators.territory.levels import FRANCE, LevelGraph

TERRITORY_KEYS = ["territory_level", "territory_code"]


def explode_levels(
    df: DataFrame, levels: Sequence[str] | Mapping[str, str], prefix: str = "territory"
) -> DataFrame:
    """Explode to one row per level with a non-null code, adding ``<prefix>_level`` and ``<prefix>_code``.

    ``levels`` lists levels with a matching lower-case column, or maps levels to SQL expressions.
    """
    code_exprs = (
        levels
        if isinstance(levels, Mapping)
        else {level: level.lower() for level in levels}
    )
    level_structs = ", ".join(
        f"struct('{level}' AS level, {code_expr} AS code)"
        for level, code_expr in code_exprs.items()
    )
    exploded = df.selectExpr(
        "*", f"inline(array({level_structs})) AS ({prefix}_level, {prefix}_code)"
    )
    return exploded.filter(f"{prefix}_code IS NOT NULL")


def roll_up(
    measures: DataFrame,
    levels: Sequence[str] | Mapping[str, str],
    aggregates: Mapping[str, Column] | Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows by territory and ``group_keys``. The input must include its level codes.

    ``aggregates`` maps output columns to aggregate expressions. If it only lists column names,
    numeric columns are summed, other atomic columns are kept where all values agree, and complex
    types are set to null. All levels share one shuffle; partial aggregation limits skew at the top.
    """
    if not isinstance(aggregates, Mapping):
        aggregates = {
            name: _default_aggregate(measures.schema[name]) for name in aggregates
        }
    grouped = explode_levels(measures, levels).groupBy(*TERRITORY_KEYS, *group_keys)
    return grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def infer_parents(
    base: DataFrame,
    child_levels: Sequence[str],
    parent_levels: Sequence[str],
    graph: LevelGraph = FRANCE,
) -> DataFrame:
    """Infer the parents of higher-level territories from the parents of their zones.

    A code common to all of a territory's zones becomes its parent, with ``basis`` NESTED if it is at
    an ancestor level, or SHARED if other territories of the same level also have that parent.
    Inter-municipal groups can span departments and regions, so they are assigned to the one that
    contains the most members, with ``basis`` MAJORITY.
    """
    child_keys = ["child_level", "child_code"]
    children = explode_levels(base, child_levels, "child").groupBy(child_keys)
    common_codes = children.agg(
        *(common_value(name).alias(name) for name in map(str.lower, parent_levels))
    )
    candidate_links = materialize(
        explode_levels(common_codes, parent_levels, "parent")
        .filter("child_level != parent_level")
        .filter("NOT (child_level = 'EPCI' AND parent_level IN ('DEP', 'REG'))")
        .select(*child_keys, "parent_level", "parent_code")
    )
    sibling_keys = ["child_level", "parent_level", "parent_code"]
    nested_pairs = [
        f"{level}<{ancestor}"
        for level in child_levels
        for ancestor in graph.ancestors(level)
    ]
    is_nested = F.concat_ws("<", "child_level", "parent_level").isin(nested_pairs)
    consensus_links = (
        candidate_links.join(
            candidate_links.groupBy(sibling_keys).count(), sibling_keys
        )
        .withColumn(
            "basis", F.when(is_nested, "NESTED").when(F.expr("count > 1"), "SHARED")
        )
        .filter("basis IS NOT NULL")
        .select(*candidate_links.columns, "basis")
    )
    majority_levels = [level for level in ("DEP", "REG") if level in parent_levels]
    if "EPCI" not in child_levels or not majority_levels:
        return consensus_links
    members = explode_levels(base.filter("epci IS NOT NULL"), majority_levels, "parent")
    members = members.select("epci", "com", "parent_level", "parent_code").distinct()
    majority_links = most_frequent(members, ["epci", "parent_level"], "parent_code")
    return consensus_links.union(majority_links.selectExpr("'EPCI'", "*", "'MAJORITY'"))


def _default_aggregate(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.sum(field.name)
    if isinstance(field.dataType, AtomicType):
        return common_value(field.name)
    return F.lit(None).cast(field.dataType)
