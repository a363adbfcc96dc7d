"""Apply manual parent and name overrides to territories.

An override has an ``override_kind``, a ``territory_code`` and a new value in ``imposed``. Overrides
with an empty field or an unknown code are ignored. If several apply, the highest id takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels
from waymark.operators.updates import update_where

NAMED_LEVELS = ("COM", "ARR", "CV", "DEP", "REG")

# A subdivision serves as both district and canton; its code is right-padded with Z to these lengths.
CODE_LENGTHS = {"ARR": 4, "CV": 5}


def apply_parent_overrides(base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply PARENT overrides to the district and canton of municipalities in the base table."""
    latest_overrides = _filter_overrides(overrides, "PARENT").groupBy(
        F.expr("code AS com")
    )
    latest_overrides = latest_overrides.agg(
        F.expr("max_by(imposed, override_id) AS imposed")
    )
    parent_exprs = {
        level.lower(): _pad_code(level, "imposed") for level in CODE_LENGTHS
    }
    updated = update_where(
        base.join(latest_overrides, "com", "left"), "imposed IS NOT NULL", parent_exprs
    )
    return updated.select(base.columns)


def apply_name_overrides(territories: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply NAME overrides to territories. An override applies at every level with a matching code."""
    code_exprs = {level: _pad_code(level, "code") for level in NAMED_LEVELS}
    latest_overrides = explode_levels(
        _filter_overrides(overrides, "NAME"), code_exprs
    ).groupBy(TERRITORY_KEYS)
    latest_overrides = latest_overrides.agg(
        F.expr("max_by(imposed, override_id) AS imposed")
    )
    joined = territories.join(latest_overrides, TERRITORY_KEYS, "left")
    return joined.withColumn(
        "territory_name", F.coalesce("imposed", "territory_name")
    ).drop("imposed")


def _filter_overrides(overrides: DataFrame, kind: str) -> DataFrame:
    valid_overrides = overrides.filter(
        f"override_kind = '{kind}' AND territory_code != '' AND imposed != ''"
    )
    return valid_overrides.withColumnRenamed("territory_code", "code")


def _pad_code(level: str, code_col: str) -> str:
    return f"rpad({code_col}, greatest(length({code_col}), {CODE_LENGTHS.get(level, 0)}), 'Z')"
