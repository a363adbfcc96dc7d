"""Derive lineage from supplementary sources: merger lists and the former codes of zones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.lexical import lookup
from waymark.operators.graph import follow_chains
from waymark.operators.lineage.paths import trace_paths

# The two islands that left Guadeloupe and got new codes, and the code for places abroad.
RECODED = {"97123": "97701", "97127": "97801"}
ABROAD_CODE = "99999"


def chain_feeds(
    start_codes: DataFrame,
    overrides: DataFrame,
    official_events: DataFrame,
    mergers: DataFrame,
) -> DataFrame:
    """Trace each distinct ``start_code`` from its ``start_date`` through three sources in order.

    Codes in ``overrides`` get their ``end_code`` and ``weight`` directly. The rest are traced through
    ``official_events`` and then, unless deleted, through the ``mergers`` dated after the latest
    official event. Each result row reports the maximum step count of its paths in each feed.
    """
    official_events = materialize(official_events)
    cutoff_date = official_events.agg(F.max("effective")).first()[0]
    paths = trace_paths(
        start_codes.join(overrides, "start_code", "left_anti"),
        official_events,
        date.max,
    )
    recent_mergers = resolve_mergers(
        mergers.filter(F.col("effective") > cutoff_date) if cutoff_date else mergers
    )
    recent_mergers = recent_mergers.selectExpr(
        "start_code end_code", "false deleted", "end_code onward", "mergers"
    )
    traced = (
        paths.join(recent_mergers, ["end_code", "deleted"], "left")
        .groupBy("start_code", F.expr("coalesce(onward, end_code) AS end_code"))
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("max(steps) AS official_steps"),
            F.expr("coalesce(max(mergers), 0) AS list_steps"),
            F.lit(False).alias("overridden"),
        )
    )
    matched_overrides = overrides.join(start_codes, "start_code", "left_semi")
    return traced.union(
        matched_overrides.selectExpr(
            "start_code", "end_code", "weight", "0", "0", "true"
        )
    )


def build_successor_overrides(codes: DataFrame, cities: DataFrame) -> DataFrame:
    """Build overrides for start codes that no feed covers.

    ``RECODED`` codes map to their new code with weight 1. ``ABROAD_CODE`` and ``cities`` made up of
    boroughs are not municipalities, so they get weight 0.
    """
    city_codes = cities.toDF("start_code").distinct().withColumn("is_city", F.lit(True))
    return (
        codes.join(city_codes, "start_code", "left")
        .withColumn("recoded", lookup("start_code", RECODED))
        .filter(f"recoded IS NOT NULL OR is_city OR start_code = '{ABROAD_CODE}'")
        .selectExpr(
            "start_code",
            "coalesce(recoded, start_code) end_code",
            "double(recoded IS NOT NULL) weight",
        )
    )


def resolve_mergers(mergers: DataFrame) -> DataFrame:
    """Resolve each code in a merger-only feed to the end of its merger chain.

    The feed has no splits, so each code has a single ``end_code``. The ``mergers`` column is the
    chain length and ``last_date`` is the date of the final merger.
    """
    transitions = materialize(
        mergers.groupBy(F.expr("code_before AS code"), "effective").agg(
            F.expr("min(code_after) AS end_code")
        )
    )
    dates_by_code = transitions.groupBy("code").agg(
        F.expr("sort_array(collect_list(effective)) AS dates")
    )
    edges = (
        transitions.join(
            dates_by_code.withColumnRenamed("code", "end_code"), "end_code", "left"
        )
        .selectExpr("*", "get(filter(dates, day -> day > effective), 0) AS later")
        .selectExpr(
            "struct(code, effective) AS node",
            "if(later IS NULL, NULL, struct(end_code AS code, later AS effective)) AS next",
        )
    )
    return (
        dates_by_code.selectExpr("struct(code, dates[0] AS effective) AS node")
        .join(follow_chains(edges), "node")
        .join(
            transitions.selectExpr("struct(code, effective) AS last", "end_code"),
            "last",
        )
        .selectExpr(
            "node.code AS start_code",
            "end_code",
            "hops + 1 AS mergers",
            "last.effective AS last_date",
        )
    )


def map_codes_by_predecessor(areas: DataFrame, old_codes: DataFrame) -> DataFrame:
    """Map each old code to the municipalities whose active zones list it as ``former_code``.

    The weight is split equally among them. Unmatched codes in the single-column ``old_codes``
    DataFrame map to themselves.
    """
    mappings = (
        areas.filter("active AND former_code IS NOT NULL")
        .groupBy(F.expr("former_code AS old_code"), "municipality_code")
        .agg(F.expr("count(*) AS zones"))
    )
    return (
        mappings.join(mappings.groupBy("old_code").count(), "old_code")
        .join(old_codes.toDF("old_code"), "old_code", "full")
        .selectExpr(
            "old_code",
            "coalesce(municipality_code, old_code) AS new_code",
            "1 / coalesce(count, 1) AS weight",
            "coalesce(zones, 0) AS zones",
        )
    )
