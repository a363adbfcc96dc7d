"""Parse and validate the official file of municipality changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import clean_label, iso_date


def validate_events(raw_events: DataFrame) -> DataFrame:
    """Add a ``rejection`` reason to raw, string-typed event rows. It is null for valid rows."""
    rejection = (
        F.when(_parse_small_int("event_kind").isNull(), "BAD_KIND")
        .when(iso_date("effective").isNull(), "BAD_DATE")
        .when(
            F.expr("(length(code_before) BETWEEN 1 AND 5) IS NOT TRUE"),
            "BAD_CODE_BEFORE",
        )
        .when(
            F.expr("(length(code_after) BETWEEN 1 AND 5) IS NOT TRUE"), "BAD_CODE_AFTER"
        )
    )
    return raw_events.withColumn("rejection", rejection)


def conform_events(
    raw_events: DataFrame, date_overrides: DataFrame | None = None
) -> DataFrame:
    """Drop invalid events, cast column types, restore leading zeros in codes and deduplicate.

    ``date_overrides`` fixes known source errors with a ``corrected`` date, keyed by ``code_after``
    and ``effective``.
    """
    typed_columns = {
        "event_kind": _parse_small_int("event_kind"),
        "effective": iso_date("effective"),
        "code_before": F.lpad("code_before", 5, "0"),
        "code_after": F.lpad("code_after", 5, "0"),
        "article_before": _parse_small_int("article_before"),
        "article_after": _parse_small_int("article_after"),
    }
    events = (
        validate_events(raw_events)
        .filter("rejection IS NULL")
        .withColumns(typed_columns)
    )
    if date_overrides is not None:
        with_overrides = events.join(
            date_overrides, ["code_after", "effective"], "left"
        )
        events = with_overrides.withColumn(
            "effective", F.coalesce("corrected", "effective")
        )
    return events.select(raw_events.columns).distinct()


def filter_municipality_events(events: DataFrame) -> DataFrame:
    """Keep conformed events whose source and destination are both full municipalities."""
    return events.filter("type_before = 'COM' AND type_after = 'COM'")


def drop_noop_changes(events: DataFrame) -> DataFrame:
    """Drop merger-type changes (kind 34) that leave both the code and the name unchanged."""
    return events.filter(
        "event_kind != 34 OR code_before != code_after OR NOT name_before <=> name_after"
    )


def merger_members(events: DataFrame, since: date) -> DataFrame:
    """Return the members merged into each municipality after ``since``, with its ``mergers`` count.

    A municipality that merged several times is not listed as its own member if it already had
    the merged name.
    """
    clean_names = {
        side: F.coalesce(clean_label(f"name_{side}"), F.lit(""))
        for side in ("before", "after")
    }
    mergers = events.filter("event_kind BETWEEN 31 AND 34").filter(
        F.col("effective") > since
    )
    mergers = mergers.withColumns(clean_names).withColumnRenamed(
        "code_after", "municipality_code"
    )
    merger_counts = mergers.groupBy("municipality_code").agg(
        F.expr("int(count(DISTINCT effective, after)) AS mergers")
    )
    return (
        mergers.join(merger_counts, "municipality_code")
        .filter("mergers = 1 OR before != after")
        .groupBy("municipality_code", F.expr("code_before AS member_code"), "effective")
        .agg(
            F.expr("min(name_before) AS member_name"), F.expr("max(mergers) AS mergers")
        )
    )


def _parse_small_int(column: str) -> Column:
    return F.regexp_extract(column, r"\A[0-9]{1,4}\z", 0).try_cast("int")
