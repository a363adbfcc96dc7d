"""Data quality queries: detect and repair register faults, and audit tags and abbreviations."""

from pyspark.sql import DataFrame, SparkSession

from waymark.execution import materialize
from waymark.operators import quality
from waymark.operators.dictionary.entries import (
    complement_labels,
    label_dictionary,
    register_labels,
    street_labels,
)
from waymark.operators.dictionary.grammar import (
    learn_complement_grammar,
    learn_street_grammar,
)
from waymark.operators.labels.shortening import PLAIN_STREET, shorten
from waymark.operators.labels.tagging import tag_complements, tag_streets
from waymark.plans import repairs
from waymark.plans.dictionaries import DictionaryBuild, plan_street_abbreviations
from waymark.plans.reports import export
from waymark.plans.steps import Steps
from waymark.queries import REGISTER_DATE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse


def detect_label_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad spacing, repeated phrases, ST/STE and unexpected digits in labels, with hints."""
    tables = Tables(spark, data_dir)
    dictionary = label_dictionary(
        register_labels(tables.streets, tables.addresses)
    ).drop("occurs")
    return repairs.detect_faults(Warehouse.scratch(spark), dictionary, tables.lexicon)


def fix_label_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fixes to a stored dictionary and return each faulty label with its correction."""
    return _repair_labels(Warehouse.scratch(spark), Tables(spark, data_dir)).selectExpr(
        "element", "entry", "faults", "fixed_label", "changed", "occurs AS source_rows"
    )


def undo_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repaired address after rolling back the fixes for saint abbreviations (ST/STE)."""
    warehouse = Warehouse.scratch(spark)
    fixes = _repair_labels(warehouse, Tables(spark, data_dir)).filter("changed")
    repairs.undo_label_fixes(warehouse, "WITH_ABBREVIATION")
    labels = repairs.get_current_labels(warehouse)
    history_counts = (
        warehouse.read_or_empty("label_history", labels)
        .groupBy(repairs.ADDRESS_KEYS)
        .count()
    )
    return (
        labels.join(fixes.select("label_id", "fixed_label"), "label_id")
        .join(history_counts, repairs.ADDRESS_KEYS, "left")
        .selectExpr(
            *repairs.ADDRESS_KEYS,
            "fixed_label",
            "entry AS final_label",
            "entry != fixed_label AS undone",
            "int(coalesce(count, 0)) AS history_rows",
        )
    )


def propagate_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate dictionary fixes and return every street and complement with its resulting label."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    _build_label_descriptors(warehouse, tables)
    repairs.propagate_fixes(warehouse, tables.streets, tables.addresses)
    streets = warehouse.read("repaired_streets").selectExpr(
        "'STREET' AS element", "street_code AS address_code", "street_name AS label"
    )
    complements = warehouse.read("repaired_complements")
    return streets.union(
        complements.selectExpr("'COMPLEMENT'", "address_code", "label")
    )


def repair_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-tag the repaired labels and return the descriptors and street types that differ."""
    warehouse = Warehouse.scratch(spark)
    tables = Tables(spark, data_dir)
    _build_label_descriptors(warehouse, tables)
    return repairs.repair_descriptors(warehouse, tables.streets, REGISTER_DATE)


def repair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink complements to their house number's street and return those that changed."""
    addresses = Tables(spark, data_dir).addresses
    return repairs.repair_links(Warehouse.scratch(spark), addresses, REGISTER_DATE)


def audit_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between computed street word roles and those in the register."""
    tables = Tables(spark, data_dir)
    labels = street_labels(tables.streets)
    tagged = tag_streets(labels, learn_street_grammar(tables.streets, tables.lexicon))
    report = quality.audit_tags(labels, tagged).withColumnRenamed(
        "address_code", "street_code"
    )
    return export(Warehouse.scratch(spark), "tag_audit", report)


def audit_complement_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report computed complement word roles and groups that differ from those in the register."""
    tables = Tables(spark, data_dir)
    street_grammar = learn_street_grammar(tables.streets, tables.lexicon)
    complement_grammar = learn_complement_grammar(tables.addresses, street_grammar)
    tagged = materialize(
        tag_complements(complement_labels(tables.addresses), complement_grammar)
    )
    report = quality.audit_complement_tags(tables.addresses, tagged)
    return export(Warehouse.scratch(spark), "complement_tag_audit", report)


def align_short_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each item of a long street name with both the register's and the computed short form."""
    tables = Tables(spark, data_dir)
    return quality.audit_short_labels(
        tables.streets, shorten(plan_street_abbreviations(tables), PLAIN_STREET)
    )


def _repair_labels(warehouse: Warehouse, tables: Tables) -> DataFrame:
    repairs.store_labels(warehouse, register_labels(tables.streets, tables.addresses))
    corrections = quality.get_manual_corrections(tables.lexicon)
    return repairs.fix_labels(warehouse, corrections, tables.lexicon, REGISTER_DATE)


def _build_label_descriptors(warehouse: Warehouse, tables: Tables) -> None:
    build = DictionaryBuild(Steps(warehouse, REGISTER_DATE), tables)
    build.repair_labels()
    build.describe_labels()
