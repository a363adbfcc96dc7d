"""Tests for job outputs, idempotency and resuming after an interruption."""

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import collect_sorted_tuples
from waymark.functions.outlines import plane_area
from waymark.operators import addresses, quality
from waymark.operators.dictionary.entries import (
    label_dictionary,
    register_labels,
    street_labels,
)
from waymark.operators.runs import check_dataset_staleness
from waymark.operators.spatial.snapping import snap_borders
from waymark.operators.territory.measures import compute_population_totals
from waymark.plans import dictionaries, geometry, publishing, repairs, territories
from waymark.plans.publishing import Publication, publish
from waymark.plans.steps import Steps

DAY = date(2024, 1, 1)
LATER = date(2025, 1, 1)


@pytest.fixture
def steps(store):
    return Steps(store, DAY)


@contextmanager
def unchanged(store, *tables):
    versions = [store.version(table) for table in tables]
    assert all(versions)
    yield
    assert [store.version(table) for table in tables] == versions


def test_publish_preserves_ids_and_history_after_interruption(spark, store, stopped_at):
    publication = Publication("things", ("name",), "thing_id")

    def publish_snapshot(**values):
        snapshot_df = spark.createDataFrame(
            list(values.items()), "name string, value int"
        )
        return sorted(
            map(tuple, publish(store, publication, snapshot_df, DAY).table.collect())
        )

    assert publish_snapshot(a=1, b=None, c=3) == [
        ("a", 1, 1),
        ("b", None, 2),
        ("c", 3, 3),
    ]
    with stopped_at("things"):
        publish_snapshot(a=1, b=2)
    assert publish_snapshot(a=1, b=2) == [("a", 1, 1), ("b", 2, 2)]
    with unchanged(store, "things", publication.history):
        publish_snapshot(a=1, b=2)
    assert publish_snapshot(a=1, b=2, d=4)[-1] == ("d", 4, 4)
    history = collect_sorted_tuples(
        store.read(publication.history), "change_sign", "changed_on", "before_image"
    )
    assert [
        (sign, day, json.loads(before_image)) for sign, day, before_image in history
    ] == [
        ("!", DAY, {"name": "b", "value": None, "thing_id": 2}),
        ("-", DAY, {"name": "c", "value": 3, "thing_id": 3}),
    ]


def test_publishing_addresses_is_idempotent(store, odd_country):
    snapshot_df = addresses.register_snapshot(
        odd_country.addresses, odd_country.streets
    )

    def publish_snapshot():
        publishing.publish_dictionaries(store, addresses.snapshot_entries(snapshot_df))
        publishing.publish_coordinates(store, snapshot_df)
        return publishing.publish_addresses(store, snapshot_df, DAY).table

    ids = collect_sorted_tuples(publish_snapshot(), "address_code", "address_id")
    assert collect_sorted_tuples(store.read(publishing.CROSS_REFERENCE.table)) == ids
    assert store.read("orphan_addresses").count() == snapshot_df.count() - len(ids)
    publications = [
        publishing.ADDRESSES,
        publishing.COORDINATES,
        *publishing.DICTIONARIES.values(),
    ]
    with unchanged(
        store,
        publishing.CROSS_REFERENCE.table,
        *(publication.table for publication in publications),
    ):
        publish_snapshot()


def test_zone_parent_id_is_null_after_parent_is_deleted(spark, store):
    def publish_snapshot(*rows):
        hierarchy_df = spark.createDataFrame(
            rows, ["address_code", "address_level", "parent_code"]
        )
        blank_columns = dict.fromkeys(publishing.ADDRESS_FIELDS[2:], F.lit(""))
        published_df = publishing.publish_addresses(
            store, hierarchy_df.withColumns(blank_columns), DAY
        ).table
        return collect_sorted_tuples(
            published_df, "address_code", "address_id", "parent_id"
        )

    assert publish_snapshot(("A", "AREA", "S"), ("S", "STREET", "A")) == [
        ("A", 1, 2),
        ("S", 2, 1),
    ]
    assert publish_snapshot(("A", "AREA", "S")) == [("A", 1, None)]


def test_territory_build_resumes_and_update_preserves_altitudes(
    store, odd_country, stopped_at
):
    previous_year_steps = Steps.of_vintage(store, 2023)
    with stopped_at("territories"):
        territories.build_territories(previous_year_steps, odd_country)
    assert store.log.latest("territories")["run_status"] == "ERROR"
    with unchanged(store, "base_territories", "postal_territories"):
        territories.build_territories(previous_year_steps, odd_country)
    assert set(
        collect_sorted_tuples(check_dataset_staleness(store.log.table()), "reason")
    ) == {("FRESH",)}

    territories.update_altitudes(store, odd_country, 2023)
    update_mode = territories.BuildMode.UPDATE
    published_df = territories.release_territories(
        Steps(store, DAY), odd_country, update_mode
    ).table
    assert not store.read("base_territories").filter(f"geo_date = '{DAY}'").isEmpty()
    assert published_df.filter("territory_code = '01020'").first().attributes == {
        "z_min": "-4",
        "z_max": "7",
    }
    with unchanged(store, "base_territories", "published_territories"):
        territories.release_territories(
            Steps(store, DAY, force=True), odd_country, update_mode
        )
    belgium_result = publishing.publish_territories(
        store, store.read("territories").limit(1), DAY, "BE"
    )
    assert belgium_result.table.count() == published_df.count() + 1


def test_territories_can_be_built_from_municipality_postcode_zones(odd_country):
    expected_df = (
        territories.derive_base_table(odd_country, 2024)
        .drop("za", "zone_name")
        .distinct()
    )
    postcode_zones_df = territories.derive_base_table(
        territories.with_postcode_zones(odd_country), 2024
    )
    assert collect_sorted_tuples(
        postcode_zones_df.filter("za = com || '-' || cp"), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_only_missing_altitudes_are_retried(store, odd_country):
    initial_rows = collect_sorted_tuples(
        territories.update_altitudes(store, odd_country, 2024)
    )
    sources_without_downloads = odd_country.replace(
        downloads=odd_country.downloads.limit(0)
    )
    assert (
        collect_sorted_tuples(
            territories.update_altitudes(store, sources_without_downloads, 2024)
        )
        == initial_rows
    )
    assert (
        store.rows_written("municipality_altitudes")
        == store.read("missing_altitudes").count()
        > 0
    )


def test_zone_update_is_idempotent(store, odd_country):
    updated_df = territories.update_zones(store, odd_country, LATER).filter(
        "outcome = 'UPDATED'"
    )
    assert store.read("zones_history").count() == updated_df.count() > 0
    assert set(collect_sorted_tuples(updated_df, "municipality_date")) == {(LATER,)}
    assert store.read("moved_streets").count() == sum(
        row.streets_moved for row in updated_df.collect()
    )
    with unchanged(store, "zones", "zones_history", "moved_streets", "moved_addresses"):
        territories.update_zones(store, odd_country, LATER)


def test_rollup_refresh_writes_only_changed_rows(store, odd_country):
    old_df, new_df = (
        compute_population_totals(odd_country.boundaries.filter(f"vintage = {year}"))
        for year in (2023, 2024)
    )
    territories.refresh_rollup(store, "people", old_df)
    result = territories.refresh_rollup(store, "people", new_df)
    assert collect_sorted_tuples(result.table) == collect_sorted_tuples(new_df)
    assert store.rows_written("people") == result.changes.count() < new_df.count()
    with unchanged(store, "people"):
        territories.refresh_rollup(store, "people", new_df)


def test_restated_rows_are_archived(spark, store):
    rows = [
        ("COM", code, population, 1, DAY)
        for code, population in (("01001", 5.0), ("01002", 7.0))
    ]
    store.replace(
        "people",
        spark.createDataFrame(
            rows,
            "territory_level string, territory_code string, n double, source_codes long,"
            " geography_date date",
        ),
    )
    merger_df = spark.createDataFrame(
        [(32, LATER, "01001", "01002", "A", "B")],
        [
            "event_kind",
            "effective",
            "code_before",
            "code_after",
            "name_before",
            "name_after",
        ],
    ).withColumn("event_kind", F.expr("int(event_kind)"))
    territories.restate_measures(store, "people", ["n"], merger_df, LATER)
    assert collect_sorted_tuples(
        store.read("people"), "territory_level", "territory_code", "n"
    ) == [
        ("COM", "01002", 12.0),
        ("COM_A_2024-01-01", "01001", 5.0),
        ("COM_A_2024-01-01", "01002", 7.0),
        ("DEP", "01", 12.0),
        ("PAYS", "FR", 12.0),
    ]
    with unchanged(store, "people"):
        territories.restate_measures(store, "people", ["n"], merger_df, LATER)


def test_geometry_build_resumes_after_last_completed_stage(
    store, steps, odd_country, stopped_at
):
    with stopped_at("simplified_zone_outlines"):
        geometry.build_geometry(steps, odd_country, absorb_fragments=True)
    with unchanged(store, "zone_outlines", "filled_zone_outlines"):
        outlines_df = geometry.build_geometry(steps, odd_country, absorb_fragments=True)
    assert not outlines_df.filter(
        "territory_level = 'PDC_PPDC' AND size(outline) > 0"
    ).isEmpty()
    municipalities_df = geometry.load_municipality_outlines(odd_country, 2024)
    assert total_area(store.read("zone_outlines")) == pytest.approx(
        total_area(municipalities_df)
    )
    pairs_df = store.read("territory_neighbours").selectExpr(
        "*", "explode(neighbours) AS other"
    )
    assert (
        collect_sorted_tuples(pairs_df, "territory_code", "other")
        == collect_sorted_tuples(pairs_df, "other", "territory_code")
        != []
    )


def test_zones_can_be_built_from_snapped_outlines(store, odd_country, stopped_at):
    with stopped_at("filled_zone_outlines"):
        geometry.build_geometry(Steps.of_vintage(store, 2023), odd_country, snap=True)
    snapped_df = store.read("snapped_boundaries")
    assert not snapped_df.filter("moved_vertices > 0").isEmpty()
    assert total_area(store.read("zone_outlines")) == pytest.approx(
        total_area(snapped_df), abs=0.01
    )
    assert ("03000",) in collect_sorted_tuples(
        store.read("broken_outlines"), "municipality_code"
    )


def total_area(outlines_df):
    return outlines_df.select(F.sum(plane_area("outline"))).first()[0]


def test_stored_outlines_are_snapped_and_filled(store, odd_country):
    geometry.snap_outlines(
        store, geometry.load_municipality_outlines(odd_country, 2023)
    )
    assert snap_borders(store.read("snapped_outlines")).isEmpty()

    outlines_df = geometry.load_municipality_outlines(odd_country, 2024)
    filled_area = sum(
        gap.plane_area
        for gap in geometry.fill_outlines(store, outlines_df).filter("filled").collect()
    )
    assert total_area(store.read("filled_outlines")) - total_area(
        outlines_df
    ) == pytest.approx(filled_area)
    assert filled_area > 0


def test_only_missing_neighbour_lists_are_backfilled(store, odd_country):
    outlines_df = geometry.load_municipality_outlines(odd_country, 2024)
    levels = {"COM": "municipality_code"}
    geometry.update_neighbours(
        store, outlines_df.filter("municipality_code != '01430'"), levels
    )
    geometry.update_neighbours(store, outlines_df, levels, missing_only=True)
    neighbours = dict(
        collect_sorted_tuples(
            store.read("territory_neighbours"), "territory_code", "neighbours"
        )
    )
    assert neighbours["01430"] == ["01330", "01420"] and "01430" in neighbours["01330"]
    assert store.rows_written("territory_neighbours") == 3


def test_label_history_is_not_duplicated_on_retry(store, odd_country, stopped_at):
    def apply_corrections():
        corrections_df = quality.get_manual_corrections(odd_country.lexicon)
        return repairs.fix_labels(
            store, corrections_df, odd_country.lexicon, DAY, redo=True
        )

    labels_df = register_labels(odd_country.streets, odd_country.addresses)
    original_rows = collect_sorted_tuples(repairs.store_labels(store, labels_df))
    with stopped_at("labels"):
        apply_corrections()
    changed_rows = apply_corrections().filter("changed").collect()
    assert (
        store.read("label_history").count()
        == sum(row.occurs for row in changed_rows)
        > 0
    )

    for fault in quality.FAULTS:
        repairs.undo_label_fixes(store, fault)
    assert collect_sorted_tuples(store.read("labels")) == original_rows
    assert store.read("label_history").isEmpty()

    store.replace("label_references", store.read("label_references").limit(0))
    with unchanged(store, "labels", "label_history"), pytest.raises(
        repairs.RepairMismatchError
    ):
        apply_corrections()


def test_link_repair_is_idempotent(store, odd_country):
    repair_count = repairs.repair_links(store, odd_country.addresses, DAY).count()
    repairs.repair_links(store, odd_country.addresses, LATER)
    assert repairs.repair_links(
        store, store.read("repaired_addresses"), LATER
    ).isEmpty()
    assert store.read("link_history").count() == repair_count > 0
    assert store.read("repaired_addresses").count() == odd_country.addresses.count()


def test_link_repair_mismatch_commits_no_changes(store, odd_country):
    with pytest.raises(repairs.RepairMismatchError):
        repairs.repair_links(
            store, odd_country.addresses.union(odd_country.addresses), DAY
        )
    assert not store.exists("link_history") and not store.exists("repaired_addresses")

    repairs.repair_links(store, odd_country.addresses, DAY)
    store.append("link_history", store.read("link_history"))
    with unchanged(store, "link_history", "repaired_addresses"), pytest.raises(
        repairs.RepairMismatchError
    ):
        repairs.repair_links(store, odd_country.addresses, DAY)


def test_rebuild_preserves_ids_history_and_reverted_repairs(store, steps, odd_country):
    dictionaries.DictionaryBuild(steps, odd_country).repair_labels()
    repairs.undo_label_fixes(store, "WITH_ABBREVIATION")
    labels, history = (
        collect_sorted_tuples(store.read(table))
        for table in ("labels", "label_history")
    )

    new_street_df = odd_country.streets.filter("active").limit(1)
    new_street_df = new_street_df.withColumns(
        {"street_code": F.lit("NEW"), "street_name": F.lit("RUE  NEUVE")}
    )
    updated_sources = odd_country.replace(
        streets=odd_country.streets.union(new_street_df)
    )
    dictionaries.DictionaryBuild(steps, updated_sources).repair_labels()
    assert (
        collect_sorted_tuples(store.read("labels").filter("entry != 'RUE NEUVE'"))
        == labels
    )
    assert (
        collect_sorted_tuples(
            store.read("label_history").filter("address_code != 'NEW'")
        )
        == history
        != []
    )
    assert not store.read(repairs.UNDONE_FIXES_TABLE).isEmpty()


def test_repaired_streets_have_recomputed_roles_types_and_short_names(
    store, steps, odd_country
):
    build = dictionaries.DictionaryBuild(steps, odd_country)
    streets_df = odd_country.streets
    build.repair_labels()
    build.describe_labels()
    repairs.propagate_fixes(store, streets_df, odd_country.addresses)
    renamed_df = store.read("repaired_streets").join(
        streets_df, ["street_code", "street_name"], "anti"
    )
    assert not renamed_df.isEmpty()
    for street in renamed_df.collect():
        assert len(street.descriptors) == len(street.street_name.split())
        assert street.short_name == street.street_name

    for _ in range(2):
        faults_df = repairs.repair_descriptors(store, streets_df, DAY, copy=True)
    assert store.read("descriptor_history").count() == faults_df.count() > 0
    repaired_df = store.read("repaired_streets")
    mismatches_df = quality.find_descriptor_mismatches(
        street_labels(repaired_df), store.read("label_forms"), repaired_df
    )
    assert mismatches_df.isEmpty()


def test_dictionaries_reference_each_row_once(store, steps, odd_country, tmp_path):
    corrections_path = tmp_path / "corrections.csv"
    corrections_path.write_text(
        "element;faulty_label;correction\nSTREET;RUE DE LA DE LA GARE;RUE NEUVE\n"
    )
    entries_df = dictionaries.DictionaryBuild(
        steps, odd_country, str(corrections_path)
    ).run()
    reference_counts_df = (
        store.read("dictionary_references").groupBy("entry_id").count()
    )
    assert collect_sorted_tuples(reference_counts_df) == collect_sorted_tuples(
        entries_df, "entry_id", "occurs"
    )
    assert collect_sorted_tuples(
        store.read("label_forms").filter("entry = 'RUE NEUVE'"), "tags"
    ) == [("VN",)]
    assert not store.read("word_index").filter("word = 'NEUVE'").isEmpty()
    live_streets_df = dictionaries.build_element_view(
        store, odd_country.areas, "STREET", live_only=True
    )
    assert (
        live_streets_df.count()
        == odd_country.streets.filter("active AND publishable").count()
    )
    with unchanged(
        store, "labels", "word_counts", "firstnames", "label_forms", "street_dictionary"
    ):
        dictionaries.DictionaryBuild(steps, odd_country, str(corrections_path)).run()


def test_word_index_supports_incremental_updates(spark, store):
    def make_dictionary(*names):
        labels_df = spark.createDataFrame(
            [("STREET", name) for name in names], ["element", "entry"]
        )
        return label_dictionary(labels_df)

    dictionaries.index_words(store, make_dictionary("LE PONT", "LA GRAE"))
    updated_index_df = dictionaries.index_words(
        store, make_dictionary("LA GARE"), only=make_dictionary("LA GRAE", "LA GARE")
    )
    assert collect_sorted_tuples(updated_index_df, "word") == [("GARE",), ("PONT",)]
