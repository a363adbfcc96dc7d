"""Tests for operators and options not covered by any built-in query."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_table,
    collect_dicts,
    collect_sorted_tuples,
)
from waymark.functions.outlines import OUTLINE_TYPE, RING_TYPE, plane_area
from waymark.operators import runs
from waymark.operators.addresses import address_view
from waymark.operators.changes import snapshot_diff
from waymark.operators.json_nodes import flatten_json
from waymark.operators.lineage.events import conform_events
from waymark.operators.lineage.feeds import chain_feeds, build_successor_overrides
from waymark.operators.spatial import coverage, fragments, points
from waymark.operators.territory.levels import FRANCE
from waymark.operators.territory.navigation import navigate
from waymark.operators.territory.overrides import apply_parent_overrides
from waymark.operators.territory.rollup import roll_up


def square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]


@pytest.mark.parametrize(
    ("other", "common"), [("REG", "DEP"), ("EPCI", "COM"), ("CP", "ZA")]
)
def test_common_level_with_departments(other, common):
    assert FRANCE.common_level("DEP", other) == common


def test_default_aggregates_depend_on_column_type(spark):
    rows = [
        ("a", "X", 1, "red", [1]),
        ("a", "X", 2, "red", [2]),
        (None, "X", 4, "blue", []),
    ]
    measures_df = spark.createDataFrame(
        rows, ["com", "dep", "people", "colour", "tags"]
    )
    rollup_df = roll_up(measures_df, ["COM", "DEP"], ["people", "colour", "tags"])
    assert collect_sorted_tuples(rollup_df) == [
        ("COM", "a", 3, "red", None),
        ("DEP", "X", 7, None, None),
    ]


def test_navigate_filters_by_direction_and_level(spark):
    links = [("ZA", "z", "COM", "a"), ("COM", "a", "ARR", "r"), ("COM", "a", "CV", "v")]
    links += [
        ("COM", "b", "ARR", "r"),
        ("ARR", "r", "DEP", "d"),
        ("CV", "v", "DEP", "d"),
    ]
    keys = ["territory_level", "territory_code"]
    input_dfs = (
        spark.createDataFrame(
            [("COM", "a"), ("COM", "a"), ("COM", "b"), ("COM", "d")], keys
        ),
        spark.createDataFrame(
            sorted({node for link in links for node in (link[:2], link[2:])}), keys
        ),
        spark.createDataFrame(
            links, ["child_level", "child_code", "parent_level", "parent_code"]
        ),
    )
    assert collect_sorted_tuples(navigate(*input_dfs, ["UP"], ["DEP", "ZA"])) == [
        ("DEP", "d", "UP", 2)
    ]
    with pytest.raises(ValueError, match="directions"):
        navigate(*input_dfs, ["ACROSS"])


def test_parent_overrides_use_latest_value_and_are_idempotent(spark):
    base_df = spark.createDataFrame(
        [("a", "1", "2"), ("b", "1", "2")], ["com", "arr", "cv"]
    )
    entries = [
        {"override_id": n, "imposed": code}
        for n, code in ((1, "9"), (3, ""), (2, "987"))
    ]
    overrides_df = make_table(
        spark,
        "territory_overrides",
        entries,
        override_kind="PARENT",
        territory_code="b",
    )
    result_df = apply_parent_overrides(base_df, overrides_df)
    assert collect_sorted_tuples(result_df) == [("a", "1", "2"), ("b", "987Z", "987ZZ")]
    assert collect_sorted_tuples(
        apply_parent_overrides(result_df, overrides_df)
    ) == collect_sorted_tuples(result_df)


def test_snapshot_diff_compares_maps_by_content(spark):
    old_df = spark.sql(
        "VALUES (1, map('a', 1, 'b', 2)), (2, map('a', 1)), (3, NULL) AS t(key, m)"
    )
    new_df = spark.sql(
        "VALUES (1, map('b', 2, 'a', 1)), (2, NULL), (4, NULL) AS t(key, m)"
    )
    signs = collect_sorted_tuples(
        snapshot_diff(old_df, new_df, ["key"]), "key", "change_sign"
    )
    assert signs == [(1, "="), (2, "!"), (3, "-"), (4, "+")]


def test_address_view_can_return_all_rows_of_one_level(odd_country):
    tables = odd_country
    territories_df = tables.territory_lists.filter("vintage = 2024")
    view_df = address_view(
        tables.addresses, tables.streets, tables.areas, territories_df, "STREET", False
    )
    expected = collect_sorted_tuples(tables.streets, "street_code", "street_name")
    assert collect_sorted_tuples(view_df, "address_code", "street_name") == expected


def test_chain_feeds_applies_mergers_after_date_corrected_official_events(spark):
    event = {
        "event_kind": "41",
        "effective": "2061-01-01",
        "code_before": "1",
        "code_after": "2",
    }
    corrections_df = spark.createDataFrame(
        [("00002", date(2061, 1, 1), date(2016, 1, 1))],
        ["code_after", "effective", "corrected"],
    )
    official_df = conform_events(
        make_table(spark, "code_events", [event]), corrections_df
    )
    mergers_df = spark.createDataFrame(
        [(date(2015, 1, 1), "00002", "00009"), (date(2019, 1, 1), "00002", "00003")],
        ["effective", "code_before", "code_after"],
    )
    codes_df = spark.createDataFrame(
        zip(["00001", "75056", "97123", "99999"]), ["start_code"]
    )
    overrides_df = build_successor_overrides(
        codes_df, spark.createDataFrame([("75056",), ("75056",), ("13055",)])
    )
    starts_df = codes_df.withColumn("start_date", F.lit(date(2010, 1, 1)))
    assert collect_sorted_tuples(
        chain_feeds(starts_df, overrides_df, official_df, mergers_df)
    ) == [
        ("00001", "00003", 1.0, 1, 1, False),
        ("75056", "75056", 0.0, 0, 0, True),
        ("97123", "97701", 1.0, 0, 0, True),
        ("99999", "99999", 0.0, 0, 0, True),
    ]


def test_flatten_json_preserves_types_and_literal_text(spark):
    valid_json = r' {"a/~": {"": 1.50, "s": "1:", "e": {}}, "d": 1, "d": [[1, 2], "]"], "q": "\"{\u00e9"}'
    invalid_inputs = [
        "[1]",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1}] x',
        '{"a": 1},{}',
        "{",
        None,
    ]
    nodes_df = flatten_json(
        spark.createDataFrame(zip([valid_json, *invalid_inputs]), "note string"), "note"
    )
    assert sorted(
        collect_sorted_tuples(nodes_df, "key_path", "json_type", "leaf_text")
    ) == [
        ("a~1~0", "object", None),
        ("a~1~0/", "number", "1.50"),
        ("a~1~0/e", "object", None),
        ("a~1~0/s", "string", "1:"),
        ("d", "array", "2"),
        ("q", "string", '"{é'),
    ]


def test_run_notes_can_prefer_earlier_runs_and_latest_runs_filter_by_date(spark):
    notes = ['{"a": {"b": 1}}', '{"a": 2, "c": 3}', '{"a": {"d": 4}}']
    log_df = make_table(
        spark,
        "load_log",
        [
            {"run_id": n, "run_notes": note, "data_end": datetime(2024, 1, n + 1)}
            for n, note in enumerate(notes)
        ],
        dataset="D",
        run_status="SUCCESS",
        started_at=datetime(2024, 1, 1),
    )
    merged_df = runs.merge_run_notes(log_df, later_wins=False)
    assert collect_sorted_tuples(merged_df, "key_path", "leaf_text") == [
        ("a/b", "1"),
        ("c", "3"),
    ]
    assert collect_sorted_tuples(
        runs.get_latest_runs(log_df, data_end=date(2024, 1, 2)), "run_id"
    ) == [(1,)]


@pytest.mark.parametrize("through", [4326, 3857])
def test_reprojection_round_trip(spark, through):
    rows = [(120e3, 7000e3, 2154), (1070e3, 2050e3, 4559), (100e3, 240e3, 2972)]
    rows += [(-20e3, 7260e3, 2975), (520e3, 8600e3, 4471)]
    local_df = spark.createDataFrame(rows, ["x", "y", "srid"]).selectExpr(
        "*", "srid AS own"
    )
    round_trip_df = points.reproject(points.reproject(local_df, through), F.col("own"))
    assert_same_rows(collect_dicts(round_trip_df.drop("own")), rows, tolerance=0.001)


def test_extend_lines_at_one_end(spark):
    line = [(0.0, 0.0), (9.0, 9.0), (3.0, 4.0)]
    lines_df = spark.createDataFrame([(line,), (line[:1],), ([],)], f"line {RING_TYPE}")
    assert collect_sorted_tuples(points.extend_lines(lines_df, 0, 10)) == [
        ([*line, (9.0, 12.0)], 5.0)
    ]


def test_compare_geometries_applies_tolerance_and_requires_same_srid(spark):
    def make_outlines_df(*rings, last_srid=1):
        rows = [
            (key, last_srid if key == 3 else 1, [[ring]])
            for key, ring in enumerate(rings)
        ]
        return spark.createDataFrame(rows, f"key int, srid int, outline {OUTLINE_TYPE}")

    def make_points_df(*xs, last_srid=1):
        rows = [(key, last_srid if key == 3 else 1, x, 0.0) for key, x in enumerate(xs)]
        return spark.createDataFrame(rows, ["key", "srid", "x", "y"])

    base_ring = square(0.0, 0.0, 10.0)
    bow_tie = [(0.0, 0.0), (9.0, 9.0), (9.0, 0.0), (0.0, 9.0)]
    redrawn_df = make_outlines_df(
        square(5.0, 0.0, 10.1), square(0.0, 0.0, 12.0), bow_tie, base_ring, last_srid=2
    )
    moved_df = make_points_df(4.0, 6.0, None, 0.0, last_srid=2)
    for old_df, new_df in (
        (make_outlines_df(*[base_ring] * 4), redrawn_df),
        (make_points_df(*[0.0] * 4), moved_df),
    ):
        results = (
            coverage.compare_geometries(old_df, new_df, ["key"], 5)
            .orderBy("key")
            .collect()
        )
        assert [row.reason for row in results] == [
            None,
            "CHANGED",
            "UNMEASURED",
            "ANOTHER_SRID",
        ]
        assert [row.is_same for row in results] == [True, False, False, False]


def test_merging_an_exclave_removes_its_hole(spark):
    exclave = square(4.0, 4.0, 2.0)
    rows = [
        ("A", 1, [[square(0.0, 0.0, 10.0), exclave]]),
        ("B", 1, [[square(20.0, 0.0, 5.0)], [exclave]]),
    ]
    outlines_df = spark.createDataFrame(
        rows, f"code string, srid int, outline {OUTLINE_TYPE}"
    )
    merged_df = fragments.merge_pieces(
        fragments.assign_pieces(outlines_df, "code"), "code"
    )
    metrics_df = merged_df.select(
        "code", plane_area("outline"), F.size(F.flatten("outline"))
    )
    assert collect_sorted_tuples(metrics_df) == [("A", 100.0, 1), ("B", 25.0, 1)]
