"""Test the code paths for large or skewed data by forcing small block and tile sizes."""

import math
import random
from collections import Counter
from datetime import date
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import geometry, labels
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    scratch_tables,
    collect_sorted_tuples,
)
from waymark import execution
from waymark.functions.boxes import BOX_TYPE
from waymark.operators import graph, ranking
from waymark.operators.addresses import sample_addresses
from waymark.operators.lineage import paths
from waymark.operators.matching import joins
from waymark.operators.spatial import voronoi
from waymark.operators.spatial.dissolving import dissolve
from waymark.operators.spatial.edges import ENDPOINT_COLUMNS
from waymark.operators.spatial.joins import join_boxes
from waymark.operators.spatial.thinning import thin_points


@pytest.fixture
def rng():
    return random.Random(7)


def random_words(rng, count):
    return sorted(
        {"".join(rng.choices("ABCDEF", k=rng.randint(1, 12))) for _ in range(count)}
    )


def test_connected_components_across_blocks(spark, rng):
    edges = [
        (f"{rng.randrange(300):03}", f"{rng.randrange(300):03}") for _ in range(150)
    ]
    edges += [("hub", f"spoke {number}") for number in range(100)]
    expected = [
        (node, min(component))
        for component in geometry.connected_components(edges)
        for node in component
    ]
    result_df = graph.connected_components(
        spark.createDataFrame(edges), rows_per_block=60
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_shortest_distances_across_blocks(spark):
    chain = [(f"{number:02}", f"{number + 1:02}") for number in range(60)]
    edges_df = spark.createDataFrame(
        [*chain, ("05", "50"), ("60", "00"), ("x", "y")], ["origin", "node"]
    )
    result_df = graph.shortest_distances(
        spark.createDataFrame([("00",)], ["node"]), edges_df, 25
    )
    assert collect_sorted_tuples(result_df) == [
        (f"{n:02}", n if n < 50 else n - 44) for n in range(61)
    ]


def test_long_chain_resolves_to_terminal_node(spark):
    nodes_df = spark.range(100).selectExpr("id AS node", "nullif(id + 1, 100) AS next")
    assert collect_sorted_tuples(graph.follow_chains(nodes_df)) == [
        (node, 99, 99 - node) for node in range(100)
    ]


def test_repeated_mergers_into_one_code_are_traced_in_one_iteration(spark, monkeypatch):
    materialize_spy = Mock(wraps=paths.materialize_counted)
    monkeypatch.setattr(paths, "materialize_counted", materialize_spy)
    events_df = spark.range(60).selectExpr(
        "31 AS event_kind",
        "date_add(DATE '2010-01-01', int(id)) AS effective",
        "explode(array(string(id), 'HUB')) AS code_before",
        *(f"'HUB' AS {name}" for name in ("code_after", "name_before", "name_after")),
    )
    start_codes_df = spark.range(60).selectExpr(
        "string(id) AS start_code", "DATE '2009-01-01' start_date"
    )
    traced_df = paths.trace_codes(start_codes_df, events_df, date(2025, 1, 1))
    expected = sorted((str(number), "HUB", 60 - number) for number in range(60))
    assert (
        collect_sorted_tuples(traced_df, "start_code", "end_code", "steps") == expected
    )
    assert materialize_spy.call_count == 1


def test_rows_are_numbered_across_partitions(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).selectExpr("id", "id < 900 AS is_hot")
    numbered_df = ranking.number_rows(df, ["is_hot"], [F.desc("id")], "place")
    assert numbered_df.filter("place = if(is_hot, 900, 1000) - id").count() == 1000


def test_assigned_ids_are_globally_unique_and_deterministic(spark):
    def collect_assigned_ids(df):
        return collect_sorted_tuples(
            ranking.assign_ids(df, ["id"], "given", rows=10**6, above=5)
        )

    assignments = collect_assigned_ids(spark.range(500))
    assert assignments == collect_assigned_ids(spark.range(500).repartition(7))
    assert (
        len({assigned_id for _, assigned_id in assignments if assigned_id > 5}) == 500
    )


@pytest.mark.parametrize(
    ("lowest", "direct"),
    [(0.8, 0), (0.5, 0), (0.45, 0), (0.25, 0), (0.0, 0), (0.25, 10**6)],
)
def test_word_similarity_join_matches_brute_force(
    spark, rng, monkeypatch, lowest, direct
):
    monkeypatch.setattr(joins, "DIRECT_PAIRS", direct)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 8)
    monkeypatch.setattr(joins, "MOST_LOOKUPS", 0)
    words = sorted(
        [*random_words(rng, 150), *("ABCDEFG" * 3 + "é🙂AB"[:n] * 2 for n in range(5))]
    )
    probes_df = spark.createDataFrame(
        [("here", word) for word in words], ["scope", "word"]
    )
    result_df = joins.close_words(
        probes_df, probes_df.toDF("scope", "known_word"), "scope", lowest
    )
    scores = {pair: labels.spelling(*pair) for pair in product(words, words)}
    expected = [
        pair for pair, score in scores.items() if score and round(score, 6) >= lowest
    ]
    assert collect_sorted_tuples(result_df, "word", "known_word") == expected


def test_label_similarity_join_matches_brute_force(spark, rng):
    words = random_words(rng, 12)
    names = sorted(
        {" ".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(150)}
    )
    labels_df = spark.createDataFrame(
        [("here", name) for name in names], ["scope", "label"]
    )
    expected = [pair for pair in product(names, names) if labels.trigram(*pair) >= 0.5]
    assert (
        collect_sorted_tuples(
            joins.find_similar_labels(labels_df, labels_df, "scope", 0.5),
            "label_a",
            "label_b",
        )
        == expected
    )


def test_skewed_and_null_join_keys_are_spread_across_partitions(
    spark, set_option, monkeypatch
):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(execution, "ROWS_PER_TILE", 50)
    skewed_df = spark.range(0, 800, 1, 8).selectExpr(
        "id", "if(id % 10 = 0, string(id), 'hot') AS key"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    null_keys_df = skewed_df.withColumn("key", F.expr("nullif(key, 'hot')"))
    for joined_df, expected_count in (
        (execution.join_groups(skewed_df, key_counts_df, "key", "count", 800), 800),
        (execution.look_up(null_keys_df, key_counts_df, "key", spread_by="id"), 800),
        (
            execution.tiled_join(skewed_df, skewed_df.toDF("count", "key"), ["key"]),
            720**2 + 80,
        ),
    ):
        partition_sizes = Counter(
            pid
            for pid, _ in joined_df.select(F.spark_partition_id(), "count").collect()
        )
        assert (
            partition_sizes.total() == expected_count
            and max(partition_sizes.values()) < expected_count / 3
        )


def test_join_does_not_shuffle_bucketed_table(spark):
    tables_before = scratch_tables(spark)
    df = spark.range(100).selectExpr("struct(id % 50 AS number) AS key", "id")
    bucketed_df = execution.materialize_bucketed(df, "key")
    joined_df = bucketed_df.join(
        execution.force_shuffle_join(df.filter("id < 2").select("key")), "key"
    )

    assert physical_plan(joined_df).count("Exchange") == 1
    assert collect_sorted_tuples(joined_df, "id") == [(0,), (1,), (50,), (51,)]
    assert not spark.catalog.listTables(pattern="waymark_step*")
    execution.release(bucketed_df)
    assert scratch_tables(spark) == tables_before


def test_dissolve_across_blocks(spark, rng):
    cell_size = 7_000.0
    cells = {(i, j) for i, j in product(range(24), repeat=2) if rng.random() < 0.7}
    cell_rings = [[(i, j), (i + 1, j), (i + 1, j + 1), (i, j + 1)] for i, j in cells]
    edges = [
        ("A", *(cell_size * n for n in (*a, *b)))
        for a, b in geometry.edges_of(cell_rings)
    ]
    edges_df = spark.createDataFrame(edges, ["code", *ENDPOINT_COLUMNS])
    (dissolved,) = dissolve(edges_df, ["code"], rows_per_block=60).collect()

    polygons = [
        [list(map(tuple, ring)) for ring in polygon] for polygon in dissolved.outline
    ]
    adjacency = [
        (cell, other)
        for cell in cells
        for other in cells
        if math.dist(cell, other) <= 1
    ]
    expected_areas = sorted(
        len(component) * cell_size**2
        for component in geometry.connected_components(adjacency)
    )
    assert sorted(geometry.area([polygon]) for polygon in polygons) == expected_areas
    assert all(len(set(ring)) == len(ring) for ring in geometry.rings_of(polygons))
    assert (
        dissolved.perimeter_m
        == dissolved.edges * cell_size
        == (5 * len(cells) - len(adjacency)) * cell_size
    )


def test_thinning_across_blocks(spark, rng):
    points = [
        {"point_id": point_id, "x": rng.uniform(0, 90), "y": rng.uniform(0, 20)}
        for point_id in range(200)
    ]
    points_df = spark.createDataFrame(points).selectExpr(
        "*", "'A' AS municipality_code", "2154 AS srid"
    )
    assert_same_rows(
        collect_dicts(thin_points(points_df, rows_per_block=400)), geometry.thin(points)
    )


def test_voronoi_cells_across_tiles(spark, rng, monkeypatch):
    monkeypatch.setattr(voronoi, "SEEDS_PER_TILE", 30)
    grid = [(10.0 * i, 10.0 * j) for i in range(8) for j in range(8)]
    seed_coords = np.array(
        grid + [(rng.randrange(4000), rng.randrange(90, 3000)) for _ in range(6)]
    )
    seeds = [
        ("A", (0.0, 0.0, 4000.0, 3000.0), n, *seed_xy)
        for n, seed_xy in enumerate(seed_coords.tolist())
    ]
    schema = (
        f"municipality_code string, frame {BOX_TYPE}, seed_id long, x double, y double"
    )
    cells = voronoi.voronoi_cells(
        spark.createDataFrame(seeds, schema), (900.0, 50.0)
    ).collect()
    assert len(cells) == len(seeds)
    assert sum(geometry.signed_area(cell.ring) for cell in cells) == pytest.approx(
        4000 * 3000
    )
    for cell in cells:
        distances = np.linalg.norm(np.array(cell.ring)[:, None] - seed_coords, axis=2)
        assert (distances[:, cell.seed_id] <= distances.min(axis=1) + 1e-6).all()


def test_mixed_size_box_join_returns_each_intersecting_pair_once(spark, rng):
    def generate_boxes():
        for box_id in range(80):
            x = rng.randint(-99, 99) * 8.0
            y = rng.randint(-99, 99) * 8.0
            size = 4.0 ** rng.randrange(8)
            yield box_id, (x, y, x + size, y + size * rng.randrange(2))

    left = list(generate_boxes())
    right = list(generate_boxes())
    box_dfs = (
        spark.createDataFrame(rows, f"{side}_no int, {side} {BOX_TYPE}")
        for side, rows in zip("ab", (left, right))
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in product(left, right)
        if max(a[0], b[0]) <= min(a[2], b[2]) and max(a[1], b[1]) <= min(a[3], b[3])
    ]
    assert (
        collect_sorted_tuples(join_boxes(*box_dfs, [], ("a", "b")), "a_no", "b_no")
        == expected
    )


def test_sample_depends_on_seed_but_not_partitioning(odd_country):
    def collect_sample(addresses_df, seed):
        return collect_sorted_tuples(
            sample_addresses(addresses_df, odd_country.areas, 5, seed)
        )

    addresses_df = odd_country.addresses
    assert (
        collect_sample(addresses_df.repartition(5), 1)
        == collect_sample(addresses_df, 1)
        != collect_sample(addresses_df, 2)
    )
