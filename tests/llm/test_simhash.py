"""Tests for SimHash fingerprints, vantage-point trees and near-duplicate connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.support import collect_sorted_tuples
from waymark.llm.simhash import (
    SAMPLE_PER_SHARD,
    _route_to_shards,
    drop_near_duplicates,
    find_near_duplicates,
    fingerprint_components,
    shard_size,
    simhash,
)
from waymark.llm.vantage import VantageTree


def clustered_fingerprints(seed, count):
    """Generate distinct fingerprints: random values, near-duplicate chains and a cluster sharing its upper 32 bits."""
    rng = random.Random(seed)
    points = [0, 2**64 - 1, *range(1, 700)]
    while len(points) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        points.append(rng.choice(points[700:] or [0]) ^ flip_mask)
        points.append(rng.getrandbits(64))
    return list(dict.fromkeys(points))


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_brute_force(documents, length):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉTÉ Two",
        "a b a b a b a",
        "x\vy\fz\u00a0w v",
        "a b c d",
    ]
    texts.append(" ".join(map(str, range(70_000))))
    actual = collect_sorted_tuples(
        documents(texts).select("doc_id", simhash("text", length))
    )
    assert [bits % 2**64 for _, bits in actual] == [
        brute_force.simhash(t, length) for t in texts
    ]


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_tree_candidates_include_all_pairs_within_distance(distance):
    points = np.array(clustered_fingerprints(5, 3_000), np.uint64)
    is_candidate = np.zeros((len(points), len(points)), bool)
    for half in (0, 1):
        tree = VantageTree.fit(points, half, distance, leaf_size=8)
        leaves = dict(tree.search(points, overlap=False))
        assert sorted(np.concatenate(list(leaves.values()))) == list(range(len(points)))
        assert max(map(len, leaves.values())) <= 8
        for leaf, queries in tree.search(points):
            is_candidate[np.ix_(queries, leaves[leaf])] = True
    assert is_candidate[np.bitwise_count(points[:, None] ^ points) <= distance].all()
    assert distance > 3 or is_candidate.mean() < 0.15


@pytest.mark.parametrize(
    ("distance", "points_per_shard"), [(3, 64), (3, 100_000), (4, 300)]
)
def test_components_match_brute_force(spark, set_option, distance, points_per_shard):
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    points = clustered_fingerprints(distance, 5_000)
    signed_points = np.array(points, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(zip(signed_points), "fingerprint bigint")
    labels = dict(fingerprint_components(df, distance, points_per_shard).collect())

    first_index_by_label = {}
    actual = [
        first_index_by_label.setdefault(labels.get(point, point), i)
        for i, point in enumerate(signed_points)
    ]
    assert actual == brute_force.components(points, distance)


def test_shard_fan_out_stays_low_at_100_million_points():
    rng = np.random.default_rng(1)
    sample = rng.integers(
        1 << 64, size=SAMPLE_PER_SHARD * 10**8 // shard_size(10**8), dtype=np.uint64
    )
    routing_trees = [
        VantageTree.fit(np.unique(sample), half, 3, SAMPLE_PER_SHARD) for half in (0, 1)
    ]
    points = pa.record_batch(
        {
            "fingerprint": rng.integers(1 << 64, size=20_000, dtype=np.uint64).view(
                np.int64
            )
        }
    )
    assert sum(map(len, _route_to_shards(iter([points]), routing_trees))) < 10 * len(
        points
    )


def test_keeps_one_document_per_component_with_edge_case_rows(documents):
    text = " ".join(map(str, range(3_000)))
    rows = [
        (5, text),
        (4, f"{text} more"),
        (None, text.upper()),
        (7, "other"),
        (7, "other"),
    ]
    rows += [(8, None), (9, ""), (None, "nameless")]
    df = documents(rows).selectExpr("*", "1 document", "2 fingerprint", "3 AS row")

    actual = collect_sorted_tuples(find_near_duplicates(df), "doc_id", "component_id")
    assert actual == [
        (4, 4),
        (5, 4),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
        (None, 4),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (4, 2),
        (7, 2),
        (8, 2),
        (None, 2),
    ]


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()
    assert drop_near_duplicates(documents([])).isEmpty()
