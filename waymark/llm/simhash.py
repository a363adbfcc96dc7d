"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so any number of exact copies becomes a single point. The top
levels of each tree are fitted on a bounded sample and partition the points into shards. Every point
is indexed in one home shard and sent as a query (``visiting``) to shards whose boundary it overlaps.
Each shard builds the rest of the tree over its own points and streams the queries through it. The
sample only affects partitioning: the matched pairs are exact.

Shards emit a spanning forest instead of all edges, because a large cluster of near-duplicates
would produce too many.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    join_groups,
    materialize,
    materialize_counted,
    spread,
    stored_step,
)
from waymark.llm import batches
from waymark.llm.columns import document_key
from waymark.llm.vantage import HALF_MASKS, VantageTree
from waymark.llm.winners import select_surviving_rows
from waymark.operators.graph import connected_components, merge_roots

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# More shards mean each point is replicated to more of them, so target this many per tree
# until shards reach the number of points that a task should hold in memory.
SHARDS = 192
FEWEST_PER_SHARD = 1 << 12
MOST_PER_SHARD = 1 << 22
POINTS_PER_LEAF = 128
SAMPLE_PER_SHARD = 16
# Maximum sample size for fitting the top levels of the trees. Beyond this, shards grow instead.
MAX_SAMPLE = 1 << 19


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in more than half of a text's XXH64 shingle hashes.

    A-Z are lower-cased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is treated as one shingle. Null texts and texts without words return zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return batches.batched_text_udf(
        partial(_compute_fingerprints, length=shingle_words), "bigint"
    )(text)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the doc_id, fingerprint and component_id of each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts without words are connected
    to each other. ``component_id`` is null only if every id in the component is null.
    """
    labelled_df = _assign_components(documents, shingle_words, max_distance)
    return labelled_df.selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per component, with its smallest id, even if input rows are duplicated."""
    labelled_df = _assign_components(documents, shingle_words, max_distance)
    return select_surviving_rows(
        documents, labelled_df.selectExpr("document", "document = first AS wins")
    )


def fingerprint_components(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    points_per_shard: int | None = None,
) -> DataFrame:
    """Return the ``component`` of each distinct, non-null ``fingerprint`` that is connected to another."""
    if not 0 <= max_distance <= 64:
        raise ValueError("a distance is between 0 and 64 bits")
    points, num_points = points.select("fingerprint"), max(points.count(), 1)
    fraction = min(
        SAMPLE_PER_SHARD / (points_per_shard or shard_size(num_points)),
        MAX_SAMPLE / num_points,
    )
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 53)) < fraction * (
        1 << 53
    )
    sample = np.unique(
        _to_uint64(points.filter(is_sampled).limit(MAX_SAMPLE).toArrow()["fingerprint"])
    )
    routing_trees = [
        VantageTree.fit(sample, half, max_distance, SAMPLE_PER_SHARD)
        for half in range(len(HALF_MASKS))
    ]

    schema = "shard bigint, visiting boolean, fingerprint bigint"
    routed_df = spread(
        points.mapInArrow(partial(_route_to_shards, tops=routing_trees), schema),
        "shard",
    )
    find_edges = partial(_link_shards, max_distance=max_distance)
    edges = routed_df.sortWithinPartitions("shard", "visiting").mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    return connected_components(edges).toDF("fingerprint", "component")


def shard_size(points: int) -> int:
    """Return the target number of points per shard, given the total number of points."""
    return min(max(points // SHARDS, FEWEST_PER_SHARD), MOST_PER_SHARD)


@stored_step
def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its component's minimum key (``first``)."""
    fingerprints = documents.select(document_key(), simhash("text", shingle_words))
    fingerprints, num_rows = materialize_counted(
        fingerprints.toDF("document", "fingerprint")
    )
    points = fingerprints.groupBy("fingerprint").agg(
        F.expr("min(document) first"), F.expr("count(*) n")
    )
    points, num_points = materialize_counted(points)

    components = fingerprint_components(points, max_distance)
    matched_df = materialize(points.join(components, "fingerprint"))
    representatives = matched_df.groupBy("component").agg(
        F.expr("min(first) first"), F.expr("count(*) size")
    )
    matched_df = join_groups(
        matched_df.drop("first"), representatives, "component", "size", num_points
    )
    unmatched_df = points.join(components, "fingerprint", "left_anti")
    assignments = materialize(
        unmatched_df.unionByName(matched_df.select(*unmatched_df.columns))
    )
    return join_groups(fingerprints, assignments, "fingerprint", "n", num_rows).drop(
        "n"
    )


def _compute_fingerprints(texts: pa.Array, length: int) -> pa.Array:
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    data, word_starts = batches.utf8_buffers(batches.wrap_texts(words, "", " "))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - length + 1, np.minimum(word_counts, 1))
    shingle_offsets = batches.sizes_to_offsets(shingle_counts)
    text_ids = batches.offsets_to_group_ids(shingle_offsets)
    first_word_idx = np.arange(len(text_ids)) + (offsets - shingle_offsets)[text_ids]
    ends = word_starts[np.minimum(first_word_idx + length, offsets[text_ids + 1])] - 1

    shingles = map(
        data.tobytes().__getitem__,
        map(slice, word_starts[first_word_idx].tolist(), ends.tolist()),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(text_ids)).view(np.uint8).reshape(-1, 8)

    # Building per-text byte histograms first reduces the majority vote from 64 passes to 8.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bin_offsets = text_ids * 256
    histograms = (
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts))
        for byte_values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [
            histogram.reshape(-1, 256) @ byte_to_bits.astype(float)
            for histogram in histograms
        ]
    )
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _route_to_shards(
    rows: Iterator[pa.RecordBatch], tops: list[VantageTree]
) -> Iterator[pa.RecordBatch]:
    """Route each point to its home shard in each tree, and to any higher-numbered shards it overlaps.

    Both points of a matching pair overlap each other's shard, so querying in one direction is enough.
    """
    for batch in rows:
        points = _to_uint64(batch["fingerprint"])
        for half, tree in enumerate(tops):
            home_leaves = np.empty(len(points), np.int64)
            for leaf, indices in tree.search(points, overlap=False):
                home_leaves[indices] = leaf
            leaves, indices = zip(*tree.search(points))
            leaves = np.repeat(leaves, list(map(len, indices)))
            indices = np.concatenate(indices)
            routed = {
                "shard": leaves * len(tops) + half,
                "visiting": leaves != home_leaves[indices],
                "fingerprint": points[indices].view(np.int64),
            }
            yield pa.record_batch(routed).filter(leaves >= home_leaves[indices])


def _link_shards(
    rows: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's edges, holding only one shard's own points in memory at a time.

    Rows must be sorted by shard, with each shard's own points before its ``visiting`` queries.
    """
    for shard, shard_runs in groupby(_iter_shard_runs(rows), itemgetter(0)):
        index = _Shard(np.zeros(0, np.uint64), shard % len(HALF_MASKS), max_distance)
        for visiting, runs in groupby(shard_runs, itemgetter(1)):
            runs = map(itemgetter(2), runs)
            if not visiting:
                runs = list(runs)
                index = _Shard(
                    np.concatenate(runs), shard % len(HALF_MASKS), max_distance
                )
            yield from (index.link(run, visiting) for run in runs)
        yield index.forest()


def _iter_shard_runs(
    rows: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in rows:
        shards = batch["shard"].to_numpy()
        visiting = np.asarray(batch["visiting"])
        run_starts = np.flatnonzero(np.diff(2 * shards + visiting, prepend=-1))
        points = np.split(_to_uint64(batch["fingerprint"]), run_starts[1:])
        yield from zip(shards[run_starts], visiting[run_starts], points)


class _Shard:
    """A vantage-point tree over one shard's points, with their connected components so far."""

    def __init__(self, points: np.ndarray, half: int, max_distance: int):
        self.points = points
        self.max_distance = max_distance
        self.tree = VantageTree.fit(points, half, max_distance, POINTS_PER_LEAF)
        self.leaves = dict(self.tree.search(points, overlap=False))
        self.roots = np.arange(len(points))

    def link(self, queries: np.ndarray, visiting: bool) -> pa.RecordBatch:
        """Merge each query's matches into one component. If ``visiting``, return one edge per matched query."""
        first_matches = np.full(len(queries), -1)
        pending_pairs, num_pending = [], 0
        for leaf, indices in self.tree.search(queries) if self.leaves else ():
            members = self.leaves[leaf]
            distances = np.bitwise_count(queries[indices, None] ^ self.points[members])
            query_idx, match_idx = np.nonzero(distances <= self.max_distance)
            query_idx = indices[query_idx]
            match_idx = members[match_idx]
            is_first = first_matches[query_idx] < 0
            first_matches[query_idx[is_first]] = match_idx[is_first]
            pending_pairs.append((first_matches[query_idx], match_idx))
            num_pending += len(match_idx)
            if num_pending > 16 * len(self.points):
                self._join(pending_pairs)
                num_pending = 0
        self._join(pending_pairs)
        matched = np.flatnonzero((first_matches >= 0) & visiting)
        return _build_edge_batch(queries[matched], self.points[first_matches[matched]])

    def forest(self) -> pa.RecordBatch:
        """Return an edge from each non-root point to the root of its component."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.points)))
        return _build_edge_batch(
            self.points[non_roots], self.points[self.roots[non_roots]]
        )

    def _join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        if pairs:
            self.roots = merge_roots(self.roots, *map(np.concatenate, zip(*pairs)))
        pairs.clear()


def _build_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
