"""Work on Arrow batches of texts as flat NumPy arrays, a bounded number of bytes at a time."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions import column

# Working arrays take up to a few hundred times the room of their text.
SLICE_BYTES = 1 << 19


def batched_text_udf(
    function: Callable[..., pa.Array], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that hands ``function`` slices of texts, and of any further arguments.

    A slice has no nulls and about ``slice_bytes`` of text, or one whole text that is longer.
    """

    def apply(texts: pa.Array, *others: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        parts = [
            function(texts[rows], *(other[rows] for other in others))
            for rows in slice_ranges(texts, slice_bytes)
        ]
        return pa.concat_arrays(parts)

    apply.__name__ = getattr(function, "func", function).__name__
    udf = F.arrow_udf(apply, returns)
    return lambda text, *others: udf(column(text).cast("string"), *others)


def slice_ranges(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Ranges of rows whose texts begin within the same ``slice_bytes``."""
    _, bounds = utf8_buffers(texts)
    # Empty texts need room too.
    starts = bounds[:-1] + 64 * np.arange(len(texts))
    cuts = [0, *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1), len(texts)]
    return map(slice, cuts, cuts[1:])


def slice_batches(
    rows: Iterator[pa.RecordBatch], text: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``slice_bytes`` in the column ``text``."""
    return (
        batch[part] for batch in rows for part in slice_ranges(batch[text], slice_bytes)
    )


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the bounds of each text in them. The bytes are not copied."""
    _, offsets, data = texts.buffers()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    bounds = np.frombuffer(
        offsets, np.int64 if large else np.int32, texts.offset + len(texts) + 1
    )
    bounds = bounds[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def wrap_texts(texts: pa.Array, before: str, after: str) -> pa.Array:
    """Each text between two fixed ones."""
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and the bounds of each text's words in it."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(is_word),
        sizes_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The group of each element, given the bounds of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_overlapping_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join the ranges that overlap. Those that only touch stay apart."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] >= reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def count_code_points(
    data: np.ndarray, origins: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """The number of characters between byte offsets of UTF-8 ``data`` and their ``origins``."""
    trailing = np.flatnonzero((data & 0xC0) == 0x80)
    between = np.searchsorted(trailing, offsets) - np.searchsorted(trailing, origins)
    return offsets - origins - between


def build_list_array(owners: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """One list for each of ``rows`` rows, from values that are sorted by the row that owns them."""
    bounds = np.searchsorted(owners, np.arange(rows + 1))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_sparse_counts(table: np.ndarray) -> pa.RecordBatch:
    """A task's counts, in the form that ``summed_cells`` adds up."""
    cells = np.flatnonzero(table)
    return pa.record_batch(
        {"cell": cells, "amount": table.ravel()[cells].astype(np.float64)}
    )


def sum_sparse_counts(
    frame: DataFrame, count: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Add up the ``nonzero_cells`` that ``count`` yields for each partition's batches.

    Spark does the adding, so only one table of this shape is collected, however large the input.
    """
    partial_sums = frame.mapInArrow(count, "cell bigint, amount double")
    sums = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    table = np.zeros(shape)
    table.ravel()[sums["cell"].to_numpy()] = sums["amount"].to_numpy()
    return table
