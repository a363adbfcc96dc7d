"""Segment index join keys: words within an edit distance threshold always share a key.

An indexed word allowing k edits is split into k + 1 segments, so any similar word contains one of
them unchanged, near its original position. A key hashes the indexed word's length, the segment number
and the segment text. See Li, Deng, Wang and Feng, "Pass-Join" (2011).
"""

from waymark.functions.arrays import let

# Longer words have too many possible segment positions, so they are indexed by length only.
MAX_SEGMENTED_LENGTH = 24


def index_keys_sql(word: str, edit_ratio: str) -> str:
    """Build SQL for a word's index keys, allowing edits up to ``edit_ratio`` of a pair's mean length."""
    length = f"length({word})"
    key = let(
        f"hash({length}, number, substr({word}, start + 1, width))",
        **_segment_bounds_sql(length),
    )
    keys = let(
        f"transform(sequence(0, parts - 1), number -> {key})",
        parts=_segment_count_sql(length, edit_ratio),
    )
    return f"if({length} > {MAX_SEGMENTED_LENGTH}, array(hash({length})), {keys})"


def probe_keys_sql(
    word: str, indexed_length: str, edit_ratio: str, index_edit_ratio: str
) -> str:
    """Build SQL for the probe keys that find words of ``indexed_length`` within ``edit_ratio``.

    With d edits, one of the first d + 1 segments is unchanged and is preceded by exactly as many edits
    as segments. This narrows its possible positions, unless the word has too few segments.
    """
    length_diff = f"(length({word}) - {indexed_length})"
    max_edits = f"int({edit_ratio} * ((length({word}) + {indexed_length}) DIV 2))"
    edits_before = "if(edits < parts, number, edits)"
    edits_after = "if(edits < parts, edits - number, edits)"
    key = f"hash({indexed_length}, number, substr({word}, offset + 1, width))"
    segment_keys = let(
        f"if(earliest > latest, array(), transform(sequence(earliest, latest), offset -> {key}))",
        **_segment_bounds_sql(indexed_length),
        earliest=f"greatest(start + greatest(-{edits_before}, {length_diff} - {edits_after}), 0)",
        latest=f"least(start + least({edits_before}, {length_diff} + {edits_after}), length({word}) - width)",
    )
    keys = let(
        f"array_distinct(flatten(transform(sequence(0, least(edits, parts - 1)), number -> {segment_keys})))",
        edits=max_edits,
        parts=_segment_count_sql(indexed_length, index_edit_ratio),
    )
    return f"""CASE WHEN abs({length_diff}) > {max_edits} THEN array()
        WHEN {indexed_length} > {MAX_SEGMENTED_LENGTH} THEN array(hash({indexed_length})) ELSE {keys} END"""


def _segment_count_sql(length: str, edit_ratio: str) -> str:
    """Build SQL for the segment count. The edit allowance is largest when every edit is an insertion."""
    max_edits = f"int({edit_ratio} * {length} / (1 - {edit_ratio} / 2))"
    return f"greatest(least({max_edits} + 1, {length}), 1)"


def _segment_bounds_sql(length: str) -> dict[str, str]:
    """Build SQL for the bounds of segment ``number`` of ``parts``. Leading segments are probed most, so are wider."""
    base_width = f"int({length} DIV parts)"
    remainder = f"{length} % parts"
    return {
        "start": f"number * {base_width} + least(number, {remainder})",
        "width": f"{base_width} + int(number < {remainder})",
    }
