"""Convert multi-party dialogues into chat samples, one from each participant's perspective.

In a participant's sample, their turns get the assistant role and everyone else is a named user:

    <|im_start|>user name=ana
    Is it ready?<|im_end|>
    <|im_start|>assistant
    Almost.<|im_end|>

The loss mask covers the text and end marker of each assistant turn. Every turn is tokenized once,
and the samples are assembled from those tokens with DataFrame operations.
"""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from waymark.execution import broadcast_if_small, materialize_counted, spread
from waymark.llm import batches
from waymark.llm.columns import text_or_empty
from waymark.llm.tokenizer_files import read_encoding
from waymark.operators.ranking import number_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT_HEADER = "assistant\n"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_SAMPLE = 512

# Very long whitespace runs overflow the tokenizer's regex stack, so they are encoded in chunks.
_LONG_WHITESPACE = re.compile(r"(\s{1000})")


def rotate_perspectives(
    turns: DataFrame,
    tokenizer_path: str,
    speaker: str = "speaker",
    system_speakers: Sequence[str] = ("system",),
    turns_per_sample: int = TURNS_PER_SAMPLE,
) -> DataFrame:
    """Render rows of (conv_id, turn, ``speaker``, text) as one chat sample per participant.

    Returns conv_id, part, perspective (the speaker in the assistant role), n_turns, text, loss_spans
    (code point offsets into the text, end-exclusive), input_ids and loss_mask. The two turn markers
    get the two ids following the vocabulary in the BPE ranks file. Markers inside a turn's text are
    encoded as plain text, which prevents turn injection.

    Each participant's sample includes every turn. To avoid holding a huge conversation in one task, samples
    are split into parts of ``turns_per_sample`` turns, numbered from 0. Concatenating their texts, ids and
    masks reproduces the unsplit sample exactly. System speakers keep the ``system`` role, and a null
    speaker becomes the user ``unknown``. Neither gets a sample of their own, and a conversation with no
    other speakers is rendered once, with a null perspective.

    Turns are ordered by number (nulls last), then by speaker and text hash. Duplicate rows are kept
    as separate turns, a null text is an empty turn, and rows with null ids form one conversation.
    """
    if turns_per_sample < 1:
        raise ValueError("a sample needs at least one turn")
    tokenizer = read_encoding(tokenizer_path, (TURN_START, TURN_END))
    encode = _list_encoder(tokenizer)

    parts = _split_conversations(turns, speaker, system_speakers, turns_per_sample)
    parts = parts.withColumns(
        {"headers": encode("turns.header"), "bodies": encode("turns.text")}
    )
    participants = F.coalesce(
        "cast", F.array_distinct(F.array_compact("turns.participant"))
    )
    samples = parts.withColumn("perspective", F.explode_outer(participants))
    samples = samples.withColumn("rendered", F.transform("turns", _renderer(tokenizer)))
    return samples.select(
        F.col("conversation.conv_id"),
        "part",
        "perspective",
        F.size("rendered").alias("n_turns"),
        F.array_join("rendered.text", "").alias("text"),
        _loss_spans().alias("loss_spans"),
        F.flatten("rendered.ids").alias("input_ids"),
        F.flatten("rendered.mask").alias("loss_mask"),
    )


def _split_conversations(
    turns: DataFrame,
    speaker: str,
    system_speakers: Sequence[str],
    turns_per_sample: int,
) -> DataFrame:
    """Split conversations into parts of ordered ``turns``, each turn with its user or system header.

    In a multi-part conversation, every part has one row per participant, with ``cast`` holding only
    that participant.
    """
    turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        text_or_empty().alias("text"),
    )
    order = [F.asc_nulls_last("turn"), F.col("speaker"), F.xxhash64("text")]
    numbered = number_rows(turns, ["conversation"], order, "place")

    is_system = F.coalesce(F.col("speaker").isin(*system_speakers), F.lit(False))
    name = F.regexp_replace(F.coalesce("speaker", F.lit(UNKNOWN_SPEAKER)), r"\s+", "_")
    header = F.when(is_system, "system\n").otherwise(
        F.format_string("user name=%s\n", name)
    )
    participant = F.when(~is_system, F.col("speaker"))
    turn = F.struct(
        "place", participant.alias("participant"), header.alias("header"), "text"
    )
    numbered = numbered.withColumn(
        "part", F.expr(f"(place - 1) div {turns_per_sample}")
    )
    grouped = spread(numbered, "conversation", "part").groupBy("conversation", "part")
    parts = grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    multipart_conversations = numbered.filter(f"place = {turns_per_sample + 1}").select(
        "conversation"
    )
    speakers = numbered.filter(participant.isNotNull()).select(
        "conversation", F.array("speaker").alias("cast")
    )
    participants, row_count = materialize_counted(
        speakers.distinct().join(multipart_conversations, "conversation")
    )
    return parts.join(
        broadcast_if_small(participants, row_count), "conversation", "left"
    )


def _renderer(tokenizer: Encoding) -> Callable[[Column, Column], Column]:
    """Return a function mapping a turn and its index to text, ids and mask for the row's ``perspective``."""
    start_ids, end_ids, assistant_ids, newline_ids = (
        F.lit(tokenizer.encode(text, allowed_special="all"))
        for text in (TURN_START, TURN_END, ASSISTANT_HEADER, "\n")
    )

    def render_turn(turn: Column, index: Column) -> Column:
        is_assistant = F.coalesce(
            turn.participant == F.col("perspective"), F.lit(False)
        )
        header = F.when(is_assistant, ASSISTANT_HEADER).otherwise(turn.header)
        prefix_ids = F.concat(
            start_ids,
            F.when(is_assistant, assistant_ids).otherwise(F.col("headers")[index]),
        )
        body_ids = F.concat(F.col("bodies")[index], end_ids)
        segments = (
            (prefix_ids, F.lit(False)),
            (body_ids, is_assistant),
            (newline_ids, F.lit(False)),
        )
        return F.struct(
            is_assistant.alias("is_own"),
            F.concat(
                F.lit(TURN_START), header, turn.text, F.lit(f"{TURN_END}\n")
            ).alias("text"),
            F.concat(*(ids for ids, _ in segments)).alias("ids"),
            F.concat(
                *(F.array_repeat(in_loss, F.size(ids)) for ids, in_loss in segments)
            ).alias("mask"),
        )

    return render_turn


def _loss_spans() -> Column:
    """Return the span of each assistant turn's text and end marker in the concatenated ``rendered`` turns."""
    return F.expr(f"""aggregate(
        rendered,
        struct(0L AS at, cast(array() AS array<struct<start: bigint, end: bigint>>) AS spans),
        (seen, turn) -> struct(
            seen.at + length(turn.text) AS at,
            if(turn.is_own, array_append(seen.spans, named_struct(
                'start', seen.at + {len(TURN_START + ASSISTANT_HEADER)},
                'end', seen.at + length(turn.text) - 1)), seen.spans) AS spans),
        seen -> seen.spans)""")


def _list_encoder(tokenizer: Encoding) -> Callable[[str], Column]:
    """Return an Arrow UDF that encodes each text in an array column to token ids."""

    def encode_text(text: pa.Scalar) -> np.ndarray:
        chunks = _LONG_WHITESPACE.split(text.as_py())
        ids = [
            tokenizer.encode_to_numpy(chunk, disallowed_special=()) for chunk in chunks
        ]
        return np.concatenate(ids).view(np.int32)

    def encode(text_lists: pa.Array) -> pa.Array:
        ids = pa.array(map(encode_text, text_lists.flatten()), pa.list_(pa.int32()))
        offsets = batches.sizes_to_offsets(text_lists.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    return F.arrow_udf(encode, "array<array<int>>")
