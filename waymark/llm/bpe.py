"""Encode texts to BPE token ids and decode them, using the vocabulary in a ``tokenizers`` JSON file.

Results match that library's with no truncation or padding and no special tokens added or skipped.
Merges are applied by ``rank_array``. Only Unicode normalization and pre-tokenization are delegated to
the library, since they depend on its Unicode tables. No shuffle is required.
"""

import json
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waymark.functions.arrays import evaluate_once
from waymark.llm import batches
from waymark.llm.columns import with_fields
from waymark.llm.rank_array import MergeRules

# Per-worker token id cache size. It holds the first short chunks seen, which include the common ones.
REMEMBERED_CHUNKS = 300_000
SHORT_CHUNK = 64
SLICE_BYTES = 1 << 21

_UNSUPPORTED = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_IN_ADDED = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]


class BpeVocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix, loaded from ``path``."""

    def __init__(self, path: str):
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text)
        tokenizer = Tokenizer.from_str(text)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        if (
            any(map(model.get, _UNSUPPORTED))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_IN_ADDED
            )
            or any(
                char + suffix not in vocab
                for char in _BYTE_TO_CHAR
                for suffix in ("", word_suffix)
            )
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = MergeRules(
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._symbols = np.zeros((2, 512), np.int32)
        for char in _BYTE_TO_CHAR:
            self._symbols[:, ord(char)] = vocab[char], vocab[char + word_suffix]
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._drops_white_space = self._words("a \t\n\v\f\rb") == ["a", "b"]
        self._remembered = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self._plain_word = self._plain_word_pattern()

        self._separator = b"" if decoder else b" "
        char_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder
                else token.encode()
            )
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        If whitespace is only a separator, texts are split on it and each distinct chunk is encoded once.
        """
        if self._drops_white_space:
            chunks, offsets = batches.split_words(texts)
        else:
            chunks = texts.cast(pa.string())
            offsets = np.arange(len(texts) + 1)
        chunks = chunks.dictionary_encode()
        cached, cached_ids = (array[:REMEMBERED_CHUNKS] for array in self._remembered)
        cache_indices = (
            pc.index_in(chunks.dictionary, cached).fill_null(-1).to_numpy().copy()
        )
        misses = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached) + np.arange(len(misses))
        cached = pa.concat_arrays([cached, misses])
        cached_ids = pa.concat_arrays([cached_ids, self._encode_chunks(misses)])
        is_short = pc.less_equal(pc.binary_length(cached), SHORT_CHUNK)
        self._remembered = cached.filter(is_short), cached_ids.filter(is_short)
        ids = cached_ids.take(cache_indices[chunks.indices.to_numpy()])
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, skipping null and unknown ids. A null list is treated as empty."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = batches.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                batches.sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _plain_word_pattern(self) -> str:
        """Build a regex for lowercase Latin words that normalization and pre-tokenization leave intact."""
        letters = (char for char in map(chr, range(0x180)) if char.islower())
        byte_level = {
            char: char.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
            for char in letters
        }
        unchanged = [
            char
            for char, encoded in byte_level.items()
            if self._words(f"{char}a{char}") == [f"{encoded}a{encoded}"]
        ]
        return f"^[{''.join(unchanged)}]+$" if unchanged else "$."

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(chunks, self._plain_word), bool)
        data, offsets = batches.utf8_buffers(chunks.filter(is_plain))
        plain_ids = self._encode_words(
            np.array(list(map(ord, _BYTE_TO_CHAR)))[data],
            offsets,
            np.arange(len(offsets)),
            {},
        )
        all_ids = pa.concat_arrays(
            [plain_ids, self._split_and_encode(chunks.filter(~is_plain).to_pylist())]
        )
        return all_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _split_and_encode(self, chunks: list[str]) -> pa.Array:
        """Pre-tokenize and encode chunks. Added tokens become single-symbol words, so they are never merged."""
        words, ends, added = [], [0], {}
        for chunk in chunks:
            for index, part in enumerate(self._added_pattern.split(chunk)):
                if index % 2:
                    added[len(words)] = self._added[part]
                words += "?" if index % 2 else self._words(part)
            ends.append(len(words))
        offsets = batches.sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        return self._encode_words(
            np.frombuffer("".join(words).encode("utf-32-le"), np.uint32),
            offsets,
            ends,
            added,
        )

    def _encode_words(
        self,
        code_points: np.ndarray,
        offsets: np.ndarray,
        ends: Sequence[int],
        added: dict,
    ) -> pa.Array:
        """Encode words from their byte-level code points, returning one id list per consecutive pair of ``ends``."""
        symbols = self._symbols[0, code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._symbols[1, code_points[last_indices]]
        symbols[last_indices[list(added)]] = list(added.values())
        tokens, offsets = self._merges.apply(symbols, offsets)
        return pa.ListArray.from_arrays(offsets[ends].astype(np.int32), tokens)


def encode_texts(documents: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Tokenize each full ``text`` into ``input_ids``.

    The list is empty if the text is null, empty or entirely discarded by the tokenizer. Merges of
    equal rank are applied leftmost first. A special token appearing in a text is encoded as its id.
    Rows are encoded independently, so duplicates get the same ids.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(texts)

    return documents.withColumn(
        "input_ids",
        evaluate_once(
            batches.batched_text_udf(encode, "array<int>", SLICE_BYTES)("text")
        ),
    )


def decode_ids(rows: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode each row's ``input_ids`` into a ``decoded`` column, which is empty if there are no ids.

    If the vocabulary has no decoder, its raw tokens are joined with spaces.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = batches.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )[:-1]
        splits = [
            0,
            *(np.flatnonzero(np.diff(4 * starts // SLICE_BYTES)) + 1),
            len(id_lists),
        ]
        return pa.concat_arrays(
            [
                broadcast_vocab.value.decode(id_lists[start:end])
                for start, end in zip(splits, splits[1:])
            ]
        )

    return rows.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("input_ids").cast("array<int>"))
    )


def round_trip(documents: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Run the equivalent of ``encode_texts`` then ``decode_ids`` in one Python worker instead of two."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return batches.build_struct_array(
            input_ids=ids, decoded=broadcast_vocab.value.decode(ids)
        )

    round_trip_udf = batches.batched_text_udf(
        encode_and_decode, "input_ids array<int>, decoded string", SLICE_BYTES
    )
    return with_fields(documents, round_trip_udf("text"), "input_ids", "decoded")
