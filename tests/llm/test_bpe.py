"""Tests that compare BPE encoding and decoding with the `tokenizers` library. The edge-case texts are synthetic."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.support import physical_plan, collect_dicts
from waymark.llm import bpe, rank_array
from waymark.llm.bpe import BpeVocabulary, decode_ids, encode_texts, round_trip
from waymark.llm.tokenizer_files import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's THEY'LL 'tis 3.14 x²",
    "e\u0301te\u0301 \u0301 İstanbul ΟΔΟΣ ẞ",
    "a\u00a0b\u2003c\u0085d\x1ce\u200bf\x00",
    "漢字 😀👍🏽 a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|",
    "a" * 95 + " " + "a" * 96 + " " + "a" * 97,
    "=" * 5_000 + "thequickbrownfox" * 500,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = resolve_tokenizer_path(request.param)
    return BpeVocabulary(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_case_texts_match_reference_regardless_of_cache_size(pair, monkeypatch):
    assert_matches_reference_tokenizer(pair, EDGE_CASE_TEXTS)
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 3)
    for _ in range(2):
        assert_matches_reference_tokenizer(pair, EDGE_CASE_TEXTS[::-1])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ab'st1 .\né")))
def test_arbitrary_texts_match_reference(pair, texts):
    assert_matches_reference_tokenizer(pair, texts)


def test_round_trip_is_lossless_when_vocabulary_has_decoder():
    vocabulary = BpeVocabulary(resolve_tokenizer_path("byte_bpe_50k.json"))
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(EDGE_CASE_TEXTS))).to_pylist()
        == EDGE_CASE_TEXTS
    )


def test_rank_array_and_heap_merge_leftmost_lowest_rank_pair_first():
    rng = random.Random(5)
    pairs = dict.fromkeys(
        (rng.randrange(3 + n // 3), rng.randrange(3 + n // 3)) for n in range(40)
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}

    def apply_merges(word):
        while candidates := [
            (ranks[pair], n)
            for n, pair in enumerate(zip(word, word[1:]))
            if pair in ranks
        ]:
            rank, position = min(candidates)
            word = [*word[:position], 3 + rank, *word[position + 2 :]]
        return word

    words = [
        rng.choices(range(3), k=rng.randrange(2 * rank_array.SHORT_WORD_LENGTH))
        for _ in range(300)
    ]
    merges = rank_array.MergeRules((*pair, 3 + rank) for pair, rank in ranks.items())
    tokens, offsets = merges.apply(
        np.array(sum(words, [])), np.cumsum([0, *map(len, words)])
    )
    assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == list(
        map(apply_merges, words)
    )


def test_handles_edge_case_rows(pair, documents, spark):
    vocabulary, reference = pair
    rows = [
        (None, None),
        (1, ""),
        (2, "twice over"),
        (2, "twice over"),
        (3, "A long text. " * 250_000),
    ]
    df = documents(rows).selectExpr("*", "1 input_ids", "2 decoded", "3 col")
    result_df = decode_ids(encode_texts(df, vocabulary), vocabulary)
    assert result_df.columns == df.columns
    for row, (_, text) in zip(
        collect_dicts(result_df.orderBy("doc_id")), rows, strict=True
    ):
        assert (
            row["input_ids"]
            == reference.encode(text or "", add_special_tokens=False).ids
        )
        assert (row["decoded"], row["col"]) == (
            reference.decode(row["input_ids"], False),
            3,
        )
    assert round_trip(df, vocabulary).toArrow().equals(result_df.toArrow())
    assert physical_plan(result_df).count(
        "encode("
    ) == 1 and "Exchange" not in physical_plan(result_df)
    assert decode_ids(encode_texts(documents([]), vocabulary), vocabulary).isEmpty()

    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -4, 10**6, 64],)], "input_ids array<int>"
    )
    assert [
        row["decoded"] for row in collect_dicts(decode_ids(invalid_ids_df, vocabulary))
    ] == ["", "a"]


def test_rejects_unsupported_vocabulary(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary(str(tmp_path / "dropout.json"))
