"""Tests for the predefined corpus queries on a full dataset."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support import assert_same_rows, collect_dicts
from waymark.llm import queries, queries_sql
from waymark.llm.tokenizer_files import resolve_tokenizer_path


@pytest.fixture(scope="module")
def sql(corpus_dir):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in ("documents", "pages", "benchmark", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir / name}.parquet'")

    def run_sql(statement):
        cursor = connection.execute(statement)
        return [
            dict(zip((c[0] for c in cursor.description), row))
            for row in cursor.fetchall()
        ]

    return run_sql


@pytest.fixture(scope="module")
def corpus(sql):
    return sql("FROM documents ORDER BY doc_id")


@pytest.fixture
def result(spark, corpus_dir):
    def run_query(query):
        rows = collect_dicts(query(spark, str(corpus_dir)))
        return sorted(rows, key=lambda row: next(iter(row.values())))

    return run_query


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(result, sql):
    assert_same_rows(
        result(queries.exact_duplicates), sql(queries_sql.EXACT_DUPLICATES)
    )


def test_benchmark_overlaps(result, sql):
    actual = result(queries.benchmark_overlaps)
    assert_same_rows(actual, sql(queries_sql.BENCHMARK_HITS))
    assert 0 < sum(row["contaminated"] for row in actual) < len(actual) / 4


def test_document_likelihoods(result, sql):
    actual = result(queries.document_likelihoods)
    assert_same_rows(actual, sql(queries_sql.WHOLE_TOKEN_LIKELIHOODS), tolerance=1e-6)
    assert all(-100 * row["n_tokens"] < row["score"] < 0 for row in actual)


def test_repeated_passages(result, corpus):
    expected_words = brute_force.remove_repeated_spans(
        [row["text"] for row in corpus], 20
    )
    actual = result(queries.repeated_passages)
    assert [row["kept_sha256"] for row in actual] == [
        digest(" ".join(words)) for words in expected_words
    ]
    assert [row["n_words"] - row["n_removed"] for row in actual] == list(
        map(len, expected_words)
    )


def test_near_duplicates(result, corpus):
    fingerprints = [brute_force.simhash(row["text"]) for row in corpus]
    component_ids = [
        corpus[index]["doc_id"] for index in brute_force.components(fingerprints, 3)
    ]
    actual = result(queries.near_duplicates)
    assert [row["fingerprint"] for row in actual] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert [row["component_id"] for row in actual] == component_ids


def test_secret_spans(result, corpus):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    for row, document in zip(result(queries.secret_spans), corpus, strict=True):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, document["text"] or "")
            if len(match[group]) >= min_length
        )
        assert row["base_sha256"] == digest(",".join(span for _, _, span in spans))
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for *_, span in spans)
            for kind, *_ in rules
        )
        for start, end in re.findall(r"random:(\d+):(\d+)", row["spans"]):
            assert not document["text"][int(start) : int(end)].isalpha()


def test_language_accuracy_on_held_out_documents(result, corpus):
    pairs = zip(result(queries.document_languages), corpus, strict=True)
    is_correct = [
        row["lang_pred"] == document["lang"]
        for row, document in pairs
        if row["held_out"]
    ]
    assert len(is_correct) > len(corpus) / 4 and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_page_texts(result, sql):
    pages = sql("FROM pages ORDER BY page_id")
    for row, page in zip(result(queries.page_texts), pages, strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_training_mix_meets_token_budget(result, corpus):
    token_counts = {
        row["doc_id"]: len(brute_force.words(row["text"])) for row in corpus
    }
    mix = result(queries.training_mix)
    assert all(row["n_tokens"] == token_counts[row["doc_id"]] for row in mix)
    assert len({(row["doc_id"], row["epoch"]) for row in mix}) == len(mix)
    assert 0.8 <= sum(row["n_tokens"] for row in mix) / sum(token_counts.values()) < 1


def test_chat_samples_have_one_loss_span_per_non_system_turn(result, sql):
    samples = [
        row | {"n": len(row["loss_spans"])} for row in result(queries.chat_samples)
    ]
    turn_counts_sql = "SELECT conv_id, role perspective, count(*) n FROM conversations WHERE role != 'system'"
    assert_same_rows(samples, sql(f"{turn_counts_sql} GROUP BY ALL"))


def test_token_round_trips(result, corpus):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    for row, document in zip(result(queries.token_round_trips), corpus, strict=True):
        ids = tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
        digests = digest(" ".join(map(str, ids))), digest(
            tokenizer.decode(ids, skip_special_tokens=False)
        )
        assert tuple(row.values()) == (document["doc_id"], len(ids), *digests)


def test_collocations(result, sql):
    expected = sql(queries_sql.COLLOCATIONS)
    assert len(expected) > 20
    assert_same_rows(result(queries.collocations), expected)
