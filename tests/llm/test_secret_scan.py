"""Tests for secret scanning. All keys and passwords in this file are fake."""

import math
import random
import string
from collections import Counter

import pytest

from tests.support import collect_dicts
from waymark.llm import secret_scan
from waymark.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    train_randomness_model,
)

SAMPLE_SCHEMA = "sample string, is_random boolean"


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    corpus = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    return train_randomness_model(bootstrap_samples(corpus, max_documents=400))


@pytest.fixture
def scan(documents):
    def scan_texts(texts, model):
        rows = collect_dicts(find_secrets(documents(texts), model).orderBy("doc_id"))
        return [
            [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]]
            for r in rows
        ]

    return scan_texts


def test_log_ratios_match_reference_ngram_models(spark, documents):
    rng = random.Random(1)
    alphabet_size = len(secret_scan.KEY_CHARACTERS)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(60)
    ]
    classes = {True: keys[10:], False: secret_scan.CODE_WORDS}

    def extract_ngrams(text):
        return [
            [f"  {text}"[end - length : end + 1] for length in range(3)]
            for end in range(2, len(text) + 2)
        ]

    def log_likelihood(text, samples):
        ngram_counts = Counter(
            ngram
            for sample in samples
            for ngrams in extract_ngrams(sample)
            for ngram in ngrams
        )
        context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
        log_prob = 0
        for ngrams in extract_ngrams(text):
            estimates = [1 / alphabet_size]
            for ngram in ngrams:
                estimates.append(
                    (ngram_counts[ngram] + alphabet_size * estimates[-1])
                    / (context_counts[ngram[:-1]] + alphabet_size)
                )
            log_prob += math.log(math.sumprod(secret_scan.INTERPOLATION, estimates))
        return log_prob

    labelled_df = spark.createDataFrame(
        [(sample, label) for label, samples in classes.items() for sample in samples],
        SAMPLE_SCHEMA,
    )
    documents_df = documents([*keys[:10], "connection_retry_timeout"])
    for row in collect_dicts(
        find_secrets(
            documents_df, train_randomness_model(labelled_df), min_log_ratio=-math.inf
        )
    ):
        expected = log_likelihood(row["text"], classes[True]) - log_likelihood(
            row["text"], classes[False]
        )
        assert [secret["log_ratio"] for secret in row["secrets"]] == pytest.approx(
            [expected], abs=1e-4
        )


def test_detects_secrets_by_pattern(spark, scan):
    untrained_model = train_randomness_model(
        spark.createDataFrame([(None, True), ("a", None)], SAMPLE_SCHEMA)
    )
    digest = "0123456789abcdef01234567"
    access_key = "AKIA" + "X" * 16
    cases = {
        'é😀 API_KEY\' :  "made.up"': [("assign", "API_KEY' :  \"made.up")],
        "passwd=short": [],
        "token=token =madeup": [],
        "to\u212aen=madeup paſſword=madeup secret\t=madeup": [],
        f"{access_key} {access_key[:-1]}": [("access", access_key)],
        f"x{digest}g {digest[1:]}": [("hex", digest)],
        f"secret={digest}": [("assign", f"secret={digest}"), ("hex", digest)],
    }
    assert scan(list(cases), untrained_model) == list(cases.values())


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_model_detects_unseen_keys_missed_by_patterns(model, scan, alphabet):
    rng = random.Random(alphabet)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(200)]
    actual = scan([f"voilà 😀 «{key}», said the note" for key in keys], model)
    assert (
        sum(matches == [("random", key)] for key, matches in zip(keys, actual)) >= 194
    )


def test_ordinary_identifiers_are_not_flagged(model, scan):
    texts = [
        "getAccountSettingsFromCache AbstractSingletonProxyFactoryBean internationalization",
        "maximum_number_of_retries DEFAULT_CONNECTION_TIMEOUT src/main/resources/application",
        "electroencephalography well-known-third-party-libraries 4000123412341234",
        "quarterly-report-2023-final XMLHttpRequestEventTarget calculateMonthlyPayment",
    ]
    assert scan(texts, model) == [[]] * len(texts)


def test_predictions_follow_training_labels(spark, scan):
    samples = [("abab" * 50, True), ("cdcd" * 50, False)] * 20
    model = train_randomness_model(spark.createDataFrame(samples, SAMPLE_SCHEMA))
    assert scan([f"{'ab' * 10} {'cd' * 10}"], model) == [[("random", "ab" * 10)]]


def test_handles_edge_case_rows(model, documents, scan):
    key = "q7Xz2LmP9vKd4RbT8wYn3HsF"
    digest = "9f86d081884c7d659a2feaa0c55ad015"
    rows = [
        (None, None),
        (1, ""),
        (2, key),
        (2, key),
        (3, "é " * 600_000 + key),
        (4, digest),
    ]
    assert scan(rows, model) == [[], [], *[[("random", key)]] * 3, [("hex", digest)]]
    name_collision_df = documents(["plain"]).selectExpr("*", "1 secrets")
    assert collect_dicts(find_secrets(name_collision_df, model))[0]["secrets"] == []


def test_handles_empty_input(documents):
    model = train_randomness_model(bootstrap_samples(documents([])))
    assert find_secrets(documents([]), model).isEmpty()
