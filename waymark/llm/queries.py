"""Predefined corpus queries with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import html_extraction, language_id, lm_scoring, secret_scan
from waymark.llm.bpe import BpeVocabulary, round_trip
from waymark.llm.chat import rotate_perspectives
from waymark.llm.collocations import mine_collocations
from waymark.llm.decontamination import find_contamination
from waymark.llm.exact_dedup import find_exact_duplicates
from waymark.llm.lattice import PieceModel
from waymark.llm.mixing import mix_sources
from waymark.llm.recipes import TRAINING_MIX, with_domain
from waymark.llm.simhash import find_near_duplicates
from waymark.llm.substring_dedup import remove_repeated_passages
from waymark.llm.tokenizer_files import resolve_tokenizer_path

PIECE_VOCABULARY = "piece_bpe_32k.model"
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, pages, benchmark or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, with counts and a digest of the pattern matches."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(secret_scan.bootstrap_samples(documents))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model fitted on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    vocabulary = PieceModel.from_sentencepiece(resolve_tokenizer_path(PIECE_VOCABULARY))
    model = lm_scoring.fit_corpus_model(documents, vocabulary, is_training=~held_out)
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the production training mix, returning one row per sampled document and epoch."""
    return mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), TRAINING_MIX
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article landmarks."""
    pages = read_table(spark, data_dir, "pages")
    weights = html_extraction.train_token_weights(
        html_extraction.label_by_landmarks(pages)
    )
    extracted = html_extraction.extract_main_text(pages, weights)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "content_start", "content_end"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    documents = read_table(spark, data_dir, "documents")
    clustered = find_near_duplicates(documents, shingle_words=3, max_distance=3)
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the labels of two of three folds."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language_id.train_language_model(documents.filter(~held_out))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and spans of each document's words covered by 10-gram matches with benchmark items."""
    documents = read_table(spark, data_dir, "documents")
    overlaps = find_contamination(
        documents, read_table(spark, data_dir, "benchmark"), window=10
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def chat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked chat sample per conversation and participant, identifying participants by role."""
    turns = read_table(spark, data_dir, "conversations")
    return rotate_perspectives(
        turns, resolve_tokenizer_path(CHAT_TOKENIZER), speaker="role"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-grams, returning each document's removals and a digest of its remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = BpeVocabulary(resolve_tokenizer_path(WORD_TOKENIZER))
    return round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("input_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language with two to four words and at least 30 occurrences."""
    documents = read_table(spark, data_dir, "documents")
    return mine_collocations(
        documents, min_count=30, max_words=4, absorbed_percent=80, limit=2000
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
