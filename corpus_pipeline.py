"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet, so executor loss only requires recomputing the current stage. All
stages except the last preserve their input columns. Every stage processes text without truncation,
treats null text as empty, passes other columns through regardless of their names, and returns an
empty DataFrame for empty input. Only the two deduplication stages remove duplicate rows.
"""

import argparse
import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waymark.execution import release, stored_step
from waymark.llm.decontamination import drop_contaminated
from waymark.llm.exact_dedup import drop_exact_duplicates
from waymark.llm.language_id import keep_identified, train_language_model
from waymark.llm.mixing import mix_sources
from waymark.llm.queries import read_table
from waymark.llm.recipes import TRAINING_MIX, with_domain
from waymark.llm.simhash import drop_near_duplicates
from waymark.session import build_session


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled rows, predict ``lang`` from the text, and drop unidentified documents.

    Drops texts that are null, contain no letters or are mostly in languages unknown to the model. If no
    row is labelled, training is impossible: the stage warns and keeps every text that contains a letter.
    """
    model = train_language_model(docs)
    if model.languages or docs.isEmpty():
        return keep_identified(docs, model, min_score=0.5)
    warnings.warn("no document is labelled, so no language is identified", stacklevel=2)
    return docs.filter(docs["text"].rlike(r"\pL"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster connected by SimHash Hamming distances of at most three."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production mix, adding or overwriting ``domain``, ``n_tokens`` and ``epoch``."""
    return mix_sources(with_domain(docs), TRAINING_MIX)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing each checkpoint once the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = _apply_stage(docs, stage, sf_dir)
        release(docs)
        docs = stage_output
    return docs


@stored_step
def _apply_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
