"""The production data mix: the source-to-domain mapping and target mixture weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.mixing import MixLevel, MixRecipe

# Unlisted sources default to the domain "other".
DOMAIN_SOURCES = {
    "web": [f"src{i}" for i in range(0, 8)],
    "news": [f"src{i}" for i in range(8, 14)],
    "books": [f"src{i}" for i in range(14, 18)],
    "science": [f"src{i}" for i in range(18, 20)],
}

TRAINING_MIX = MixRecipe(
    levels=(
        MixLevel(
            "domain",
            {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.15},
            default=0.05,
        ),
        MixLevel("lang", {"en": 0.5, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.05),
        MixLevel("source", {"src0": 3.0}),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=1,
)


def with_domain(documents: DataFrame) -> DataFrame:
    """Add a ``domain`` column derived from ``source``, replacing any existing column of that name."""
    map_entries = [
        F.lit(name)
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
        for name in (source, domain)
    ]
    domain = F.try_element_at(F.create_map(*map_entries), F.col("source"))
    return documents.withColumn("domain", F.coalesce(domain, F.lit("other")))
