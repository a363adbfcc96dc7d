"""Spelling and phonetic similarity reports for labels and words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, spread
from waymark.functions.arrays import evaluate_once
from waymark.functions.phonetics import sound_key
from waymark.functions.similarity import blend_scores, spelling, trigram_score
from waymark.functions.text import clean_label, words
from waymark.operators.matching.joins import close_words, find_similar_labels


def phonetic_keys(dictionary: DataFrame) -> DataFrame:
    """Compute the phonetic key of each distinct label (``kind`` LABEL) and word (``kind`` WORD).

    ``occurs`` is the number of rows containing the text. Texts with the same ``sound_key`` sound alike.
    """
    vocabulary = (
        dictionary.select(
            F.explode(F.array_distinct(words("entry"))).alias("text"), "occurs"
        )
        .groupBy(F.expr("'WORD' AS kind"), "text")
        .agg(F.expr("sum(occurs) AS occurs"))
    )
    texts = spread(
        vocabulary.union(dictionary.selectExpr("'LABEL'", "entry", "occurs")), "text"
    )
    return texts.select(
        "kind", "text", sound_key(clean_label("text")).alias("sound_key"), "occurs"
    )


def score_place_names(clients: DataFrame, areas: DataFrame) -> DataFrame:
    """Score each input town name (``label_a``) against its postcode's zone names (``label_b``)."""

    def prepare_names(df: DataFrame, side: str) -> DataFrame:
        cleaned = (
            spread(df, "name")
            .distinct()
            .withColumn("name", evaluate_once(clean_label("name")))
        )
        keyed = (
            cleaned.filter("name != ''").withColumn("key", sound_key("name")).distinct()
        )
        return keyed.toDF("postcode", f"label_{side}", f"key_{side}")

    input_names = clients.selectExpr("postcode", "municipality_name AS name")
    zone_names_sql = "explode(array(town_name, former_name)) AS name"
    reference_names = areas.filter("active").selectExpr("postcode", zone_names_sql)
    pairs = (
        prepare_names(input_names, "a")
        .join(prepare_names(reference_names, "b"), "postcode")
        .drop("postcode")
    )
    phonetic_score = F.when(F.expr("key_a = key_b"), 1.0).otherwise(
        spelling("key_a", "key_b")
    )
    return (
        spread(pairs, "label_a", "label_b")
        .distinct()
        .withColumn("trigram", trigram_score("label_a", "label_b"))
        .withColumn("edits", F.levenshtein("label_a", "label_b"))
        .withColumn("spelling", spelling("label_a", "label_b", F.col("trigram")))
        .withColumn("sound", phonetic_score)
        .withColumn("similarity", blend_scores("spelling", "sound"))
        .drop("key_a", "key_b")
    )


def soft_word_frequency(
    vocabulary: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Compute each word's similarity-weighted frequency over its ``close_words`` in a municipality."""
    vocabulary = materialize(vocabulary)
    known_words = vocabulary.withColumnRenamed("word", "known_word")
    pairs = close_words(vocabulary, known_words, "municipality_code", min_similarity)
    return pairs.groupBy("municipality_code", "word").agg(
        F.expr("max(if(word = known_word, occurs, NULL)) AS occurs"),
        F.expr("count(*) AS close_words"),
        F.expr("sum(spelling * occurs) AS soft_sum"),
        F.expr("avg(spelling * occurs) AS soft_mean"),
    )


def find_similar_street_names(
    streets: DataFrame, areas: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Find all pairs of near-duplicate street labels within a municipality, with their street counts."""
    label_counts = (
        streets.filter("active")
        .join(areas, "area_code")
        .groupBy("municipality_code", clean_label("street_name").alias("label"))
        .count()
    )
    labels = materialize(label_counts)
    pairs = find_similar_labels(
        labels, labels, "municipality_code", min_similarity
    ).filter("label_a < label_b")
    for side in "ab":
        side_counts = labels.selectExpr(
            "municipality_code", f"label AS label_{side}", f"count AS streets_{side}"
        )
        pairs = pairs.join(side_counts, ["municipality_code", f"label_{side}"])
    return pairs.select(
        "municipality_code", "label_a", "label_b", "trigram", "streets_a", "streets_b"
    )
