"""Word tables: the inverted index, role counts, and frequencies by territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.codes import COUNTRY, department_of
from waymark.functions.lexical import content_words
from waymark.operators.dictionary.entries import tagged_words
from waymark.operators.ranking import number_rows, rank_by_value
from waymark.operators.territory.rollup import TERRITORY_KEYS, explode_levels

# Maps each count column of ``word_roles`` to its role codes and the SQL expression to sum.
ROLE_COUNTS = {
    "as_article": ("A", "n"),
    "as_number": ("C", "n"),
    "as_reserved": ("E", "n"),
    "as_name": ("N", "n - at_end"),
    "as_last": ("N", "at_end"),
    "as_firstname": ("P", "n"),
    "as_title": ("T", "n"),
    "as_type": ("V", "n"),
    "as_group": ("GHI", "n"),
}

# An HLL sketch with 2^13 registers has about 1% standard error and is near-exact at low cardinality.
SKETCH_BITS = 13


def word_index(dictionary: DataFrame) -> DataFrame:
    """Return one row per dictionary entry and distinct non-article word, with its count in ``times``."""
    tokenized = dictionary.withColumn("words", content_words("entry"))
    return tokenized.selectExpr(
        "*", "explode(array_distinct(words)) AS word"
    ).selectExpr(
        "element",
        "word",
        "entry",
        "size(words) - size(array_remove(words, word)) AS times",
        "occurs",
    )


def word_roles(tagged_labels: DataFrame) -> DataFrame:
    """Count each word's occurrences by role in the distinct tagged labels, and find its default role.

    A name that ends a street label is counted separately in ``as_last``. The default role is the
    most frequent one, or N on a tie; ``default_uses`` counts the occurrences in that role.
    """
    role_counts = (
        tagged_words(tagged_labels)
        .groupBy("element", "word", "role")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(element = 'STREET' AND word_no = size(words)) AS at_end"),
        )
    )
    word_counts = role_counts.groupBy("element", "word").agg(
        F.expr("sum(n) AS uses"),
        *(
            F.expr(f"sum(if(instr('{roles}', role) > 0, {count_sql}, 0)) AS {name}")
            for name, (roles, count_sql) in ROLE_COUNTS.items()
        ),
        F.expr("sort_array(collect_list(struct(n, role)), false) AS roles"),
    )
    is_tied = "get(roles, 1).n <=> roles[0].n"
    return word_counts.selectExpr(
        "* EXCEPT (roles)",
        f"if({is_tied}, 'N', roles[0].role) AS default_role",
        f"if({is_tied}, as_name + as_last, roles[0].n) AS default_uses",
    )


def rank_words(role_counts: DataFrame) -> DataFrame:
    """Rank each element's words by frequency, overall and within their default role."""
    ranked = number_rows(
        materialize(role_counts), ["element"], [F.desc("uses"), "word"], "overall_rank"
    )
    role_order = [F.desc("default_uses"), "word"]
    return number_rows(ranked, ["element", "default_role"], role_order, "role_rank")


def zone_territories(areas: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each active zone's territory codes, with one column per word count rollup level."""
    zones = areas.filter("active").join(municipalities, "municipality_code", "left")
    return zones.selectExpr(
        "area_code AS za",
        "postcode AS cp",
        "municipality_code AS com",
        "district_code AS arr",
        "canton_code AS cv",
        "department_code AS dep",
        "region_code AS reg",
        f"'{COUNTRY}' AS pays",
    )


def word_counts_by_level(labels: DataFrame, zones: DataFrame) -> DataFrame:
    """Count and rank the words of publishable labels in each territory of ``zone_territories``.

    ``word_rank`` is a dense rank by descending count, so a higher value means a rarer word.
    """
    zone_counts = (
        _explode_publishable_words(labels)
        .groupBy("element", F.expr("area_code AS za"), "word")
        .count()
    )
    levels = [name.upper() for name in zones.columns]
    territory_counts = (
        explode_levels(zone_counts.join(zones, "za"), levels)
        .groupBy("element", *TERRITORY_KEYS, "word")
        .agg(F.expr("sum(count) AS occurs"))
    )
    partition_keys = ["element", *TERRITORY_KEYS]
    return rank_by_value(
        materialize(territory_counts), partition_keys, "occurs", "word_rank", dense=True
    )


def municipality_words(labels: DataFrame, areas: DataFrame) -> DataFrame:
    """Count word occurrences (``occurs``) in each municipality's publishable labels."""
    occurrences = _explode_publishable_words(labels).join(
        areas.filter("active"), "area_code"
    )
    return occurrences.groupBy("municipality_code", "word").agg(
        F.expr("count(*) AS occurs")
    )


def approximate_vocabulary(labels: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate distinct label and word counts per territory using mergeable HLL sketches.

    Only one pair of sketches per zone and task is shuffled, never the words themselves.
    """
    label_words = labels.filter("publishable").select(
        "area_code",
        "entry",
        F.posexplode_outer(content_words("entry")).alias("place", "word"),
    )
    zone_sketches = label_words.groupBy("area_code").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS streets"),
        F.expr(f"hll_sketch_agg(xxhash64(entry), {SKETCH_BITS}) AS names"),
        F.expr(f"hll_sketch_agg(word, {SKETCH_BITS}) AS words"),
    )
    zones = areas.filter("active").withColumn("dep", department_of("municipality_code"))
    zones = zones.selectExpr(
        "area_code",
        "municipality_code AS com",
        "postcode AS cp",
        "dep",
        f"'{COUNTRY}' AS pays",
    )
    return (
        explode_levels(
            zone_sketches.join(zones, "area_code"), ["COM", "CP", "DEP", "PAYS"]
        )
        .groupBy(TERRITORY_KEYS)
        .agg(
            F.expr("sum(streets) AS streets"),
            F.expr("hll_sketch_estimate(hll_union_agg(names)) AS approx_names"),
            F.expr("hll_sketch_estimate(hll_union_agg(words)) AS approx_words"),
        )
    )


def _explode_publishable_words(labels: DataFrame) -> DataFrame:
    word = F.explode(content_words("entry")).alias("word")
    return labels.filter("publishable").select("element", "area_code", word)
