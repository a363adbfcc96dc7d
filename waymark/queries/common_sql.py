"""DuckDB expressions and subqueries shared by the SQL versions of several queries."""

from waymark.functions import lexical
from waymark.functions.codes import SRID_BOXES
from waymark.functions.text import ACCENTED, UNACCENTED

ARTICLES = str(lexical.ARTICLES)


def words(label: str) -> str:
    """Return SQL that splits a label on spaces into non-empty tokens."""
    return f"regexp_extract_all({label}, '[^ ]+')"


def clean_label_sql(label: str) -> str:
    """Return SQL that normalizes a label to uppercase ASCII letters, digits and single spaces."""
    uppercased = (
        f"translate(upper(replace({label}, 'ß', 'ss')), '{ACCENTED}', '{UNACCENTED}')"
    )
    transliterated = f"replace(replace({uppercased}, 'Œ', 'OE'), 'Æ', 'AE')"
    return f"trim(regexp_replace({transliterated}, '[^A-Z0-9]+', ' ', 'g'))"


def postal_form(name: str) -> str:
    """Return SQL that cleans a name and abbreviates SAINT(E) to ST(E), unless it ends in SAINT(E)."""
    return rf"""nullif(if(regexp_matches({clean_label_sql(name)}, '\bSAINTE?$'), {clean_label_sql(name)},
        regexp_replace({clean_label_sql(name)}, '\bSAINT(E?)\b', 'ST\1', 'g')), '')"""


def number_family(word: str) -> str:
    """Return SQL for the first number family whose pattern matches the word."""
    families = lexical.NUMBER_FAMILIES.items()
    cases = (
        f"WHEN regexp_full_match({word}, '{pattern}') THEN '{name}'"
        for name, pattern in families
    )
    return f"CASE {' '.join(cases)} END"


def number_label(number: str, extension: str) -> str:
    """Return SQL that concatenates a house number and its optional extension."""
    return f"{number} || coalesce(' ' || nullif({extension}, ''), '')"


def trigrams(label: str) -> str:
    """Return SQL for the distinct padded trigrams of the label's words."""
    word_trigrams = "[substr('  ' || w || ' ', i, 3) FOR i IN range(1, length(w) + 2)]"
    return f"list_distinct(flatten([{word_trigrams} FOR w IN {words(label)}]))"


def jaccard(set_a: str, set_b: str) -> str:
    """Return SQL for Jaccard similarity: intersection size divided by union size."""
    intersection_size = f"len(list_intersect({set_a}, {set_b}))"
    return (
        f"({intersection_size} / (len({set_a}) + len({set_b}) - {intersection_size}))"
    )


def spelling_similarity(a: str, b: str, trigram_score: str) -> str:
    """Return SQL for the greater of the given trigram score and the Levenshtein-based score."""
    normalized_distance = f"levenshtein({a}, {b}) / ((length({a}) + length({b})) // 2)"
    return f"greatest({trigram_score}, if({normalized_distance} < 1, (1 - {normalized_distance}) ** 2, 0))"


def department(code: str) -> str:
    """Return SQL that extracts the department code from a municipality code."""
    return f"left({code}, if(left({code}, 2) IN ('97', '98'), 3, 2))"


def local_srid(code: str) -> str:
    """Return SQL that maps a municipality code to the SRID of its local coordinate system."""
    return f"""CASE WHEN {department(code)} IN ('971', '972', '977', '978') THEN 4559
        WHEN {department(code)} = '973' THEN 2972 WHEN {department(code)} = '974' THEN 2975
        WHEN {department(code)} IN ('976', '985') THEN 4471
        WHEN {department(code)} != '975' THEN 2154 END"""


def unanimous_value(value: str) -> str:
    """Return a SQL aggregate that yields the value if it is the same in every row, otherwise NULL."""
    return f"if(count({value}) = count(*) AND min({value}) = max({value}), min({value}), NULL)"


IN_BOUNDS = "CASE srid {} END".format(
    " ".join(
        f"WHEN {srid} THEN "
        + " OR ".join(
            "x BETWEEN {} AND {} AND y BETWEEN {} AND {}".format(*box) for box in boxes
        )
        for srid, boxes in SRID_BOXES.items()
    )
)

COMPLEMENT_LABEL = "list_aggregate(flatten([[g.kind, g.wording] FOR g IN building]), 'string_agg', ' ')"

LEXICON = (
    "SELECT list_name, term, min(replacement) AS replacement FROM lexicon GROUP BY ALL"
)

REGISTER_LABELS = f"""
SELECT 'STREET' AS element, street_code AS address_code, area_code, street_name AS entry,
       descriptors, publishable
FROM streets WHERE active
UNION ALL
SELECT 'COMPLEMENT', address_code, area_code, {COMPLEMENT_LABEL},
       list_aggregate([g.descriptors FOR g IN building], 'string_agg', ''), publishable
FROM addresses WHERE active AND address_level = 'COMPLEMENT' AND {COMPLEMENT_LABEL} IS NOT NULL
"""

TAGGED_WORDS = f"""
WITH tagged AS (
    SELECT element, entry, descriptors, {words("entry")} AS words
    FROM ({REGISTER_LABELS}) WHERE length(descriptors) = len({words("entry")})
    GROUP BY element, entry, descriptors
    QUALIFY row_number() OVER (PARTITION BY element, entry ORDER BY count(*) DESC, descriptors) = 1)
SELECT *, words[word_no] AS word, descriptors[word_no] AS word_role
FROM (SELECT *, generate_subscripts(words, 1) AS word_no FROM tagged)
"""
