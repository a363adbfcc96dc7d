"""Context-independent word classification.

A word's *role* in a label is a one-letter tag: A article, C number, E reserved word, N name, P first
name, T title, V street type, and I, H, G for entrance, building and estate keywords respectively.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column

# French articles and prepositions treated as stop words in addresses.
ARTICLES = tuple("A AU AUX D DE DES DU EN ET L LA LE LES SOUS SUR UN UNE".split())

# Qualifiers that distinguish a street from its continuation, including feminine and plural forms.
RESERVED_PATTERN = "(INFERIEUR|SUPERIEUR|PROLONGE)E?S?"

# House number suffixes.
EXTENSION_PATTERN = "[A-Z]|BIS|TER|QUATER|QUINQUIES|SEXTO"

# Number formats, in order of precedence.
NUMBER_FAMILIES = {
    "ARABIC": "[0-9]+",
    "COMPLEMENT": "[A-Z]{1,2}[0-9]+[A-Z]?|[0-9]+A[0-9]+",
    "DATE": "([2-9][0-9]*)?(1ST|2ND|3RD|[1-9][0-9]*TH)|1ERE?|([2-9][0-9]*|1[0-9]+)?I?(E|EME)?",
    "HOUSENUMBER": f"[0-9]+({EXTENSION_PATTERN})",
    "ROAD_NETWORK": "(A|B|CD?|CR|D|E?V|GR?|N|R|RD|RN|S|T|VC)?([0-9]+(E[0-9]*)?|E[0-9]*)",
    "ROMAN": "M{0,3}(CM|CD|D?C{0,3})(XC|XL|L?X{0,3})(IX|IV|V?I{0,3})",
}

# Role of the leading keyword in each group of a building complement.
GROUP_ROLES = {"GROUP1": "I", "GROUP2": "H", "GROUP3": "G"}


def matches_whole(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the regular expression matches all of ``text``."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_article(word: ColumnOrName) -> Column:
    """Return whether the word is in ``ARTICLES``."""
    return column(word).isin(*ARTICLES)


def is_reserved(word: ColumnOrName) -> Column:
    """Return whether the word is a form of INFERIEUR, SUPERIEUR or PROLONGE."""
    return matches_whole(word, RESERVED_PATTERN)


def is_number(word: ColumnOrName) -> Column:
    """Return whether the word matches any pattern in ``NUMBER_FAMILIES``."""
    return matches_whole(word, "|".join(NUMBER_FAMILIES.values()))


def number_family(word: ColumnOrName) -> Column:
    """Return the name of the first ``NUMBER_FAMILIES`` pattern that the word matches, or null."""
    families = NUMBER_FAMILIES.items()
    return F.coalesce(
        *(F.when(matches_whole(word, pattern), name) for name, pattern in families)
    )


def content_words(label: ColumnOrName) -> Column:
    """Return the label's words excluding articles, preserving order and duplicates."""
    pattern = f"(?<![^ ])(?!(?:{'|'.join(ARTICLES)})(?![^ ]))[^ ]+"
    return F.regexp_extract_all(label, F.lit(pattern), 0)


def lookup(key: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up ``key`` in a small static mapping, falling back to ``default``."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))
