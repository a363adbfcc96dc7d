"""Metaphone phonetic keys (Philips, 1990), implemented as ordered regex replacements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName
from waymark.functions.text import replace_text

KEY_LENGTH = 10

# Rules match uppercase letters and emit final codes in lowercase so later rules do not rewrite them.
# An underscore is a placeholder for TH, whose code is 0, until digits have been processed.
_RULES = (
    # Split digits and letters into separate words, and collapse repeated letters.
    (r"(?<=[0-9])(?=[A-Z])|(?<=[A-Z])(?=[0-9])", " "),
    (r"([ABD-Z])\1+", "$1"),
    # Word prefixes and suffixes.
    (r"\b[KGP](?=N)|\bA(?=E)|\bW(?=R)|(?<=\bW)H|(?<=M)B\b", ""),
    (r"\bX", "s"),
    (r"X", "ks"),
    # Letter groups.
    (r"T(?=CH)|(?<=S)C(?=[EIY])|C(?=K)", ""),
    (r"SCH", "sk"),
    (r"[CS]H|C(?=IA)|[ST](?=I[AO])", "x"),
    (r"TH", "_"),
    (r"PH", "f"),
    (r"(?<=\w)GH(?![AEIOU])|G(?=N(?:ED)?\b)", ""),
    (r"D?G(?=[EIY])", "j"),
    (r"GH", "k"),
    (r"C(?=[EIY])", "s"),
    # Keep H, W and Y only before a vowel, and vowels only at the start of a word.
    (r"\B[HWY](?![AEIOU])|\b[HWY](?=[HWY]*[^AEIOUHWY ])", ""),
    (r"\B[AEIOU]", ""),
    (rf"\b([A-Za-z_]{{{KEY_LENGTH}}})\w+", "$1"),
)


def sound_key(cleaned_label: ColumnOrName) -> Column:
    """Return the Metaphone codes of a cleaned label's words, concatenated without a separator.

    Numbers are kept as digits.
    """
    key = cleaned_label
    for pattern, replacement in _RULES:
        key = F.regexp_replace(key, pattern, replacement)
    return replace_text(F.upper(F.translate(key, "CDGQVZ_", "KTKKFS0")), " ", "")
