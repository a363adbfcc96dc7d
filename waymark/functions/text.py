"""Label normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waymark.functions import ColumnOrName, column
from waymark.functions.arrays import bind

# Accented uppercase letters and their ASCII replacements in postal address lines.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYY"
LIGATURES = {"Œ": "OE", "Æ": "AE"}

# Punctuation left unescaped when percent-encoding a URL.
URL_PUNCTUATION = ":/@._?#-"


def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, F.lit(old), F.lit(new))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert an empty string to null. Unlike ``nullif``, this evaluates ``text`` only once."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def words(label: ColumnOrName) -> Column:
    """Split the label on spaces, dropping empty tokens."""
    return F.array_remove(F.split(label, " "), "")


def normalize_spaces(label: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and collapse repeated ones."""
    return F.array_join(words(label), " ")


def word_range(label: ColumnOrName, start: int, count: int | Column) -> Column:
    """Return ``count`` words from ``start`` (1-based), or null if the range is empty or out of bounds."""
    selected_words = F.slice(words(label), start, count)
    return F.when(
        F.array_size(selected_words) == count,
        null_if_empty(F.array_join(selected_words, " ")),
    )


def leading_word(phrase: ColumnOrName) -> Column:
    """Return the text before the first space, or null if there is no space."""
    return F.when(F.contains(phrase, F.lit(" ")), F.substring_index(phrase, " ", 1))


def has_bad_spacing(label: ColumnOrName) -> Column:
    """Return whether the label has leading, trailing or repeated spaces."""
    return F.rlike(label, F.lit(r"^ |  | \z"))


def clean_label(label: ColumnOrName) -> Column:
    """Normalize to uppercase ASCII letters and digits, replacing runs of other characters with a space."""

    def fold_accents(upper_text: Column) -> Column:
        folded = F.translate(upper_text, ACCENTED, UNACCENTED)
        for ligature, letters in LIGATURES.items():
            folded = replace_text(folded, ligature, letters)
        is_ascii = F.octet_length(upper_text) == F.length(upper_text)
        return F.when(is_ascii, upper_text).otherwise(folded)

    return F.trim(
        F.regexp_replace(bind(F.upper(label), fold_accents), "[^A-Z0-9]+", " ")
    )


def label_code(label: ColumnOrName) -> Column:
    """Return the cleaned label in snake case, suitable for use as a column name."""
    return F.translate(F.lower(clean_label(label)), " ", "_")


def abbreviate_saints(cleaned_label: ColumnOrName) -> Column:
    """Abbreviate SAINT and SAINTE to ST and STE, unless the cleaned label ends with one of them."""
    return F.regexp_replace(cleaned_label, r"\bSAINT(E?) (?!(?:.* )?SAINTE?$)", "ST$1 ")


def postal_form(name: ColumnOrName) -> Column:
    """Format a municipality name as a postal label; return null if it is empty after cleaning."""
    return null_if_empty(abbreviate_saints(clean_label(name)))


def number_label(number: ColumnOrName, extension: ColumnOrName) -> Column:
    """Format a house number with its extension, such as ``12 BIS``; return null if the number is null."""
    text = F.concat_ws(" ", column(number).cast("string"), null_if_empty(extension))
    return F.when(F.isnotnull(number), text)


def percent_encode(text: ColumnOrName) -> Column:
    """Percent-encode everything except letters, digits and ``URL_PUNCTUATION``."""
    # Spark uses form encoding, which turns spaces into plus signs and leaves asterisks unescaped.
    encoded = replace_text(replace_text(F.url_encode(text), "+", "%20"), "*", "%2A")
    for character in URL_PUNCTUATION:
        encoded = replace_text(encoded, f"%{ord(character):02X}", character)
    return encoded


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date; return null for other formats and invalid dates."""
    return F.regexp_extract(
        text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0
    ).try_cast("date")
