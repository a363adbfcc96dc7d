"""Detect and fix data quality faults in the register's labels and links, and audit computed tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize
from waymark.functions.lexical import is_number
from waymark.functions.text import has_bad_spacing, normalize_spaces, word_range, words
from waymark.operators.dictionary.entries import (
    ENTRY_KEYS,
    complement_label,
    complement_labels,
)
from waymark.operators.dictionary.mining import get_lexicon_lists
from waymark.operators.labels.shortening import classify_item_edits
from waymark.operators.ranking import top_n_per_group

FAULTS = ("BAD_SPACE", "DUPLICATE_WORD", "TYPO_ERROR", "WITH_ABBREVIATION")
SAINT_ABBREVIATIONS = ("ST", "STE")

_REPEATED_PHRASE_PATTERN = r"(?<![^ ])([A-Z][A-Z ]*) \1(?![^ ])"


def detect_faults(dictionary: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Detect faults in a single scan, returning one row per dictionary entry, ``fault`` and ``hint``.

    The hint is the whitespace-normalized label, the repeated phrase, the first word with an unexpected
    digit, or the abbreviation. Repeats and digits on the lexicon's allowlists are ignored.
    """
    findings = dictionary.withColumns(
        {
            "spacing": F.when(has_bad_spacing("entry"), normalize_spaces("entry")),
            "phrase": F.regexp_extract(
                normalize_spaces("entry"), _REPEATED_PHRASE_PATTERN, 1
            ),
            "saints": F.array_intersect(
                words("entry"), F.lit(list(SAINT_ABBREVIATIONS))
            ),
            "typos": F.filter(
                words("entry"), lambda word: word.rlike("[0-9]") & ~is_number(word)
            ),
        }
    )
    candidate_faults = findings.selectExpr(
        *dictionary.columns,
        """explode(map(
            'BAD_SPACE', array_compact(array(spacing)),
            'DUPLICATE_WORD', if(length(phrase) > 1, array(phrase), array()),
            'TYPO_ERROR', typos,
            'WITH_ABBREVIATION', saints)) AS (fault, hints)""",
    ).selectExpr("* EXCEPT (hints)", "posexplode(hints) AS (place, hint)")
    allowlist = lexicon.filter(
        "list_name IN ('TRUE_REPEAT', 'TRUE_DIGITS')"
    ).selectExpr(
        "if(list_name = 'TRUE_REPEAT', 'DUPLICATE_WORD', 'TYPO_ERROR') AS fault",
        "term AS hint",
    )
    faults = candidate_faults.join(
        allowlist, ["fault", "hint"], "left_anti"
    ).selectExpr("*", "if(fault = 'TYPO_ERROR', '', hint) AS finding")
    deduplicated = top_n_per_group(faults, [*ENTRY_KEYS, "fault", "finding"], ["place"])
    return deduplicated.select(*dictionary.columns, "fault", "hint")


def get_manual_corrections(lexicon: DataFrame) -> DataFrame:
    """Return the lexicon's corrections as ``element``, ``faulty_label`` and ``correction``."""
    return get_lexicon_lists(lexicon, "FIX_STREET", "FIX_COMPLEMENT").selectExpr(
        "substring(list_name, 5) AS element",
        "term AS faulty_label",
        "replacement AS correction",
    )


def fix_faults(
    faults: DataFrame, corrections: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return one row per faulty entry, with its ``faults``, ``fixed_label`` and ``changed`` flag.

    Whitespace is normalized, repeats and typos are fixed using the manual ``corrections``, and ST
    and STE are expanded if exactly one title has that abbreviation.
    """
    entry_columns = [name for name in faults.columns if name not in ("fault", "hint")]
    corrections = corrections.groupBy("element", "faulty_label").agg(
        F.expr("min(correction) AS correction")
    )
    titles = get_lexicon_lists(lexicon, "TITLE")
    needs_manual_fix = F.expr("faults RLIKE 'DUPLICATE_WORD|TYPO_ERROR'")
    label = F.coalesce(F.when(needs_manual_fix, F.col("correction")), "faulty_label")
    for abbreviation in SAINT_ABBREVIATIONS:
        expansion = titles.filter(F.col("replacement") == abbreviation).selectExpr(
            rf"if(count(*) = 1, regexp_replace(min(term), r'[\\$]', r'\\$0'), '{abbreviation}')"
        )
        label = F.regexp_replace(
            label, F.lit(f"(?<![^ ]){abbreviation}(?![^ ])"), expansion.scalar()
        )
    return (
        faults.groupBy(entry_columns)
        .agg(F.expr("array_join(sort_array(collect_set(fault)), ',') AS faults"))
        .withColumn("faulty_label", normalize_spaces("entry"))
        .join(corrections, ["element", "faulty_label"], "left")
        .select(*entry_columns, "faults", label.alias("fixed_label"))
        .selectExpr("*", "fixed_label != entry AS changed")
    )


def find_misplaced_complements(addresses: DataFrame) -> DataFrame:
    """Find active complements that reference a different street than their house number.

    ``linked_streets`` counts the distinct streets referenced by that house number's rows.
    """
    linked = addresses.filter("active AND street_code IS NOT NULL")
    numbers = linked.filter("address_level = 'HOUSENUMBER'").selectExpr(
        "address_code AS number_code", "street_code AS new_street_code"
    )
    mismatches = materialize(
        linked.filter("address_level = 'COMPLEMENT'")
        .selectExpr("address_code", "number_code", "street_code AS old_street_code")
        .join(numbers, "number_code")
        .filter("old_street_code != new_street_code")
    )
    street_counts = (
        linked.join(mismatches, "number_code", "left_semi")
        .groupBy("number_code")
        .agg(F.expr("count(DISTINCT street_code) AS linked_streets"))
    )
    return mismatches.join(street_counts, "number_code").select(
        "address_code",
        "number_code",
        "old_street_code",
        "new_street_code",
        "linked_streets",
    )


def audit_tags(labels: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return one row per mismatch between a row's ``descriptors`` and its label's computed ``tags``.

    A length mismatch has ``word_no`` 0. A role mismatch is WRONG where the register has a plain
    name (N), and MISS where it has any other role.
    """
    pairs = labels.join(tagged.select("entry", "tags"), "entry").filter(
        "descriptors != tags"
    )
    word_no = F.expr("explode(sequence(0, least(length(descriptors), length(tags))))")
    positions = pairs.withColumn("word_no", word_no).selectExpr(
        "address_code",
        "word_no",
        "length(descriptors) - length(tags) AS surplus",
        "if(word_no > 0, substring(descriptors, word_no, 1), NULL) AS register_role",
        "if(word_no > 0, substring(tags, word_no, 1), NULL) AS computed_role",
    )
    mismatches = positions.filter(
        "if(word_no = 0, surplus != 0, register_role != computed_role)"
    )
    return mismatches.selectExpr(
        "address_code",
        "word_no",
        """CASE WHEN word_no = 0 THEN if(surplus > 0, 'LEN_GT', 'LEN_LT')
                WHEN register_role = 'N' THEN 'WRONG'
                ELSE 'MISS' END AS difference""",
        "register_role",
        "computed_role",
    )


def audit_complement_tags(addresses: DataFrame, tagged: DataFrame) -> DataFrame:
    """Run ``audit_tags`` on active complements, adding a GROUP row per word whose group differs."""
    role_mismatches = audit_tags(complement_labels(addresses), tagged)

    def repeat_group_per_word(group: Column) -> Column:
        label = F.concat_ws(" ", group.kind, group.wording)
        return F.array_repeat(group.group_no, F.array_size(words(label)))

    register_groups = F.transform("building", repeat_group_per_word)
    group_mismatches = (
        addresses.filter("active AND address_level = 'COMPLEMENT'")
        .select(
            "address_code",
            complement_label().alias("entry"),
            F.flatten(register_groups).alias("own"),
        )
        .join(tagged.selectExpr("entry", "word_groups AS computed"), "entry")
        .selectExpr(
            "address_code", "posexplode(arrays_zip(own, computed)) AS (place, word)"
        )
        .filter("word.own != word.computed")
        .selectExpr(
            "address_code",
            "place + 1",
            "'GROUP'",
            "string(word.own)",
            "string(word.computed)",
        )
    )
    output_columns = (
        "address_code",
        "word_no",
        "difference",
        "register_value",
        "computed_value",
    )
    return role_mismatches.union(group_mismatches).toDF(*output_columns)


def find_descriptor_mismatches(
    labels: DataFrame, tagged: DataFrame, streets: DataFrame
) -> DataFrame:
    """Return ``old_value`` and ``new_value`` where a row's DESCRIPTORS or TYPE disagree with its tags.

    A street's type consists of its leading words tagged V.
    """
    street_types = streets.selectExpr(
        "'STREET' AS element", "street_code AS address_code", "street_type"
    )
    type_word_count = F.length(F.regexp_extract("tags", "^V*", 0))
    computed_type = F.when(
        F.expr("element = 'STREET'"), word_range("entry", 1, type_word_count)
    )
    unpivot_sql = (
        "stack(2, 'DESCRIPTORS', descriptors, tags, 'TYPE', street_type, computed_type)"
    )
    return (
        labels.join(tagged, ENTRY_KEYS)
        .join(street_types, ["element", "address_code"], "left")
        .withColumn("computed_type", computed_type)
        .selectExpr("*", f"{unpivot_sql} AS (fault, old_value, new_value)")
        .filter("NOT old_value <=> new_value")
        .select("element", "address_code", "fault", "entry", "old_value", "new_value")
    )


def audit_short_labels(streets: DataFrame, shortened: DataFrame) -> DataFrame:
    """Compare per-item edits in the register's and the computed short labels of long active street names."""
    computed_edits = shortened.select(
        F.expr("entry AS street_name"),
        "items",
        classify_item_edits("short_label").alias("computed"),
    )
    pairs = streets.filter("active").join(computed_edits, "street_name")
    return (
        pairs.withColumn("register", classify_item_edits("short_name"))
        .selectExpr("street_code", "inline(arrays_zip(items, register, computed))")
        .selectExpr(
            "street_code",
            "items.item_no",
            "items.text AS item_text",
            "register AS register_fate",
            "computed AS computed_fate",
            "register != computed AS differs",
        )
    )
