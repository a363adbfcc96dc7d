"""Assign a role tag to each word of a street or complement label.

Tagging is defined left to right, but most roles can be determined independently for each word.
Lookups are joins on the exploded word positions. A short array aggregation per label then skips
words already consumed by a keyword and tracks the current building group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, spread
from waymark.functions.lexical import (
    GROUP_ROLES,
    is_article,
    is_number,
    is_reserved,
    lookup,
)
from waymark.functions.text import null_if_empty, words
from waymark.operators.dictionary.entries import explode_word_positions
from waymark.operators.dictionary.grammar import Grammar
from waymark.operators.dictionary.mining import following_words
from waymark.operators.labels.items import item_descriptors
from waymark.operators.labels.keywords import find_keywords

COMPLEMENT_GROUPS = {"entrance": 1, "building": 2, "estate": 3}

# Fallback role for a word that is not a number, the last word or a keyword. A first name is tagged
# as an ordinary name before a final number (HENRI IV) or after an article not used with personal
# names. A and D may be road identifiers.
_BASE_ROLE_SQL = """CASE
    WHEN is_firstname AND before_last AND next_is_number THEN 'N'
    WHEN is_firstname AND after_article AND previous NOT IN ('DE', 'ET')
        AND NOT (previous = 'D' AND word RLIKE '^[AEIOUY]') THEN 'N'
    WHEN is_firstname THEN 'P'
    WHEN word IN ('A', 'D') AND before_last AND next_is_digits THEN 'N'
    WHEN is_article THEN 'A'
    ELSE 'N' END"""

_STREET_ROLE_SQL = f"""CASE
    WHEN is_number AND coalesce(default_role, 'C') = 'C' THEN 'C'
    WHEN is_number THEN if(is_last, 'N', default_role)
    WHEN is_last THEN if(is_reserved, 'E', 'N')
    WHEN keyword_group = 'NAME' OR reaches_end THEN 'N'
    WHEN keyword_group = 'TYPE' AND word_no = 1 THEN 'V'
    WHEN keyword_group IS NOT NULL THEN 'T'
    ELSE {_BASE_ROLE_SQL} END"""

_COMPLEMENT_ROLE_SQL = f"""CASE
    WHEN is_number THEN coalesce(default_role, 'C')
    WHEN is_last AND is_reserved THEN 'E'
    WHEN is_last THEN if(keyword_group <=> 'TYPE', 'V', 'N')
    WHEN group_role IS NOT NULL THEN group_role
    WHEN keyword_group IN ('NAME', 'EXT') AND NOT is_article OR reaches_end THEN 'N'
    WHEN keyword_group = 'TYPE' THEN 'V'
    WHEN keyword_group = 'TITLE' THEN 'T'
    ELSE {_BASE_ROLE_SQL} END"""

_NON_OVERLAPPING_TOKENS_SQL = """aggregate(tokens, slice(tokens, 1, 1), (kept, token) -> if(
    token.word_no < element_at(kept, -1).word_no + element_at(kept, -1).span,
    kept,
    array_append(kept, token)))"""

# A street must have a name, so a title or type followed only by numbers is retagged as the name.
_STREET_ENDING_SQL = """CASE
    WHEN roles RLIKE 'TC+$' THEN regexp_replace(roles, 'T(?=C+$)', 'N')
    WHEN roles RLIKE 'V[CE]*$' THEN regexp_replace(roles, 'V(?=V*[CE]*$)', 'N')
    WHEN roles IN ('VPC', 'VPCE') AND tokens[0].span = 1 THEN replace(roles, 'P', 'N')
    ELSE roles END"""

# Groups must start in ascending order; a group keyword that cannot start one is tagged as a type.
# An article directly after a group keyword may name the group, as in BATIMENT A 02 or BATIMENT A ET B.
_COMPLEMENT_ITEMS_SQL = """aggregate(
    transform(tokens, (token, i) -> struct(
        token.text, token.role, token.next_is_digits,
        instr('IHG', token.role) AS opens,
        instr('IHG', get(tokens, i + 1).role) AS next_opens,
        get(tokens, i + 1).text = 'ET' AND get(tokens, i + 2).default_role = 'N' AS is_paired,
        i = size(tokens) - 1 AS is_last)),
    array(struct('' AS text, '-' AS role, 0 AS group_no)),
    (done, token) -> concat(done, transform(slice(done, -1, 1), previous -> CASE
        WHEN token.opens > previous.group_no AND previous.role != 'A' AND NOT token.is_last
        THEN struct(token.text AS text, token.role AS role, token.opens AS group_no)
        ELSE struct(
            token.text AS text,
            CASE WHEN token.is_last THEN if(instr('CEV', token.role) > 0, token.role, 'N')
                 WHEN token.opens > 0 THEN 'V'
                 WHEN token.role = 'A' AND instr('IHG', previous.role) > 0 AND (
                     token.next_is_digits OR token.next_opens > previous.group_no
                     OR token.is_paired)
                 THEN 'N'
                 ELSE token.role END AS role,
            previous.group_no AS group_no) END)),
    done -> slice(done, 2, size(done)))"""

# Encode each item as one character, using # for a group identifier (a letter or number).
_ITEM_SHAPE_SQL = """array_join(transform(items, item -> CASE
    WHEN item.role = 'C' OR item.role = 'N' AND length(item.text) = 1 THEN '#'
    WHEN item.text = 'ET' THEN '&'
    ELSE item.role END), '')"""

# Count the items of an estate that has no keyword (no other group may omit it). Such an estate is
# either the whole label or the text after the last group identifier, as in BATIMENT B LES TILLEULS.
_UNNAMED_ESTATE_ITEMS_SQL = (
    "length(regexp_extract(shape, '(?:^|[IH]#(?:&?#)*+)([^IHG]+)$', 1))"
)

# Words before the first keyword therefore belong to the estate, as in LES LILAS BATIMENT B. If they
# end in an identifier or an estate follows, treat them as the next lower group with a misspelt keyword.
_LEADING_GROUP_SQL = """if(
    estate_items = 0 AND shape RLIKE '^[^IHG]*[^IHG#][IH][^G]*$',
    3,
    greatest(array_min(array_remove(items.group_no, 0)) - 1, 1))"""


def tag_streets(labels: DataFrame, grammar: Grammar) -> DataFrame:
    """Return ``tags`` (one role letter per word) and ``items`` for each distinct non-empty label."""
    tokens = _tag_tokens(labels, grammar, _STREET_ROLE_SQL, types_anywhere=False)
    retagged = tokens.selectExpr(
        "*", "array_join(tokens.role, '') AS roles"
    ).selectExpr(
        "entry",
        f"""zip_with(tokens, split({_STREET_ENDING_SQL}, ''),
                     (token, role) -> struct(token.text AS text, role AS role)) AS items""",
    )
    return retagged.withColumn("tags", item_descriptors("items"))


def tag_complements(labels: DataFrame, grammar: Grammar) -> DataFrame:
    """Tag labels like ``tag_streets`` and split them into entrance, building and estate groups.

    Each group gets a text column and a tags column, both null if the group is absent.
    ``word_groups`` holds the group number of each word.
    """
    tokens = _tag_tokens(labels, grammar, _COMPLEMENT_ROLE_SQL, types_anywhere=True)
    tagged = (
        tokens.selectExpr("entry", f"{_COMPLEMENT_ITEMS_SQL} AS items")
        .withColumns(
            {"tags": item_descriptors("items"), "shape": F.expr(_ITEM_SHAPE_SQL)}
        )
        .withColumn("estate_items", F.expr(_UNNAMED_ESTATE_ITEMS_SQL))
        .withColumn("leading", F.expr(_LEADING_GROUP_SQL))
    )
    group_no_sql = "if(i >= size(items) - estate_items, 3, if(item.group_no = 0, leading, item.group_no))"
    word_groups_sql = (
        f"(item, i) -> array_repeat({group_no_sql}, size(split(item.text, ' ')))"
    )
    columns = {"word_groups": F.expr(f"flatten(transform(items, {word_groups_sql}))")}
    for name, number in COMPLEMENT_GROUPS.items():
        items = F.expr(f"filter(items, (item, i) -> {group_no_sql} = {number})")
        columns[name] = null_if_empty(F.array_join(items.text, " "))
        columns[f"{name}_tags"] = null_if_empty(item_descriptors(items))
    return tagged.withColumns(columns).drop("shape", "estate_items", "leading")


def _tag_tokens(
    labels: DataFrame, grammar: Grammar, role_sql: str, types_anywhere: bool
) -> DataFrame:
    """Return the role-tagged ``tokens`` of each distinct label, keeping only those that start an item."""
    labels = materialize(spread(labels.select("entry").distinct(), "entry"))
    keywords = find_keywords(labels, grammar, types_anywhere=types_anywhere)
    previous_word = F.expr("get(words, word_no - 2)")
    next_word = F.expr("get(words, word_no)")
    features = {
        "previous": previous_word,
        "is_article": is_article("word"),
        "is_number": is_number("word") & ~is_article("word"),
        "is_reserved": is_reserved("word"),
        "is_last": F.expr("word_no = size(words)"),
        "before_last": F.expr("word_no = size(words) - 1"),
        "after_article": is_article(previous_word),
        "next_is_number": is_number(next_word),
        "next_is_digits": next_word.rlike(r"\A[0-9]+\z"),
        "reaches_end": F.expr("word_no + word_count > size(words)"),
        "group_role": lookup("keyword_group", GROUP_ROLES),
    }
    positions = (
        explode_word_positions(labels.withColumn("words", words("entry")))
        .withColumn("followed_by", following_words())
        .join(grammar.usage, "word", "left")
        .join(grammar.exceptions, ["word", "followed_by"], "left")
        .join(keywords, ["entry", "word_no"], "left")
        .withColumns(features)
        .selectExpr(
            "*",
            "if(is_number, 1, coalesce(word_count, 1)) AS span",
            f"{role_sql} AS role",
        )
    )
    token_sql = """struct(
        word_no, span, next_is_digits, default_role,
        array_join(slice(words, word_no, span), ' ') AS text,
        if(span = 1 AND role IN ('P', 'T', 'A'), coalesce(exception_role, role), role) AS role)"""
    grouped = spread(
        positions.selectExpr("entry", f"{token_sql} AS token"), "entry"
    ).groupBy("entry")
    sorted_tokens = grouped.agg(F.expr("sort_array(collect_list(token)) AS tokens"))
    return sorted_tokens.withColumn("tokens", F.expr(_NON_OVERLAPPING_TOKENS_SQL))
