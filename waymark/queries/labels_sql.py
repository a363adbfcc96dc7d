"""Reference SQL for the queries in ``labels``."""

from waymark.queries.common_sql import (
    ARTICLES,
    TAGGED_WORDS,
    clean_label_sql,
    postal_form,
    words,
)
from waymark.queries.dictionary_sql import STREET_KEYWORDS, STREET_ROLES

CLEAN_LABELS = f"""
SELECT row_id, field_name, {clean_label_sql("typed")} AS cleaned,
       replace(lower(cleaned), ' ', '_') AS label_code,
       typed LIKE ' %' OR typed LIKE '% ' OR typed LIKE '%  %' AS bad_spacing,
       len({words("cleaned")})::INT AS word_count
FROM (SELECT row_id, unnest(['street', 'complement', 'municipality_name']) AS field_name,
             unnest([street, complement, municipality_name]) AS typed FROM client_addresses)
WHERE typed IS NOT NULL
"""

SPLIT_HOUSENUMBERS = f"""
WITH parsed AS (
    SELECT row_id, number_ext AS own, upper(trim(housenumber, ' ')) AS typed,
           regexp_extract(typed, '^([0-9]+) *([A-Z]|BIS|TER|QUATER|QUINQUIES|SEXTO)?$',
                          ['digits', 'suffix']) AS parts,
           nullif(try_cast(parts['digits'] AS INT), 0) AS n
    FROM client_addresses)
SELECT row_id,
       CASE WHEN coalesce(typed, '') = '' THEN 'MISSING' WHEN n > 0 THEN 'VALID' ELSE 'INVALID' END
           AS verdict,
       n AS housenumber,
       coalesce(nullif({clean_label_sql("own")}, ''), if(n > 0, nullif(parts.suffix, ''), NULL))
           AS number_ext
FROM parsed
"""

NORMALIZE_MUNICIPALITIES = f"""
WITH named AS (
    SELECT territory_code, city_code, {postal_form("territory_name")} AS plain_form,
           (SELECT min(town_name) FROM areas
            WHERE active AND former_name IS NULL AND municipality_code = territory_code) AS postal
    FROM territory_lists WHERE territory_level = 'COM' AND vintage = 2024)
SELECT territory_code AS municipality_code, plain_form,
       postal IS NOT NULL AND city_code IS NULL AND postal IS DISTINCT FROM plain_form
           AS is_exception,
       if(is_exception, postal, plain_form) AS normalized
FROM named
"""

FIND_KEYWORDS = f"""
WITH keywords AS ({STREET_KEYWORDS}),
forms AS (
    SELECT keyword_group, keyword, {words("keyword")} AS form, false AS abbreviated FROM keywords
    UNION ALL
    SELECT keyword_group, keyword, {words("abbreviation")}, true FROM keywords
    WHERE length(abbreviation) > 1 AND abbreviation NOT IN {ARTICLES} AND abbreviation NOT IN (
        SELECT word FROM ({STREET_ROLES}) WHERE default_role IN ('N', 'T'))),
typed AS (SELECT DISTINCT {clean_label_sql("street")} AS street_label FROM client_addresses),
positions AS (
    SELECT *, generate_subscripts(words, 1)::INT AS word_no
    FROM (SELECT *, {words("street_label")} AS words FROM typed))
SELECT street_label, word_no, keyword_group, keyword, len(form)::INT AS word_count, abbreviated
FROM positions JOIN forms ON words[word_no] = form[1]
WHERE words[word_no : word_no + len(form) - 1] = form
QUALIFY row_number() OVER (
    PARTITION BY street_label, word_no
    ORDER BY len(form) DESC, abbreviated, list_position(
        if(word_no = 1, ['TYPE', 'TITLE', 'NAME'], ['TITLE', 'NAME', 'TYPE']), keyword_group),
        keyword) = 1
"""

SPLIT_BY_ROLE = f"""
WITH tokens AS (
    SELECT *, word_no - row_number() OVER (PARTITION BY entry, word_role ORDER BY word_no) AS island
    FROM ({TAGGED_WORDS}) WHERE element = 'STREET'),
segments AS (
    SELECT entry, word_role, string_agg(word, ' ' ORDER BY word_no) AS segment_text,
           min(word_no)::INT AS first_word, count(*)::INT AS word_count
    FROM tokens GROUP BY entry, word_role, island),
stripped AS (
    SELECT entry, string_agg(word, ' ' ORDER BY word_no) FILTER (word_role != 'A') AS remaining
    FROM tokens GROUP BY ALL)
SELECT entry AS street_name,
       row_number() OVER (PARTITION BY entry ORDER BY first_word)::INT AS segment_no,
       word_role, segment_text, first_word, word_count, coalesce(remaining, '') AS without_articles
FROM segments JOIN stripped USING (entry)
"""
