"""Reference SQL for the queries in ``dictionary``."""

from waymark.queries.common_sql import (
    ARTICLES,
    LEXICON,
    REGISTER_LABELS,
    TAGGED_WORDS,
    number_family,
    words,
)

WORD_INDEX = f"""
WITH entries AS (SELECT element, entry, count(*) AS occurs FROM ({REGISTER_LABELS}) GROUP BY ALL)
SELECT element, word, entry, count(*)::INT AS times, occurs
FROM (SELECT *, unnest({words("entry")}) AS word FROM entries)
WHERE word NOT IN {ARTICLES} GROUP BY ALL
"""

WORD_ROLES = f"""
WITH tokens AS ({TAGGED_WORDS}),
by_role AS (SELECT element, word, word_role, count(*) AS n FROM tokens GROUP BY ALL),
defaults AS (
    SELECT element, word, if(count(*) = 1, min(word_role), 'N') AS default_role
    FROM (FROM by_role QUALIFY n = max(n) OVER (PARTITION BY element, word)) GROUP BY ALL),
counts AS (
    SELECT element, word, count(*) AS uses,
           count(*) FILTER (word_role = 'A') AS as_article,
           count(*) FILTER (word_role = 'C') AS as_number,
           count(*) FILTER (word_role = 'E') AS as_reserved,
           count(*) FILTER (word_role = 'N' AND NOT ends_street) AS as_name,
           count(*) FILTER (word_role = 'N' AND ends_street) AS as_last,
           count(*) FILTER (word_role = 'P') AS as_firstname,
           count(*) FILTER (word_role = 'T') AS as_title,
           count(*) FILTER (word_role = 'V') AS as_type,
           count(*) FILTER (word_role IN ('G', 'H', 'I')) AS as_group,
           default_role, count(*) FILTER (word_role = default_role) AS in_role
    FROM (SELECT *, element = 'STREET' AND word_no = len(words) AS ends_street FROM tokens)
    JOIN defaults USING (element, word) GROUP BY ALL)
SELECT * EXCLUDE (in_role),
       row_number() OVER (PARTITION BY element ORDER BY uses DESC, word) AS overall_rank,
       row_number() OVER (PARTITION BY element, default_role ORDER BY in_role DESC, word)
           AS role_rank
FROM counts
"""

STREET_ROLES = f"SELECT * FROM ({WORD_ROLES}) WHERE element = 'STREET'"

WORD_COUNTS_BY_LEVEL = f"""
WITH uses AS (
    SELECT element, area_code, unnest({words("entry")}) AS word
    FROM ({REGISTER_LABELS}) WHERE publishable),
placed AS (
    SELECT element, word,
           unnest(['ZA', 'CP', 'COM', 'ARR', 'CV', 'DEP', 'REG', 'PAYS']) AS territory_level,
           unnest([area_code, postcode, municipality_code, district_code, canton_code,
                   department_code, region_code, 'FR']) AS territory_code
    FROM uses JOIN areas USING (area_code)
    LEFT JOIN territory_lists l
        ON l.territory_code = municipality_code AND l.territory_level = 'COM' AND vintage = 2024
    WHERE active AND word NOT IN {ARTICLES}),
counts AS (SELECT *, count(*) AS occurs FROM placed WHERE territory_code IS NOT NULL GROUP BY ALL)
SELECT element, territory_level, territory_code, word, occurs,
       dense_rank() OVER (
           PARTITION BY element, territory_level, territory_code ORDER BY occurs DESC
       )::INT AS word_rank
FROM counts
"""

MINE_STREET_TYPES = f"""
WITH usual AS (
    SELECT street_type, type_short FROM streets WHERE active AND street_type IS NOT NULL
    GROUP BY street_type, type_short
    QUALIFY row_number() OVER (PARTITION BY street_type ORDER BY count(*) DESC, type_short) = 1),
imposed AS (
    SELECT street_type, if(term IS NULL, type_short, replacement) AS short
    FROM usual LEFT JOIN ({LEXICON}) ON list_name = 'TYPE_SHORT' AND term = street_type)
SELECT t.street_type,
       if(t.short IS NOT NULL AND singular.short IS NOT NULL, singular.short, t.short)
           AS abbreviation,
       if(contains(t.street_type, ' '), split_part(t.street_type, ' ', 1), NULL) AS first_word,
       (SELECT count(*) FROM streets s WHERE s.street_type = t.street_type) AS occurs
FROM imposed t LEFT JOIN imposed singular ON t.street_type = singular.street_type || 'S'
"""

STREET_KEYWORDS = f"""
SELECT 'TYPE' AS keyword_group, street_type AS keyword, abbreviation FROM ({MINE_STREET_TYPES})
UNION ALL SELECT * FROM ({LEXICON}) WHERE list_name IN ('TITLE', 'NAME')
"""

MINE_FIRSTNAMES = f"""
SELECT firstname, count(DISTINCT street_code) AS streets
FROM (SELECT street_code, unnest({words("street_name")}) AS firstname,
             unnest(string_split(descriptors, '')) AS letter FROM streets)
WHERE letter = 'P' AND length(firstname) > 1 AND firstname NOT IN {ARTICLES}
  AND firstname NOT IN (SELECT term FROM lexicon WHERE list_name = 'NOT_FIRSTNAME')
GROUP BY ALL
"""

CLASSIFY_WORDS = f"""
SELECT word, {number_family("word")} AS number_family, word IN {ARTICLES} AS is_article,
       regexp_full_match(word, '(INFERIEUR|SUPERIEUR|PROLONGE)E?S?') AS is_reserved,
       coalesce(firstname IS NOT NULL AND 20 * as_firstname >= uses - as_firstname - as_last, false)
           AS is_firstname
FROM (SELECT DISTINCT unnest({words("street_name")}) AS word FROM streets WHERE active)
LEFT JOIN ({STREET_ROLES}) USING (word) LEFT JOIN ({MINE_FIRSTNAMES}) ON firstname = word
"""

MINE_ELEMENT_KEYWORDS = """
WITH uses AS (
    SELECT 'EXT' AS keyword_group, number_ext AS keyword, ext_short AS abbreviation
    FROM addresses WHERE active AND address_level = 'HOUSENUMBER'
    UNION ALL
    SELECT 'GROUP' || g.group_no, g.kind, g.kind_short
    FROM (SELECT unnest(building) AS g FROM addresses WHERE active AND address_level = 'COMPLEMENT')
    WHERE g.group_no IN (1, 2, 3))
SELECT *, sum(occurs) OVER (PARTITION BY keyword_group, keyword)::BIGINT AS keyword_occurs,
       if(contains(keyword, ' '), split_part(keyword, ' ', 1), NULL) AS first_word
FROM (SELECT *, count(*) AS occurs FROM uses WHERE keyword IS NOT NULL GROUP BY ALL)
"""

COUNT_KEYWORD_LABELS = f"""
WITH terms AS (
    SELECT list_name, term, ' ' || array_to_string({words("term")}, ' ') || ' ' AS needle
    FROM ({LEXICON}) WHERE list_name IN ('TITLE', 'NAME')),
spaced AS (
    SELECT street_name, ' ' || array_to_string({words("street_name")}, ' ') || ' ' AS haystack
    FROM streets WHERE active)
SELECT list_name, term, count(street_name) AS streets, count(DISTINCT street_name) AS distinct_names
FROM terms LEFT JOIN spaced ON needle != '  ' AND contains(haystack, needle) GROUP BY ALL
"""

MINE_CONTEXT_EXCEPTIONS = f"""
WITH contexts AS (
    SELECT word, word_role, words[word_no + 1] AS next_word, array_to_string(
        words[word_no + 1 : word_no + CASE
            WHEN words[word_no + 1] NOT IN {ARTICLES} THEN 1
            WHEN words[word_no + 2] IN {ARTICLES} THEN 3 ELSE 2 END], ' ') AS followed_by
    FROM ({TAGGED_WORDS}) WHERE element = 'STREET' AND word_no < len(words)),
roles AS (SELECT word, default_role FROM ({STREET_ROLES})),
counts AS (
    SELECT *, sum(n) OVER (PARTITION BY word, followed_by)::BIGINT AS uses
    FROM (SELECT *, count(*) AS n FROM contexts GROUP BY ALL) JOIN roles USING (word)),
rules AS (
    SELECT word, followed_by, 'FIRSTNAME' AS rule_kind, word_role AS exception_role, uses,
           n AS agreeing
    FROM counts JOIN ({CLASSIFY_WORDS}) USING (word)
    WHERE is_firstname AND {number_family("next_word")} IS NULL
      AND word_role != default_role AND 2 * n > uses
    UNION ALL
    SELECT word, followed_by, 'ABBREVIATION', 'N', uses, sum(if(word_role = 'N', n, 0))::BIGINT
    FROM counts
    WHERE length(word) > 1 AND default_role = 'N'
      AND word IN (SELECT abbreviation FROM ({STREET_KEYWORDS}))
    GROUP BY ALL)
FROM rules QUALIFY row_number() OVER (PARTITION BY word, followed_by ORDER BY rule_kind DESC) = 1
"""

GREATEST_NUMBER_GAP = """
WITH numbers AS (
    SELECT DISTINCT street_code, housenumber AS n FROM addresses
    WHERE active AND address_level = 'HOUSENUMBER'
      AND street_code IS NOT NULL AND housenumber IS NOT NULL)
SELECT street_code, count(*) AS numbers, min(n) AS lowest, max(n) AS highest,
       max(gap) AS greatest_gap, first(n ORDER BY gap DESC, n) FILTER (gap > 0) AS gap_after
FROM (SELECT *, lead(n::BIGINT) OVER (PARTITION BY street_code ORDER BY n) - n AS gap FROM numbers)
GROUP BY ALL
"""
