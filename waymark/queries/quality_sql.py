"""Reference SQL for the ``quality`` queries."""

from waymark.queries.common_sql import (
    COMPLEMENT_LABEL,
    LEXICON,
    REGISTER_LABELS,
    number_family,
    words,
)

DETECT_LABEL_FAULTS = f"""
WITH entries AS (
    SELECT DISTINCT element, entry, {words("entry")} AS words FROM ({REGISTER_LABELS})),
tokens AS (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM entries),
repeats AS (
    SELECT element, entry, first(phrase ORDER BY i, n DESC) AS phrase
    FROM (SELECT *, array_to_string(words[i : i + n - 1], ' ') AS phrase
          FROM (SELECT *, unnest(range(1, len(words) // 2 + 1)) AS n FROM tokens))
    WHERE words[i : i + n - 1] = words[i + n : i + 2 * n - 1]
      AND regexp_full_match(phrase, '[A-Z ]+')
    GROUP BY ALL)
SELECT element, entry, 'BAD_SPACE' AS fault, coalesce(array_to_string(words, ' '), '') AS hint
FROM entries WHERE entry LIKE ' %' OR entry LIKE '% ' OR entry LIKE '%  %'
UNION
SELECT element, entry, 'DUPLICATE_WORD', phrase FROM repeats
WHERE length(phrase) > 1
  AND phrase NOT IN (SELECT term FROM lexicon WHERE list_name = 'TRUE_REPEAT')
UNION
SELECT element, entry, 'WITH_ABBREVIATION', word FROM tokens WHERE word IN ('ST', 'STE')
UNION
SELECT element, entry, 'TYPO_ERROR', arg_min(word, i) FROM tokens
WHERE regexp_matches(word, '[0-9]') AND {number_family("word")} IS NULL
  AND word NOT IN (SELECT term FROM lexicon WHERE list_name = 'TRUE_DIGITS')
GROUP BY ALL
"""

FIX_LABEL_FAULTS = f"""
WITH listed AS ({LEXICON}),
faulty AS (
    SELECT element, entry, string_agg(DISTINCT fault, ',' ORDER BY fault) AS faults,
           coalesce(array_to_string({words("entry")}, ' '), '') AS spaced
    FROM ({DETECT_LABEL_FAULTS}) GROUP BY element, entry),
corrected AS (
    SELECT element, entry, faults, string_split(coalesce(replacement, spaced), ' ') AS pieces
    FROM faulty LEFT JOIN listed ON list_name = 'FIX_' || element AND term = spaced
        AND regexp_matches(faults, 'DUPLICATE_WORD|TYPO_ERROR')),
expansions AS (
    SELECT replacement AS piece, min(term) AS expansion FROM listed
    WHERE list_name = 'TITLE' AND replacement IN ('ST', 'STE') GROUP BY ALL HAVING count(*) = 1),
fixed AS (
    SELECT element, entry, faults,
           string_agg(coalesce(expansion, piece), ' ' ORDER BY i) AS fixed_label
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i FROM corrected)
    LEFT JOIN expansions USING (piece) GROUP BY ALL)
SELECT fixed.*, fixed_label != entry AS changed, count(*) AS source_rows
FROM fixed JOIN ({REGISTER_LABELS}) USING (element, entry) GROUP BY ALL
"""

UNDO_LABEL_FIXES = f"""
SELECT element, address_code, fixed_label, if(undone, entry, fixed_label) AS final_label, undone,
       if(undone, 0, 1) AS history_rows
FROM (SELECT *, contains(faults, 'WITH_ABBREVIATION') AS undone FROM ({FIX_LABEL_FAULTS}))
JOIN ({REGISTER_LABELS}) USING (element, entry) WHERE changed
"""

PROPAGATE_LABEL_FIXES = f"""
WITH every_row AS (
    SELECT 'STREET' AS element, street_code AS address_code, street_name AS entry, active
    FROM streets
    UNION ALL
    SELECT 'COMPLEMENT', address_code, {COMPLEMENT_LABEL}, active
    FROM addresses WHERE address_level = 'COMPLEMENT')
SELECT element, address_code, if(active, coalesce(fixed_label, entry), entry) AS label
FROM every_row LEFT JOIN ({FIX_LABEL_FAULTS}) USING (element, entry)
"""

REPAIR_LINKS = """
SELECT c.address_code, c.number_code, c.street_code AS old_street_code,
       n.street_code AS new_street_code,
       (SELECT count(DISTINCT street_code) FROM addresses a
        WHERE a.active AND a.number_code = c.number_code) AS linked_streets
FROM addresses c JOIN addresses n ON n.address_code = c.number_code
WHERE c.active AND c.address_level = 'COMPLEMENT' AND n.active AND n.address_level = 'HOUSENUMBER'
  AND c.street_code != n.street_code
"""
