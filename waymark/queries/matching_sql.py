"""Reference SQL for the ``matching`` queries. Uses all-pairs comparisons, which Spark must avoid."""

from waymark.queries.common_sql import (
    clean_label_sql,
    jaccard,
    number_label,
    postal_form,
    spelling_similarity,
    trigrams,
    words,
)
from waymark.queries.dictionary_sql import (
    STREET_ROLES,
    WORD_COUNTS_BY_LEVEL,
    WORD_ROLES,
)
from waymark.queries.labels_sql import SPLIT_HOUSENUMBERS

STANDARDIZE_ADDRESSES = f"""
WITH zones AS (FROM areas WHERE active),
full_types AS (
    SELECT type_short, street_type FROM streets WHERE active AND street_type IS NOT NULL
    GROUP BY type_short, street_type
    QUALIFY row_number() OVER (PARTITION BY type_short ORDER BY count(*) DESC, street_type) = 1),
checked AS (
    SELECT row_id, client_ref, nullif({clean_label_sql("complement")}, '') AS complement,
           nullif({clean_label_sql("street")}, '') AS typed_street,
           if(postcode IN (SELECT postcode FROM zones), postcode, NULL) AS postcode,
           if(municipality_code IN (SELECT municipality_code FROM zones), municipality_code, NULL)
               AS code,
           {postal_form("municipality_name")} AS town,
           {postal_form("municipality_old_name")} AS old_name
    FROM client_addresses),
completed AS (
    SELECT row_id, complement, housenumber, number_ext,
           coalesce(street_type || typed_street[length(type_short) + 1 :], typed_street) AS street,
           postcode,
           coalesce(code, (SELECT min(municipality_code) FROM zones WHERE town_name = town
                           HAVING count(DISTINCT municipality_code) = 1)) AS municipality_code,
           coalesce(town, (SELECT min(town_name) FROM zones z WHERE z.municipality_code = code))
               AS municipality_name,
           old_name, client_ref
    FROM checked JOIN ({SPLIT_HOUSENUMBERS}) USING (row_id)
    LEFT JOIN full_types ON type_short = split_part(typed_street, ' ', 1))
SELECT * EXCLUDE (client_ref),
       CASE WHEN complement IS NOT NULL THEN 'COMPLEMENT'
            WHEN housenumber IS NOT NULL THEN 'HOUSENUMBER' WHEN street IS NOT NULL THEN 'STREET'
            WHEN municipality_code IS NOT NULL THEN 'AREA' END AS deepest_level,
       coalesce(trim(client_ref, ' '), '') = '' AS missing_ref
FROM completed
"""

MATCH_AREAS = f"""
WITH requests AS (
    SELECT row_id, (postcode, municipality_code, municipality_name, old_name)::VARCHAR AS request,
           postcode AS post, municipality_code AS code, municipality_name AS town, old_name
    FROM ({STANDARDIZE_ADDRESSES})),
asked AS (
    SELECT *, {trigrams("town")} AS town_grams, {trigrams("old_name")} AS old_grams
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM requests)
    WHERE coalesce(post, code, town, old_name) IS NOT NULL),
zones AS (
    SELECT *, {trigrams("town_name")} AS name_grams, {trigrams("former_name")} AS former_grams
    FROM areas WHERE active),
compared AS (
    SELECT request, area_code,
           {jaccard("town_grams", "name_grams")} AS as_name,
           if(former_name IS NULL, 0, {jaccard("town_grams", "former_grams")}) AS as_former,
           if(former_name IS NULL, 0, {jaccard("old_grams", "former_grams")}) AS as_old,
           (town IS NULL OR greatest(as_name, as_former) >= 0.5)
               AND (old_name IS NULL OR as_old >= 0.5) AS is_near,
           CASE WHEN post != postcode THEN if(is_near, 3, NULL)
                WHEN (town IS NULL OR town IN (town_name, former_name))
                     AND (old_name IS NULL OR old_name = former_name) THEN 1
                WHEN is_near THEN 2 END AS attempt,
           greatest({spelling_similarity("town", "town_name", "as_name")},
                    {spelling_similarity("town", "former_name", "as_former")},
                    {spelling_similarity("old_name", "former_name", "as_old")}) AS score
    FROM asked JOIN zones ON code IS NULL OR code = municipality_code),
found AS (
    SELECT request, attempt, count(*) AS zones,
           if(attempt = 1, string_agg(area_code, ',' ORDER BY area_code),
              first(area_code ORDER BY round(score, 6) DESC, area_code)) AS area_codes
    FROM (FROM compared QUALIFY attempt = min(attempt) OVER (PARTITION BY request))
    GROUP BY request, attempt)
SELECT row_id,
       CASE WHEN attempt = 1 THEN if(zones = 1, 'OK_1', 'OK_3') WHEN attempt > 1 THEN 'OK_2'
            WHEN coalesce(post, code, town, old_name) IS NOT NULL THEN 'KO_11' END AS area_status,
       ['STRICT', 'NEAR', 'NEAR_WO_POSTCODE'][attempt] AS search_mode, area_codes
FROM requests LEFT JOIN found USING (request)
"""

FIND_RARE_TOKENS = f"""
WITH standard AS ({STANDARDIZE_ADDRESSES}),
typed AS (
    SELECT row_id, 'STREET' AS element, unnest({words("street")}) AS token FROM standard
    UNION SELECT row_id, 'COMPLEMENT', unnest({words("complement")}) FROM standard
    UNION SELECT row_id, 'HOUSENUMBER', {number_label("housenumber", "number_ext")} FROM standard),
rare AS (
    SELECT element, word AS token, as_name + as_last AS occurs FROM ({WORD_ROLES})
    WHERE default_role = 'N' AND occurs <= 10
    UNION ALL
    SELECT 'HOUSENUMBER', {number_label("housenumber", "number_ext")}, count(*) FROM addresses
    WHERE active AND address_level = 'HOUSENUMBER' GROUP BY ALL HAVING count(*) = 1)
SELECT row_id, element, token, occurs FROM typed JOIN rare USING (element, token)
QUALIFY row_number() OVER (PARTITION BY row_id, element ORDER BY occurs, token) = 1
"""

MUNICIPALITY_WORDS = f"""
SELECT territory_code AS municipality_code, word, occurs, {trigrams("word")} AS grams,
       word_rank / max(word_rank) OVER (PARTITION BY territory_code) AS rarity
FROM ({WORD_COUNTS_BY_LEVEL}) WHERE element = 'STREET' AND territory_level = 'COM'
"""

WORD_SPELLING = spelling_similarity("a.word", "b.word", jaccard("a.grams", "b.grams"))

SOFT_WORD_FREQUENCY = f"""
WITH vocabulary AS ({MUNICIPALITY_WORDS})
SELECT municipality_code, a.word, a.occurs, count(*) AS close_words,
       sum({WORD_SPELLING} * b.occurs) AS soft_sum, soft_sum / close_words AS soft_mean
FROM vocabulary a JOIN vocabulary b USING (municipality_code)
WHERE round({WORD_SPELLING}, 6) >= 0.5 GROUP BY municipality_code, a.word, a.occurs
"""

PIVOT_WORDS = f"""
WITH typed AS (
    SELECT DISTINCT municipality_code, street, unnest({words("street")}) AS word
    FROM ({STANDARDIZE_ADDRESSES})),
rated AS (
    SELECT municipality_code, street, b.word AS pivot_word,
           (6 * max({WORD_SPELLING}) + 2 * rarity + 3 * CASE
               WHEN default_role IN ('A', 'E') THEN 0.1
               WHEN default_role IN ('V', 'G', 'H', 'I') THEN 0.25
               WHEN default_role = 'T' THEN 0.75 ELSE 1 END) / 11 AS rating
    FROM (SELECT *, {trigrams("word")} AS grams FROM typed) a
    JOIN (FROM ({MUNICIPALITY_WORDS}) LEFT JOIN ({STREET_ROLES}) USING (word)) b
        USING (municipality_code)
    GROUP BY municipality_code, street, b.word, rarity, default_role)
FROM rated QUALIFY row_number() OVER (
    PARTITION BY municipality_code, street ORDER BY round(rating, 6) DESC, pivot_word) = 1
"""

SIMILAR_STREET_NAMES = f"""
WITH counted AS (
    SELECT municipality_code, {clean_label_sql("street_name")} AS name, count(*) AS streets
    FROM streets JOIN areas USING (area_code) WHERE streets.active AND name != '' GROUP BY ALL),
named AS (SELECT *, {trigrams("name")} AS grams FROM counted)
SELECT municipality_code, a.name AS label_a, b.name AS label_b,
       {jaccard("a.grams", "b.grams")} AS trigram, a.streets AS streets_a, b.streets AS streets_b
FROM named a JOIN named b USING (municipality_code)
WHERE a.name < b.name AND round(trigram, 6) >= 0.7
"""
