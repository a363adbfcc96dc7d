"""Reference SQL for the queries in ``lineage``."""

from waymark.queries.common_sql import clean_label_sql

TYPED_EVENTS = """
SELECT DISTINCT try_cast(event_kind AS INT) AS event_kind, try_cast(effective AS DATE) AS effective,
       type_before, lpad(code_before, 5, '0') AS code_before,
       try_cast(regexp_extract(article_before, '^[0-9]{1,4}$') AS INT) AS article_before,
       name_before, type_after, lpad(code_after, 5, '0') AS code_after,
       try_cast(regexp_extract(article_after, '^[0-9]{1,4}$') AS INT) AS article_after, name_after
FROM code_events raw
WHERE regexp_full_match(raw.event_kind, '[0-9]{1,4}')
  AND regexp_full_match(raw.effective, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(raw.effective AS DATE) IS NOT NULL
  AND length(raw.code_before) BETWEEN 1 AND 5 AND length(raw.code_after) BETWEEN 1 AND 5
"""

MUNICIPALITY_EVENTS = (
    f"FROM ({TYPED_EVENTS}) WHERE type_before = 'COM' AND type_after = 'COM'"
)

CODES_BY_PREDECESSOR = """
WITH named AS (
    SELECT former_code AS old_code, municipality_code AS new_code, count(*) AS zones
    FROM areas WHERE active AND former_code IS NOT NULL GROUP BY ALL)
SELECT old_code, new_code, 1 / count(*) OVER (PARTITION BY old_code) AS weight, zones FROM named
UNION ALL
SELECT territory_code, territory_code, 1, 0 FROM territory_lists
WHERE territory_level = 'COM' AND vintage = 2023
  AND territory_code NOT IN (SELECT old_code FROM named)
"""

MERGER_MEMBERS = f"""
WITH merging AS (
    SELECT *, coalesce({clean_label_sql("name_before")}, '') AS old_name,
           coalesce({clean_label_sql("name_after")}, '') AS new_name
    FROM ({MUNICIPALITY_EVENTS})
    WHERE event_kind BETWEEN 31 AND 34 AND effective > DATE '2009-01-01'),
counted AS (
    SELECT *, count(DISTINCT (effective, new_name)) OVER (PARTITION BY code_after)::INT AS mergers
    FROM merging)
SELECT code_after AS municipality_code, code_before AS member_code, effective,
       min(name_before) AS member_name, mergers
FROM counted WHERE mergers = 1 OR old_name != new_name GROUP BY ALL
"""
