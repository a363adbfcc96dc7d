"""Reference SQL for the queries in ``loads``."""

LOAD_ADMIN_HIERARCHY = """
WITH levelled AS (
    SELECT *, CASE
        WHEN territory_level = 'CANOV' THEN 'CV'
        WHEN territory_level = 'COM' AND EXISTS (
            FROM territory_lists b WHERE b.vintage = t.vintage AND b.territory_level = 'COM'
            AND b.city_code = t.territory_code AND b.territory_code != t.territory_code)
        THEN 'COM_GLOBALE_ARM' ELSE territory_level END AS new_level
    FROM territory_lists t WHERE territory_level IN ('COM', 'ARR', 'CV', 'CANOV', 'DEP', 'REG')),
kept AS (
    SELECT vintage, new_level AS territory_level, territory_code, territory_name,
           if(new_level = 'COM', COLUMNS('(city|district|canton|department|region)_code'), NULL)
    FROM levelled l
    QUALIFY row_number() OVER (
        PARTITION BY vintage, new_level, territory_code ORDER BY l.territory_level DESC) = 1)
SELECT *, (
    list_count([city_code, district_code, canton_code, department_code, region_code]) - (
        SELECT count(*) FROM kept p
        WHERE p.vintage = k.vintage AND p.territory_code = CASE p.territory_level
            WHEN 'COM_GLOBALE_ARM' THEN k.city_code WHEN 'ARR' THEN k.district_code
            WHEN 'CV' THEN k.canton_code WHEN 'DEP' THEN k.department_code
            WHEN 'REG' THEN k.region_code END))::INT AS unknown_parents
FROM kept k
"""

LOAD_GROUPINGS = """
WITH listed AS (
    SELECT vintage, territory_code AS municipality_code, city_code, true AS is_listed
    FROM territory_lists WHERE territory_level = 'COM'),
members AS (
    SELECT DISTINCT vintage, unnest(member_codes) AS municipality_code,
           territory_code, territory_name, legal_form
    FROM territory_lists
    WHERE territory_level = 'EPCI' AND legal_form IN ('CC', 'CA', 'CU', 'METRO', 'MET69')),
wanted AS (
    SELECT vintage, municipality_code FROM members WHERE municipality_code IS NOT NULL
    UNION SELECT vintage, municipality_code FROM listed WHERE city_code IS NULL)
SELECT vintage, municipality_code, min(territory_code) AS group_code,
       first(territory_name ORDER BY territory_code) AS group_name,
       first(legal_form ORDER BY territory_code) AS legal_form,
       count(territory_code)::INT AS group_count,
       if(any_value(is_listed), ['NONE', 'OK', 'SEVERAL'][least(group_count, 2) + 1], 'UNKNOWN')
           AS membership
FROM wanted LEFT JOIN members USING (vintage, municipality_code)
LEFT JOIN listed USING (vintage, municipality_code) GROUP BY vintage, municipality_code
"""


def _extract_altitude_sql(encyclopedia_marker: str, atlas_marker: str) -> str:
    raw_altitude_sql = rf"""if(origin = 'ATLAS',
        regexp_extract(html, '(?s){atlas_marker}.*?<td>([0-9 -]*)', 1),
        regexp_extract(regexp_replace(html, '&#[0-9]+;', '', 'g'),
                       '{encyclopedia_marker}\.([0-9 -]*)', 1))"""
    return f"try_cast(regexp_extract(replace({raw_altitude_sql}, ' ', ''), '^-?[0-9]{{1,9}}$') AS INT)"


EXTRACT_ALTITUDES = f"""
SELECT download_id, origin, subject AS municipality_code,
       {_extract_altitude_sql("Min", "Altitude minimum")} AS z_min, {_extract_altitude_sql("Max", "Altitude maximum")} AS z_max,
       coalesce(z_min <= z_max, false) AS is_valid
FROM downloads WHERE origin IN ('ENCYCLOPEDIA', 'ATLAS')
"""

PLAN_DATASET_LOADS = r"""
WITH latest AS (
    SELECT subject AS dataset, last(html ORDER BY fetched_at, download_id) AS html FROM downloads
    WHERE origin = 'CATALOGUE' AND subject IS NOT NULL AND html IS NOT NULL GROUP BY ALL),
written AS (
    SELECT dataset,
           replace(unnest(regexp_extract_all(html, 'data-release="([^"]*)"', 1)), '/', '-') AS v
    FROM latest),
releases AS (
    SELECT DISTINCT dataset, try_cast(CASE regexp_replace(v, '\d', '9', 'g')
        WHEN '9999-99-99' THEN v WHEN '99-99-9999' THEN v[7:] || v[3:6] || v[:2]
        WHEN '9999' THEN v || '-01-01' WHEN '99' THEN '20' || v || '-01-01' END AS DATE)
        AS release_date
    FROM written),
runs AS (
    SELECT r.dataset, release_date,
           max(run_id) FILTER (run_status = 'SUCCESS') AS succeeded,
           max(run_id) FILTER (run_status = 'RUNNING') AS under_way,
           max(run_id) FILTER (run_status = 'ERROR') AS failed
    FROM releases r LEFT JOIN load_log l ON l.dataset = r.dataset AND data_end::DATE = release_date
    WHERE release_date IS NOT NULL GROUP BY ALL)
SELECT dataset, release_date,
       row_number() OVER (PARTITION BY dataset ORDER BY release_date DESC)::INT AS recency,
       CASE WHEN succeeded IS NOT NULL THEN 'SKIP' WHEN under_way IS NOT NULL THEN 'WAIT'
            WHEN failed IS NOT NULL THEN 'RETRY' ELSE 'LOAD' END AS decision,
       coalesce(succeeded, under_way, failed) AS run_id
FROM runs
"""

LATEST_LOADS = """
SELECT dataset, run_id, data_begin, data_end, rows_processed FROM load_log
WHERE run_status = 'SUCCESS'
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY data_end DESC, run_id DESC) = 1
"""

DATASET_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{table}' AS dataset, count(*) AS row_count, min(least({date_columns}))::DATE AS data_begin,
               max(greatest({date_columns}))::DATE AS data_end FROM {table}"""
    for table, date_columns in {
        "areas": "municipality_date, reference_date",
        "streets": "reference_date",
        "addresses": "reference_date",
        "delivery_points": "created_at, modified_at",
        "address_changes": "changed_at, received_at",
    }.items()
)
