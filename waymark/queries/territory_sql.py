"""Reference SQL for the ``territory`` queries."""

from waymark.operators.territory.levels import FRANCE
from waymark.queries.common_sql import LEXICON, department, unanimous_value
from waymark.queries.lineage_sql import MERGER_MEMBERS, MUNICIPALITY_EVENTS
from waymark.queries.loads_sql import (
    EXTRACT_ALTITUDES,
    LOAD_ADMIN_HIERARCHY,
    LOAD_GROUPINGS,
)

BOUNDARY_NAME = "regexp_replace(regexp_replace(municipality_name, '^[¼½]', 'Oe'), '[¼½]', 'oe', 'g')"


def level_rows_sql(level: str, vintage: int) -> str:
    """Return a subquery that filters ``territory_lists`` by level and vintage."""
    return f"(FROM territory_lists WHERE territory_level = '{level}' AND vintage = {vintage})"


def unpivot_levels_sql(levels: list[str], prefix: str = "territory") -> str:
    """Return SELECT expressions that unpivot a base row into one row per level."""
    code_cols = ", ".join(levels).lower()
    return f"unnest({levels}) AS {prefix}_level, unnest([{code_cols}]) AS {prefix}_code"


def postcode_sites_sql(vintage: int) -> str:
    """Return SQL for each postcode's dominant site, with its hub and directorate."""
    return f"""
    SELECT postcode, site_code, hub_code, directorate_code, addresses
    FROM (SELECT postcode, first(site_code ORDER BY n DESC, site_code) AS site_code,
                 sum(n) AS addresses
          FROM (SELECT postcode, site_code, count(*) AS n
                FROM addresses a JOIN areas USING (area_code)
                WHERE a.active AND publishable AND site_code IS NOT NULL GROUP BY ALL)
          GROUP BY ALL)
    LEFT JOIN {level_rows_sql("SITE", vintage)} ON territory_code = site_code"""


def base_table_sql(vintage: int) -> str:
    """Return SQL for each active zone's territory code at every level."""
    return f"""
    SELECT area_code AS za, concat_ws('-', former_name, postcode, town_name) AS zone_name,
           z.municipality_code AS com, city_code AS com_globale_arm,
           coalesce(district_code, rpad(dep, 4, 'Z')) AS arr,
           coalesce(canton_code, rpad(dep, 5, 'Z')) AS cv, g.group_code AS epci, dep,
           coalesce(region, left(dep, 2)) AS reg,
           if(left(dep, 2) IN ('97', '98'), 'FRO', 'FRM') AS metropole_dom_tom, 'FR' AS pays,
           postcode AS cp, site_code AS pdc_ppdc, hub_code AS ppdc_pdc, directorate_code AS dex
    FROM (SELECT areas.*, city_code, district_code, canton_code,
                 coalesce(b.department_code, l.department_code,
                          {department("municipality_code")}) AS dep,
                 coalesce(b.region_code, l.region_code) AS region
          FROM areas
          LEFT JOIN (FROM boundaries WHERE vintage = {vintage}) b USING (municipality_code)
          LEFT JOIN {level_rows_sql("COM", vintage)} l ON territory_code = municipality_code
          WHERE active) z
    LEFT JOIN ({postcode_sites_sql(vintage)}) USING (postcode)
    LEFT JOIN ({LOAD_GROUPINGS}) g ON g.vintage = {vintage}
        AND g.municipality_code = coalesce(city_code, z.municipality_code)"""


def territories_sql(vintage: int, base_sql: str | None = None) -> str:
    """Return SQL for every territory in a base table, with its name, legal form, population and zone count."""
    return f"""
    WITH placed AS (
        SELECT com, zone_name, {unpivot_levels_sql(FRANCE.levels)} FROM ({base_sql or base_table_sql(vintage)})),
    drawn AS (FROM boundaries WHERE vintage = {vintage}),
    lists AS (FROM territory_lists WHERE vintage = {vintage}),
    counted AS (
        SELECT territory_level AS tier, territory_code AS code, count(*) AS zones,
               min(zone_name) AS zone_name
        FROM placed WHERE territory_code IS NOT NULL GROUP BY ALL),
    people AS (
        SELECT territory_level AS tier, territory_code AS code, sum(population)::BIGINT AS people
        FROM (SELECT DISTINCT * EXCLUDE (zone_name) FROM placed)
        JOIN drawn ON municipality_code = com
        WHERE territory_level NOT IN ('ZA', 'CP', 'PDC_PPDC', 'PPDC_PDC', 'DEX') GROUP BY ALL)
    SELECT tier AS territory_level, code AS territory_code,
           CASE WHEN tier = 'ZA' THEN zone_name WHEN tier = 'COM' THEN {BOUNDARY_NAME}
                WHEN tier IN ('CP', 'METROPOLE_DOM_TOM', 'PAYS') THEN code
                WHEN tier = 'CV' AND l.territory_code IS NULL THEN renamed.territory_name
                ELSE coalesce(if(tier = 'DEP', replacement, NULL), l.territory_name)
           END AS territory_name,
           if(tier = 'EPCI', l.legal_form, NULL) AS legal_form, people AS population, zones
    FROM counted LEFT JOIN people USING (tier, code)
    LEFT JOIN drawn ON municipality_code = code
    LEFT JOIN lists l ON l.territory_code = code AND l.territory_level = CASE
        WHEN tier = 'COM_GLOBALE_ARM' THEN 'COM'
        WHEN tier IN ('PDC_PPDC', 'PPDC_PDC', 'DEX') THEN 'SITE' ELSE tier END
    LEFT JOIN {level_rows_sql("CANOV", vintage)} renamed ON renamed.territory_code = code
    LEFT JOIN ({LEXICON}) ON list_name = 'DEP_NAME' AND term = code"""


def links(vintage: int) -> str:
    """Return SQL for the distinct child-to-parent edges."""
    child_levels, parent_levels = map(list, zip(*FRANCE.links))
    return f"""
    SELECT DISTINCT * FROM (
        SELECT {unpivot_levels_sql(child_levels, "child")}, {unpivot_levels_sql(parent_levels, "parent")}
        FROM ({base_table_sql(vintage)}))
    WHERE child_code IS NOT NULL AND parent_code IS NOT NULL"""


BUILD_BASE_TERRITORIES = base_table_sql(2024)

BUILD_TERRITORIES = territories_sql(2024)

BUILD_POSTAL_HIERARCHY = f"""
WITH served AS ({postcode_sites_sql(2024)}),
above AS (
    SELECT 'PDC_PPDC' AS tier, site_code AS code, {unanimous_value("hub_code")} AS hub,
           {unanimous_value("directorate_code")} AS directorate, count(*) AS n, sum(addresses) AS total
    FROM served GROUP BY site_code
    UNION ALL
    SELECT 'PPDC_PDC', hub_code, NULL, {unanimous_value("directorate_code")}, count(*), sum(addresses)
    FROM served GROUP BY hub_code
    UNION ALL
    SELECT 'DEX', directorate_code, NULL, NULL, count(*), sum(addresses)
    FROM served GROUP BY directorate_code)
SELECT 'CP' AS territory_level, postcode AS territory_code, postcode AS territory_name, site_code,
       hub_code, directorate_code, 1 AS postcodes, addresses::BIGINT AS addresses
FROM served
UNION ALL
SELECT tier, code, territory_name, NULL, hub, directorate, n, total::BIGINT
FROM above LEFT JOIN {level_rows_sql("SITE", 2024)} ON territory_code = code WHERE code IS NOT NULL
"""

BUILD_POSTCODE_MUNICIPALITIES = f"""
SELECT municipality_code, postcode, municipality_code || '-' || postcode AS territory_code,
       postcode || ' ' || string_agg(DISTINCT town_name, ', ' ORDER BY town_name) AS territory_name,
       count(*) AS zones, max(reference_date) AS reference_date, bool_or(active) AS any_active,
       {unanimous_value("former_code")} AS common_former_code,
       string_agg(DISTINCT former_code, ',' ORDER BY former_code) AS former_codes,
       any_value(former_name ORDER BY reference_date, area_code) AS first_former_name,
       any_value(former_name ORDER BY reference_date DESC, area_code DESC) AS last_former_name
FROM areas GROUP BY municipality_code, postcode
"""

REFRESH_BASE_TERRITORIES = f"""
WITH refreshed AS (
    SELECT za, reference_date, [arr, cv, dep, reg, epci, pdc_ppdc, ppdc_pdc, dex] AS was,
           if(territory_code IS NULL, was[:5],
              [district_code, canton_code, department_code, region_code,
               coalesce(group_code, epci)])
           || if(p.postcode IS NULL, was[6:], [site_code, p.hub_code, p.directorate_code]) AS codes
    FROM ({base_table_sql(2023)}) JOIN areas ON area_code = za
    LEFT JOIN {level_rows_sql("COM", 2024)} ON territory_code = com
    LEFT JOIN ({LOAD_GROUPINGS}) g
        ON g.vintage = 2024 AND g.municipality_code = coalesce(city_code, com)
    LEFT JOIN ({postcode_sites_sql(2024)}) p ON p.postcode = cp)
SELECT za, codes[1] AS arr, codes[2] AS cv, codes[3] AS dep, codes[4] AS reg, codes[5] AS epci,
       codes[6] AS pdc_ppdc, codes[7] AS ppdc_pdc, codes[8] AS dex,
       codes IS DISTINCT FROM was AS changed,
       if(changed, DATE '2024-01-01', reference_date) AS geo_date
FROM refreshed
"""

UPDATE_ROLLUP_COLUMNS = f"""
WITH winners AS (
    FROM address_changes
    QUALIFY row_number() OVER (PARTITION BY address_code ORDER BY changed_at DESC, change_id DESC) = 1),
versions AS (
    SELECT false AS is_new, area_code, address_level, housenumber FROM addresses WHERE active
    UNION ALL
    SELECT true, area_code, address_level, housenumber FROM addresses
    WHERE active AND address_code NOT IN (SELECT address_code FROM winners)
    UNION ALL
    SELECT true, area_code, address_level, housenumber FROM winners WHERE movement != 'S'),
bases AS (
    SELECT false AS is_new, * FROM ({base_table_sql(2023)})
    UNION ALL BY NAME
    SELECT true AS is_new, r.*, com, com_globale_arm, metropole_dom_tom, pays, cp
    FROM ({REFRESH_BASE_TERRITORIES}) r JOIN ({base_table_sql(2023)}) b USING (za)),
totals AS (
    SELECT z.is_new, territory_level, territory_code, count(DISTINCT za) AS zones,
           count(*) FILTER (address_level = 'STREET') AS streets,
           count(*) FILTER (address_level = 'HOUSENUMBER') AS numbers,
           max(housenumber) FILTER (address_level = 'HOUSENUMBER') AS top
    FROM (SELECT is_new, za, {unpivot_levels_sql(FRANCE.levels)} FROM bases) z
    LEFT JOIN versions v ON v.is_new = z.is_new AND area_code = za
    WHERE territory_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT territory_level, territory_code, o.zones, o.streets, coalesce(n.numbers, o.numbers) AS housenumbers,
       if(n.is_new, n.top, o.top) AS top_number, o.numbers AS old_housenumbers,
       housenumbers != o.numbers OR top_number IS DISTINCT FROM o.top AS updated
FROM (FROM totals WHERE NOT is_new) o LEFT JOIN (FROM totals WHERE is_new) n USING (territory_level, territory_code)
"""

ROLLUP_MEASURES = f"""
SELECT territory_level, territory_code, year(modified_at)::INT AS modified_year, count(*) AS points,
       sum(coalesce(boxes_standard, 0) + coalesce(boxes_other, 0))::BIGINT AS mailboxes,
       max(p.geo_class)::INT AS best_class, avg(p.geo_class) AS mean_class,
       {unanimous_value("srid")} AS common_srid
FROM delivery_points p JOIN addresses USING (address_code)
JOIN (SELECT za, {unpivot_levels_sql(FRANCE.levels)} FROM ({BUILD_BASE_TERRITORIES})) ON za = area_code
WHERE point_state = 1 AND territory_code IS NOT NULL GROUP BY ALL
"""

ROLLUP_PARENTS = f"""
WITH children AS (
    SELECT *, {unpivot_levels_sql(["COM", "ARR", "CV", "EPCI", "CP"], "child")}
    FROM ({BUILD_BASE_TERRITORIES})),
pairs AS (
    SELECT *, child_level = 'EPCI' AND parent_level IN ('DEP', 'REG') AS straddles
    FROM (SELECT com, child_level, child_code,
                 {unpivot_levels_sql(["COM", "ARR", "CV", "EPCI", "CP", "DEP", "REG"], "parent")}
          FROM children WHERE child_code IS NOT NULL)
    WHERE child_level != parent_level),
agreed AS (
    SELECT child_level, child_code, parent_level, {unanimous_value("parent_code")} AS parent_code,
           if(child_level = 'COM' AND parent_level != 'CP'
              OR child_level IN ('ARR', 'CV') AND parent_level IN ('DEP', 'REG'),
              'NESTED', 'SHARED') AS basis
    FROM pairs WHERE NOT straddles GROUP BY ALL)
FROM agreed WHERE parent_code IS NOT NULL
QUALIFY basis = 'NESTED' OR count(*) OVER (PARTITION BY child_level, parent_level, parent_code) > 1
UNION ALL
SELECT child_level, child_code, parent_level, parent_code, 'MAJORITY' FROM pairs WHERE straddles
GROUP BY child_level, child_code, parent_level, parent_code
QUALIFY row_number() OVER (
    PARTITION BY child_code, parent_level ORDER BY count(DISTINCT com) DESC, parent_code) = 1
"""

REFRESH_ROLLUP = """
WITH totals AS (
    SELECT vintage, territory_level, territory_code, count(*) AS n, sum(population)::BIGINT AS total
    FROM (SELECT *, unnest(['COM', 'DEP', 'REG', 'EPCI', 'PAYS']) AS territory_level,
                 unnest([municipality_code, department_code, region_code,
                         string_split(group_code, '/')[1], 'FR']) AS territory_code
          FROM boundaries)
    WHERE territory_code IS NOT NULL GROUP BY ALL)
SELECT territory_level, territory_code,
       CASE WHEN a.n IS NULL THEN '+' WHEN b.n IS NULL THEN '-' ELSE '!' END AS change_sign,
       a.n AS old_municipalities, a.total AS old_population,
       b.n AS municipalities, b.total AS population
FROM (FROM totals WHERE vintage = 2023) a
FULL JOIN (FROM totals WHERE vintage = 2024) b USING (territory_level, territory_code)
WHERE a.n IS DISTINCT FROM b.n OR a.total IS DISTINCT FROM b.total
"""

LINKED_TERRITORIES = f"""
WITH RECURSIVE edges AS MATERIALIZED ({links(2024)}),
chains AS (
    SELECT *, 1 AS hops FROM edges
    UNION ALL
    SELECT c.child_level, c.child_code, e.parent_level, e.parent_code, hops + 1
    FROM chains c JOIN edges e ON e.child_level = c.parent_level AND e.child_code = c.parent_code)
SELECT child_level AS territory_level, child_code AS territory_code, parent_level AS ancestor_level,
       parent_code AS ancestor_code, min(hops) AS distance, count(*) AS paths
FROM chains GROUP BY ALL
"""

EXTEND_TO_LEVEL = f"""
WITH closure AS MATERIALIZED ({LINKED_TERRITORIES}),
inside(common_level, part, tier, code) AS (
    SELECT territory_level, territory_code, ancestor_level, ancestor_code FROM closure
    UNION SELECT territory_level, territory_code, territory_level, territory_code FROM closure),
sized AS (SELECT *, count(*) OVER (PARTITION BY common_level, tier, code) AS parts FROM inside),
routes(from_level, common_level, to_level) AS (
    VALUES ('COM', 'COM', 'REG'), ('DEP', 'COM', 'COM'), ('EPCI', 'COM', 'DEP'),
           ('CV', 'COM', 'EPCI'), ('CP', 'ZA', 'COM'), ('DEP', 'ZA', 'PDC_PPDC'))
SELECT from_level, a.code AS from_code, to_level, b.code AS to_code, common_level,
       count(*) AS shared, count(*) = min(b.parts) AS complete
FROM routes JOIN sized a USING (common_level) JOIN sized b USING (common_level, part)
WHERE a.tier = from_level AND b.tier = to_level GROUP BY ALL
"""

EXTEND_SELECTIONS = f"""
WITH base AS MATERIALIZED ({BUILD_BASE_TERRITORIES}),
chosen AS (
    SELECT file_name, za FROM client_addresses JOIN base ON cp = postcode
    UNION SELECT file_name, za FROM client_addresses JOIN base ON com = municipality_code),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY territory_level, territory_code) AS all_zones
    FROM (SELECT za, {unpivot_levels_sql(["EPCI", "DEP", "PDC_PPDC"])} FROM base))
SELECT file_name, territory_level, territory_code, count(*) AS selected_zones, all_zones
FROM chosen JOIN placed USING (za) WHERE territory_code IS NOT NULL GROUP BY ALL
"""

COMPARE_MEMBER_LISTS = """
WITH members AS (
    SELECT group_code, code, bool_or(vintage = 2023) AS was, bool_or(vintage = 2024) AS stays
    FROM (SELECT territory_code AS group_code, vintage,
                 unnest(list_append(member_codes, NULL)) AS code
          FROM territory_lists WHERE territory_level = 'EPCI' AND vintage IN (2023, 2024))
    GROUP BY ALL)
SELECT group_code, coalesce(string_agg(code, ',' ORDER BY code), '') AS all_members,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (NOT was), '') AS new_members,
       coalesce(string_agg(code, ',' ORDER BY code) FILTER (NOT stays), '') AS lost_members,
       (count(code) FILTER (was AND stays))::INT AS kept
FROM members GROUP BY ALL
"""

MUNICIPALITY_ALTITUDES = f"""
WITH latest AS (
    FROM ({EXTRACT_ALTITUDES}) JOIN downloads USING (download_id, origin) WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY origin, subject ORDER BY fetched_at DESC, download_id DESC) = 1),
covered AS (
    SELECT subject AS code, subject FROM latest
    UNION SELECT municipality_code, member_code FROM ({MERGER_MEMBERS})
    WHERE effective <= DATE '2024-01-01'),
ranges AS (
    SELECT term AS code, 1 AS trust, 'MANUAL' AS z_source,
           min(try_cast(replacement AS INT)) FILTER (list_name = 'ALTITUDE_MIN') AS z_min,
           min(try_cast(replacement AS INT)) FILTER (list_name = 'ALTITUDE_MAX') AS z_max
    FROM ({LEXICON}) WHERE regexp_full_match(replacement, '-?[0-9]+') GROUP BY term
    UNION ALL SELECT subject, 2, origin, z_min, z_max FROM latest WHERE origin = 'ENCYCLOPEDIA'
    UNION ALL
    SELECT code, 3, 'ATLAS', min(z_min), max(z_max)
    FROM covered JOIN latest USING (subject) WHERE origin = 'ATLAS' GROUP BY code)
SELECT m.*, z_min, z_max, z_source
FROM ({LOAD_ADMIN_HIERARCHY}) m LEFT JOIN ranges ON code = territory_code AND z_min <= z_max
WHERE vintage = 2024 AND territory_level = 'COM'
QUALIFY row_number() OVER (PARTITION BY territory_code ORDER BY trust) = 1
"""

UPDATE_ALTITUDES = f"""
SELECT territory_level, territory_code, min(z_min) AS z_min, max(z_max) AS z_max,
       min(z_source) FILTER (territory_level = 'COM') AS z_source,
       count(*) - count(z_min) AS missing
FROM (SELECT z_min, z_max, z_source, unnest(['COM', 'ARR', 'CV', 'DEP', 'REG']) AS territory_level,
             unnest([territory_code, district_code, canton_code, department_code, region_code])
                 AS territory_code
      FROM ({MUNICIPALITY_ALTITUDES}))
WHERE territory_code IS NOT NULL GROUP BY territory_level, territory_code
"""

SELECT_ALTITUDE_REFRESH = rf"""
WITH changes AS MATERIALIZED ({MUNICIPALITY_EVENTS}),
titled AS (
    SELECT m.territory_code AS code, z_min, replace(m.territory_name || if(
        count(*) OVER (PARTITION BY m.territory_name) > 1 AND d.territory_name IS NOT NULL,
        '_(' || d.territory_name || ')', ''), ' ', '_') AS title
    FROM ({MUNICIPALITY_ALTITUDES}) m
    LEFT JOIN {level_rows_sql("DEP", 2024)} d ON d.territory_code = m.department_code)
SELECT code AS municipality_code, if(z_min IS NULL, 'MISSING', 'EVENT') AS reason,
       effective AS last_date, event_kind AS last_kind,
       array_to_string([if(regexp_matches(c, '[A-Za-z0-9:/@._?#-]'), c,
                           regexp_replace(hex(c), '(..)', '%\1', 'g'))
                        FOR c IN regexp_extract_all(title, '(?s).')], '') AS page_key
FROM titled LEFT JOIN changes ON code_before = code
WHERE z_min IS NULL OR code IN (
    SELECT code_after FROM changes
    WHERE event_kind IN (20, 21, 30, 31, 32, 33, 34) AND effective > DATE '2023-01-01')
QUALIFY row_number() OVER (PARTITION BY code ORDER BY effective DESC, event_kind DESC) = 1
"""


def _latest_override_expr(kind: str, code_col: str, width: int = 0) -> str:
    """Return a subquery for a code's latest manual override, right-padding override codes to ``width``."""
    return f"""(
        SELECT max_by(o.imposed, o.override_id) FROM territory_overrides o
        WHERE o.override_kind = '{kind}' AND o.territory_code != '' AND o.imposed != ''
        AND o.territory_code || repeat('Z', {width} - length(o.territory_code)) = {code_col})"""


def _territory_name_expr(level: str, width: int = 0) -> str:
    default_name_sql = f"""(
        SELECT territory_name FROM named WHERE territory_level = '{level}' AND territory_code = {level})"""
    return f"coalesce({_latest_override_expr('NAME', level, width)}, {default_name_sql}) AS {level.lower()}_name"


_BASE_WITH_OVERRIDES = f"""
SELECT * REPLACE (coalesce(parent || repeat('Z', 4 - length(parent)), arr) AS arr,
                  coalesce(parent || repeat('Z', 5 - length(parent)), cv) AS cv)
FROM (SELECT *, arr AS old_arr, cv AS old_cv, {_latest_override_expr("PARENT", "com")} AS parent
      FROM ({BUILD_BASE_TERRITORIES}))
"""

OVERRIDE_PARENTS = f"""
WITH named AS MATERIALIZED ({territories_sql(2024, _BASE_WITH_OVERRIDES)})
SELECT za, com, old_arr, old_cv, arr, cv, dep, reg, arr != old_arr OR cv != old_cv AS changed,
       {_territory_name_expr("COM")}, {_territory_name_expr("ARR", 4)}, {_territory_name_expr("CV", 5)}, {_territory_name_expr("DEP")},
       {_territory_name_expr("REG")}
FROM ({_BASE_WITH_OVERRIDES})
"""

NAVIGATE_SELECTIONS = f"""
WITH known AS MATERIALIZED ({BUILD_TERRITORIES}),
closure AS MATERIALIZED ({LINKED_TERRITORIES}),
chosen AS (
    FROM (SELECT file_name, 'COM' AS territory_level, municipality_code AS territory_code
          FROM client_addresses
          UNION SELECT file_name, 'CP', postcode FROM client_addresses)
    SEMI JOIN known USING (territory_level, territory_code)),
reached AS (
    SELECT *, 'SELF' AS direction FROM chosen
    UNION ALL
    SELECT file_name, ancestor_level, ancestor_code, 'UP'
    FROM chosen JOIN closure USING (territory_level, territory_code)
    UNION ALL
    SELECT file_name, closure.territory_level, closure.territory_code, 'DOWN' FROM chosen
    JOIN closure ON ancestor_level = chosen.territory_level AND ancestor_code = chosen.territory_code)
SELECT reached.*, count(*) AS reached_from, territory_name, population
FROM reached JOIN known USING (territory_level, territory_code) GROUP BY ALL
"""
