"""Reference SQL for the ``publishing`` queries. Omits IDs because they are not deterministic."""

from waymark.queries.common_sql import COMPLEMENT_LABEL, number_label
from waymark.queries.territory_sql import links, level_rows_sql, territories_sql


def _change_sign_expr(key: str, *columns: str) -> str:
    change_condition = " OR ".join(
        f"a.{name} IS DISTINCT FROM b.{name}" for name in (key, *columns)
    )
    return f"""CASE WHEN a.{key} IS NULL THEN '+' WHEN b.{key} IS NULL THEN '-'
                    WHEN {change_condition} THEN '!' ELSE '=' END AS change_sign"""


def _snapshot_diff_sql(*columns: str) -> str:
    latest_exprs = (
        f"if(b.address_code IS NULL, a.{name}, b.{name}) AS {name}" for name in columns
    )
    return f"""
    SELECT address_code, {_change_sign_expr("address_code", *columns)}, {", ".join(latest_exprs)}
    FROM (FROM published WHERE take = 1) a
    FULL JOIN (FROM published WHERE take = 2) b USING (address_code)"""


TERRITORY_CHANGES = f"""
SELECT territory_level, territory_code,
       {_change_sign_expr("territory_code", "territory_name", "legal_form", "population")},
       b.territory_name, b.legal_form, b.population,
       a.territory_name AS old_name, a.legal_form AS old_legal_form, a.population AS old_population
FROM ({territories_sql(2023)}) a
FULL JOIN ({territories_sql(2024)}) b USING (territory_level, territory_code)
"""

PUBLISH_TERRITORY_LINKS = f"""
SELECT child_level, child_code, parent_level, parent_code, {_change_sign_expr("child_code")}
FROM ({links(2023)}) a
FULL JOIN ({links(2024)}) b USING (child_level, child_code, parent_level, parent_code)
"""

ADDRESS_SNAPSHOTS = f"""
WITH register AS (
    SELECT address_code, address_level, parent_code, housenumber, number_ext, x, y, geo_class,
           CASE address_level WHEN 'STREET' THEN street_name
                              WHEN 'COMPLEMENT' THEN {COMPLEMENT_LABEL} END AS element_name
    FROM addresses a LEFT JOIN streets s ON s.street_code = address_code WHERE a.active),
moved AS (
    FROM address_changes
    QUALIFY row_number() OVER (
        PARTITION BY address_code ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT 1 AS take, * FROM register
UNION ALL BY NAME SELECT 2 AS take, * FROM register ANTI JOIN moved USING (address_code)
UNION ALL BY NAME SELECT 2 AS take, * FROM moved WHERE movement != 'S'
"""

ADDRESS_CHANGES = f"""
WITH RECURSIVE snapshots AS MATERIALIZED (
    SELECT *, list_position(['AREA', 'STREET', 'HOUSENUMBER', 'COMPLEMENT'], address_level) AS depth
    FROM ({ADDRESS_SNAPSHOTS})),
published AS (
    FROM snapshots WHERE depth = 1
    UNION ALL
    SELECT s.* FROM snapshots s JOIN published p
        ON s.take = p.take AND s.parent_code = p.address_code AND s.depth > p.depth)
{_snapshot_diff_sql("address_level", "parent_code", "element_name", "housenumber", "number_ext")}
"""

DICTIONARY_USAGES = f"""
SELECT address_level AS element,
       if(address_level = 'HOUSENUMBER', {number_label("housenumber", "number_ext")}, element_name)
           AS entry,
       count(*) FILTER (take = 1) AS uses_before, count(*) FILTER (take = 2) AS uses_after,
       min(take) = 2 AS is_new
FROM ({ADDRESS_SNAPSHOTS})
WHERE address_level IN ('STREET', 'HOUSENUMBER', 'COMPLEMENT') AND entry IS NOT NULL GROUP BY ALL
"""

PUBLISH_COORDINATES = f"""
WITH located AS MATERIALIZED (FROM ({ADDRESS_SNAPSHOTS}) WHERE isfinite(x) AND isfinite(y)),
published AS (
    SELECT s.*, if(s.geo_class BETWEEN 1 AND 8,
                   ['MUNICIPALITY_CENTER', 'TOWN_HALL', 'AREA', 'STREET_CENTER',
                    'STREET_SECTION_CENTER', 'STREET_SECTION', 'PARCEL', 'ENTRANCE'][s.geo_class],
                   'UNKNOWN') AS point_kind
    FROM located s LEFT JOIN located p ON p.take = s.take AND p.address_code = s.parent_code
    WHERE s.address_level = 'STREET'
       OR s.address_level = 'HOUSENUMBER' AND sqrt((s.x - p.x) ** 2 + (s.y - p.y) ** 2) > 0.001)
{_snapshot_diff_sql("point_kind", "x", "y")}
"""

EXPORT_ADDRESS_VIEW = f"""
SELECT a.address_code, a.address_level, complement, n.housenumber, n.number_ext,
       street_name, short_name, postcode, municipality_code, town_name, former_name,
       if(isfinite(a.x), a.x, NULL) AS x, if(isfinite(a.y), a.y, NULL) AS y,
       a.geo_class::INT AS geo_class, a.site_code, territory_name AS site_name
FROM (SELECT *, if(address_level = 'COMPLEMENT', {COMPLEMENT_LABEL}, NULL) AS complement
      FROM addresses WHERE active AND publishable) a
LEFT JOIN addresses n ON n.address_code = a.number_code
LEFT JOIN streets s ON s.street_code = a.street_code AND s.active
LEFT JOIN areas z ON z.area_code = a.area_code
LEFT JOIN {level_rows_sql("SITE", 2024)} ON territory_code = a.site_code
"""

DELIVERY_POINT_VIEW = """
SELECT point_id, p.address_code, n.housenumber, n.number_ext, street_name, a.area_code, postcode,
       municipality_code,
       coalesce(boxes_standard, 0)::BIGINT + coalesce(boxes_other, 0) AS mailboxes,
       coalesce(boxes_no_ads, 0)::BIGINT AS no_ads,
       coalesce(visible AND point_state = 1 AND p.geo_class >= 4 AND isfinite(p.x) AND isfinite(p.y)
                AND srid IS NOT NULL AND a.active AND a.publishable AND z.area_code IS NOT NULL,
                false) AS usable
FROM delivery_points p LEFT JOIN addresses a ON a.address_code = p.address_code
LEFT JOIN addresses n ON n.address_code = a.number_code
LEFT JOIN streets s ON s.street_code = a.street_code LEFT JOIN areas z ON z.area_code = a.area_code
"""
