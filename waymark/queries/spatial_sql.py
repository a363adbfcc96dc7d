"""Reference SQL for the ``spatial`` queries that do not require geometry operations."""

from waymark.queries.common_sql import IN_BOUNDS, department, local_srid

NUMBER_PATTERN = r"(-?[0-9]+(?:\.[0-9]+)?)"

PARSE_CLIENT_POINTS = rf"""
WITH readings AS (
    SELECT row_id,
           regexp_extract(geo_text, '(?i)^ *point *\( *{NUMBER_PATTERN} +{NUMBER_PATTERN} *\) *$', ['x', 'y'])
               AS wkt,
           regexp_extract(geo_text, '^ *{NUMBER_PATTERN} *, *{NUMBER_PATTERN} *$', ['y', 'x']) AS pair,
           regexp_extract(replace(geo_x || ';' || geo_y, ',', '.'), '^ *{NUMBER_PATTERN} *; *{NUMBER_PATTERN} *$',
                          ['x', 'y']) AS fields,
           try_cast(geo_text AS JSON) AS doc,
           try_cast(regexp_extract(geo_srid, '^ *([0-9]{{1,5}}) *$', 1) AS INT) AS given
    FROM client_addresses WHERE coalesce(geo_x, geo_y, geo_text) IS NOT NULL),
chosen AS (
    SELECT row_id, given, CASE
        WHEN wkt.x != '' THEN ['WKT', wkt.x, wkt.y]
        WHEN (doc ->> '$.type') = 'Point' AND json_array_length(doc, '$.coordinates') = 2
             AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(doc, '$.coordinates[*]'))
        THEN ['GEOJSON', doc ->> '$.coordinates[0]', doc ->> '$.coordinates[1]']
        WHEN pair.x != '' THEN ['LATLON', pair.x, pair.y]
        WHEN fields.x != '' THEN ['XY', fields.x, fields.y] ELSE ['INVALID'] END AS found
    FROM readings)
SELECT row_id, found[1] AS point_format, found[2]::DOUBLE AS x, found[3]::DOUBLE AS y,
       CASE point_format WHEN 'INVALID' THEN NULL WHEN 'GEOJSON' THEN 4326
            WHEN 'LATLON' THEN coalesce(given, 4326) ELSE coalesce(given, 2154) END AS srid,
       {IN_BOUNDS} AS in_bounds
FROM chosen
"""

AUDIT_COORDINATES = f"""
SELECT municipality_code, {department("municipality_code")} AS department_code, srid,
       count(*) FILTER (NOT located) AS no_point,
       count(*) FILTER (located AND srid IS NULL) AS unchecked,
       count(*) FILTER (located AND {IN_BOUNDS}) AS in_bounds,
       count(*) FILTER (located AND NOT {IN_BOUNDS}) AS out_of_bounds
FROM (SELECT municipality_code, x, y, coalesce(isfinite(x) AND isfinite(y), false) AS located,
             {local_srid("municipality_code")} AS srid
      FROM addresses a JOIN areas USING (area_code) WHERE a.active)
GROUP BY ALL
"""

EXTEND_STREET_LINES = """
WITH ends AS (
    SELECT street_code,
           first([x, y] ORDER BY housenumber, address_code) AS a,
           last([x, y] ORDER BY housenumber, address_code) AS b
    FROM addresses
    WHERE active AND address_level = 'HOUSENUMBER' AND street_code IS NOT NULL
      AND housenumber IS NOT NULL AND isfinite(x) AND isfinite(y) AND geo_class >= 5
    GROUP BY ALL)
SELECT street_code, list_distance(a, b) AS length_m,
       a[1] - 50 * cos(heading) AS start_x, a[2] - 50 * sin(heading) AS start_y,
       b[1] + 50 * cos(heading) AS end_x, b[2] + 50 * sin(heading) AS end_y
FROM (SELECT *, atan2(b[2] - a[2], b[1] - a[1]) AS heading FROM ends) WHERE a != b
"""
