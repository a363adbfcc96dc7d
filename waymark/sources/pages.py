"""Extract numeric values and dates from fetched web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import iso_date, replace_text
from waymark.operators.ranking import top_n_per_group

# Text markers that precede the minimum and maximum altitude, keyed by origin.
ALTITUDE_MARKERS = {
    "ENCYCLOPEDIA": {"z_min": ("Min.",), "z_max": ("Max.",)},
    "ATLAS": {
        "z_min": ("Altitude minimum", "<td>"),
        "z_max": ("Altitude maximum", "<td>"),
    },
}

# Catalogue release date patterns, mapped to the regex replacements that produce ISO dates.
RELEASE_FORMATS = {
    r"([0-9]{2})-([0-9]{2})-([0-9]{4})": "$3-$2-$1",
    r"([0-9]{4})": "$1-01-01",
    r"([0-9]{2})": "20$1-01-01",
}


def extract_altitudes(downloads: DataFrame) -> DataFrame:
    """Extract the altitude range from each encyclopedia or atlas page, with an ``is_valid`` flag."""
    text = F.expr(
        "if(origin = 'ENCYCLOPEDIA', regexp_replace(html, '&#[0-9]+;', ''), html)"
    )
    pages = downloads.filter(F.col("origin").isin(*ALTITUDE_MARKERS)).withColumn(
        "text", text
    )
    altitude_cols = {
        name: F.coalesce(
            *(
                F.when(F.col("origin") == origin, _extract_int_after(markers[name]))
                for origin, markers in ALTITUDE_MARKERS.items()
            )
        )
        for name in ("z_min", "z_max")
    }
    return pages.withColumns(altitude_cols).selectExpr(
        "download_id",
        "origin",
        "subject AS municipality_code",
        "z_min",
        "z_max",
        "coalesce(z_min <= z_max, false) AS is_valid",
        "fetched_at",
    )


def extract_releases(downloads: DataFrame) -> DataFrame:
    """Extract release dates from each dataset's latest catalogue page; ``recency`` 1 is newest."""

    def parse_release_date(value: Column) -> Column:
        text = replace_text(value, "/", "-")
        for pattern, replacement in RELEASE_FORMATS.items():
            text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
        return iso_date(text)

    raw_dates = F.regexp_extract_all("html", F.lit('data-release="([^"]*)"'), 1)
    dates = F.sort_array(
        F.array_distinct(F.array_compact(F.transform(raw_dates, parse_release_date))),
        asc=False,
    )
    pages = downloads.filter(
        "origin = 'CATALOGUE' AND subject IS NOT NULL AND html IS NOT NULL"
    )
    pages = pages.select("subject", "fetched_at", "download_id", dates.alias("dates"))
    return (
        top_n_per_group(
            pages, ["subject"], [F.desc("fetched_at"), F.desc("download_id")]
        )
        .selectExpr(
            "subject AS dataset", "posexplode_outer(dates) AS (place, release_date)"
        )
        .filter("release_date IS NOT NULL")
        .selectExpr("dataset", "release_date", "place + 1 AS recency")
    )


def _extract_int_after(markers: tuple[str, ...]) -> Column:
    """Match the first occurrence of each marker in order, then extract the integer that follows.

    The integer may be negative and may contain spaces.
    """
    prefix_pattern = "".join(rf"(?>.*?\Q{marker}\E)" for marker in markers)
    number_text = replace_text(
        F.regexp_extract("text", rf"(?s)\A{prefix_pattern}([0-9 -]*)", 1), " ", ""
    )
    return F.regexp_extract(number_text, "^-?[0-9]{1,9}$", 0).try_cast("int")
