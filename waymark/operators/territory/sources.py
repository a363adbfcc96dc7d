"""Conform the official territory lists and boundary attributes to a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.arrays import code_set, sorted_union, sorted_difference
from waymark.operators.territory.rollup import explode_levels

# The legal forms of groups that levy their own taxes. A municipality should belong to exactly one.
QUALIFYING_FORMS = ("CC", "CA", "CU", "METRO", "MET69")

# Maps each parent level to the municipality column that holds its code.
PARENT_COLUMNS = {
    "COM_GLOBALE_ARM": "city_code",
    "ARR": "district_code",
    "CV": "canton_code",
    "DEP": "department_code",
    "REG": "region_code",
}


def edition(df: DataFrame, vintage: int) -> DataFrame:
    """Filter rows to one yearly edition."""
    return df.filter(f"vintage = {vintage:d}")


def get_listed_municipalities(territory_lists: DataFrame) -> DataFrame:
    """Return the municipality rows, keyed by ``vintage`` and ``municipality_code``."""
    return territory_lists.filter("territory_level = 'COM'").selectExpr(
        "vintage",
        "territory_code AS municipality_code",
        "territory_name",
        *PARENT_COLUMNS.values(),
    )


def conform_hierarchy(territory_lists: DataFrame) -> DataFrame:
    """Return the administrative territories of every edition with standardized level names.

    A city that is divided into boroughs moves up a level, and its boroughs count as municipalities.
    """
    join_keys = ["vintage", "territory_level", "territory_code"]
    superseded = (
        territory_lists.filter(
            "territory_level = 'CV' OR territory_level = 'COM' AND city_code != territory_code"
        )
        .selectExpr(
            "vintage",
            "if(territory_level = 'CV', 'CANOV', 'COM') AS territory_level",
            "if(territory_level = 'CV', territory_code, city_code) AS territory_code",
            "true AS displaced",
        )
        .distinct()
    )
    is_municipality = "territory_level = 'COM' AND displaced IS NULL"
    return (
        territory_lists.filter(
            "territory_level IN ('COM', 'ARR', 'CV', 'CANOV', 'DEP', 'REG')"
        )
        .join(superseded, join_keys, "left")
        .filter("territory_level != 'CANOV' OR displaced IS NULL")
        .selectExpr(
            "vintage",
            """CASE WHEN territory_level = 'CANOV' THEN 'CV'
                    WHEN displaced THEN 'COM_GLOBALE_ARM'
                    ELSE territory_level END AS territory_level""",
            "territory_code",
            "territory_name",
            *(
                f"if({is_municipality}, {name}, NULL) AS {name}"
                for name in PARENT_COLUMNS.values()
            ),
        )
    )


def count_unknown_parents(hierarchy: DataFrame) -> DataFrame:
    """Add ``unknown_parents``, the number of a row's parent codes that are missing from its edition."""
    child_keys = ["vintage", "territory_level", "territory_code"]
    parent_keys = ["vintage", "parent_level", "parent_code"]
    unknown_counts = (
        explode_levels(hierarchy, PARENT_COLUMNS, "parent")
        .join(hierarchy.select(child_keys).toDF(*parent_keys), parent_keys, "left_anti")
        .groupBy(child_keys)
        .agg(F.expr("int(count(*)) AS unknown_parents"))
    )
    return hierarchy.join(unknown_counts, child_keys, "left").fillna(
        0, ["unknown_parents"]
    )


def get_qualifying_groups(territory_lists: DataFrame) -> DataFrame:
    """Return the inter-municipal groups of a qualifying legal form, with their ``member_codes``."""
    groups = territory_lists.filter("territory_level = 'EPCI'").filter(
        F.col("legal_form").isin(*QUALIFYING_FORMS)
    )
    return groups.selectExpr(
        "vintage",
        "territory_code AS group_code",
        "territory_name AS group_name",
        "legal_form",
        "array_distinct(array_compact(member_codes)) AS member_codes",
    )


def map_members_to_groups(territory_lists: DataFrame) -> DataFrame:
    """Return the qualifying group with the lowest code and the group count, per edition and member."""
    members = get_qualifying_groups(territory_lists).selectExpr(
        "*", "explode(member_codes) AS municipality_code"
    )
    return (
        members.groupBy("vintage", "municipality_code")
        .agg(
            F.expr("min(struct(group_code, group_name, legal_form)) AS chosen"),
            F.expr("int(count(*)) AS group_count"),
        )
        .select("vintage", "municipality_code", "chosen.*", "group_count")
    )


def check_memberships(territory_lists: DataFrame) -> DataFrame:
    """Extend ``map_members_to_groups`` with ungrouped municipalities and a ``membership`` status.

    The status is NONE, OK or SEVERAL, or UNKNOWN if the member is not a listed municipality.
    """
    municipalities = get_listed_municipalities(territory_lists).selectExpr(
        "vintage", "municipality_code", "city_code IS NOT NULL AS is_borough"
    )
    return (
        map_members_to_groups(territory_lists)
        .join(municipalities, ["vintage", "municipality_code"], "full")
        .filter("group_count > 0 OR NOT is_borough")
        .fillna(0, ["group_count"])
        .selectExpr(
            "* EXCEPT (is_borough)",
            """CASE WHEN is_borough IS NULL THEN 'UNKNOWN'
                    WHEN group_count = 0 THEN 'NONE'
                    WHEN group_count = 1 THEN 'OK'
                    ELSE 'SEVERAL' END AS membership""",
        )
    )


def compare_member_lists(
    territory_lists: DataFrame, old_vintage: int, new_vintage: int
) -> DataFrame:
    """Return each group's sorted arrays of all, added and removed members, and the ``kept`` count."""
    groups = territory_lists.filter(
        f"territory_level = 'EPCI' AND vintage IN ({old_vintage:d}, {new_vintage:d})"
    )
    pivoted = groups.groupBy(F.expr("territory_code AS group_code")).agg(
        F.expr(f"max(if(vintage = {old_vintage:d}, member_codes, NULL)) AS old"),
        F.expr(f"max(if(vintage = {new_vintage:d}, member_codes, NULL)) AS new"),
    )
    return pivoted.select(
        "group_code",
        sorted_union("old", "new").alias("all_members"),
        sorted_difference("new", "old").alias("new_members"),
        sorted_difference("old", "new").alias("lost_members"),
        F.array_size(F.array_intersect(code_set("old"), code_set("new"))).alias("kept"),
    )


def repair_boundary_attributes(boundaries: DataFrame) -> DataFrame:
    """Fix ligatures wrongly decoded as fractions, and keep the first part of compound group codes."""
    name_expr = (
        "regexp_replace(regexp_replace(municipality_name, '^[¼½]', 'Oe'), '[¼½]', 'oe')"
    )
    return boundaries.withColumns(
        {
            "municipality_name": F.expr(name_expr),
            "group_code": F.substring_index("group_code", "/", 1),
        }
    )
