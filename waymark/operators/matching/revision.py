"""Apply change records to the register tables used for matching, and find the affected parents."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import look_up, union_all
from waymark.operators.matching.keys import NUMBER, STREET
from waymark.operators.matching.settings import Register
from waymark.operators.ranking import top_n_per_group

CHANGE_COLUMNS = [
    *(
        "address_code",
        "changed_at",
        "change_id",
        "movement",
        "address_level",
        "parent_code",
    ),
    *("area_code", "element_name", "housenumber", "number_ext"),
]

_LIVE_FLAG_EXPRS = ["true AS active", "true AS publishable"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each address, breaking ties by the highest ``change_id``."""
    return top_n_per_group(
        changes.select(CHANGE_COLUMNS),
        ["address_code"],
        [F.desc("changed_at"), F.desc("change_id")],
    )


def apply_register_changes(register: Register, changes: DataFrame) -> Register:
    """Apply the output of ``get_latest_changes``, leaving zones and stored statistics unchanged.

    A delete, or a street change with no name, removes its code. Any other change upserts an active
    element linked to its parent and, if the parent is a house number, to that number's street.
    """
    changes = changes.filter("address_level != 'AREA'")
    changed_codes = changes.select("address_code")
    upserts = changes.filter("movement != 'S'")

    street_upserts = upserts.filter(
        "address_level = 'STREET' AND element_name IS NOT NULL"
    )
    street_upserts = street_upserts.selectExpr(
        "address_code AS street_code",
        "area_code",
        "element_name AS street_name",
        *_LIVE_FLAG_EXPRS,
    )
    street_upserts = street_upserts.join(
        register.streets.select("street_code", "street_id"), "street_code", "left"
    )
    # A new street is not a segment of an existing one, so its id must not collide with the register's ids.
    street_upserts = street_upserts.withColumn(
        "street_id", F.expr("coalesce(string(street_id), '+' || street_code)")
    )
    unchanged_streets = register.streets.join(
        changed_codes.toDF("street_code"), "street_code", "left_anti"
    )
    streets = union_all(
        [
            unchanged_streets.withColumn("street_id", F.expr("string(street_id)")),
            street_upserts,
        ]
    )
    if register.addresses is None:
        return replace(register, streets=streets, version=None)

    common_exprs = [
        "address_code",
        "address_level",
        "parent_code",
        "area_code",
        *_LIVE_FLAG_EXPRS,
    ]
    numbers = upserts.filter("address_level = 'HOUSENUMBER'").selectExpr(
        *common_exprs,
        "parent_code AS street_code",
        "address_code AS number_code",
        "housenumber",
        "number_ext",
    )
    numbers = look_up(
        numbers,
        register.extension_abbreviations(),
        "number_ext",
        spread_by="address_code",
    )
    addresses = union_all(
        [register.addresses.join(changed_codes, "address_code", "left_anti"), numbers]
    )

    parents = addresses.filter("address_level = 'HOUSENUMBER'")
    parents = parents.selectExpr(
        "address_code AS parent_code", "address_code AS number_code", "street_code"
    )
    building = F.expr("array(struct(3, NULL, NULL, element_name, NULL))").cast(
        addresses.schema["building"].dataType
    )
    complements = look_up(
        upserts.filter("address_level = 'COMPLEMENT'"),
        parents,
        "parent_code",
        spread_by="address_code",
    )
    complements = complements.withColumn("building", building).selectExpr(
        *common_exprs,
        "number_code",
        "if(number_code IS NULL, parent_code, street_code) AS street_code",
        "building",
        *(["element_name AS label"] if "label" in addresses.columns else []),
    )
    return replace(
        register,
        streets=streets,
        addresses=union_all([addresses, complements]),
        version=None,
    )


def find_affected_parents(
    before: Register, after: Register, address_codes: DataFrame
) -> DataFrame:
    """Return each ``match_level`` and parent ``code`` under which one of ``address_codes`` changed.

    Only columns used for matching are compared, so coordinate updates and no-op renames are ignored.
    """
    combined = union_all(
        _candidates_by_parent(register).withColumn("side", F.lit(side))
        for side, register in enumerate((before, after))
    )
    combined = combined.join(address_codes, "address_code", "left_semi")
    compared = combined.groupBy(combined.drop("side").columns).agg(
        F.expr("min(side) = max(side) AS differs")
    )
    return (
        compared.filter("differs AND code IS NOT NULL")
        .select("match_level", "code")
        .distinct()
    )


def _candidates_by_parent(register: Register) -> DataFrame:
    """Return every element that can be matched by key, with one row per parent ``code``."""
    streets = register.streets.filter("active AND publishable").selectExpr(
        f"'{STREET.name}' AS match_level",
        "street_code AS address_code",
        "area_code AS code",
        "street_name AS label",
    )
    if register.addresses is None:
        return streets
    common_exprs = ["address_level AS match_level", "address_code"]
    numbers = register.addresses.filter(f"address_level = '{NUMBER.name}'")
    complements = register.complements.filter("active AND publishable")
    return union_all(
        [
            streets,
            numbers.selectExpr(
                *common_exprs,
                "street_code AS code",
                "housenumber",
                "number_ext",
                "ext_short",
            ),
            complements.selectExpr(
                *common_exprs,
                "explode(array(number_code, street_code)) AS code",
                "label",
            ),
        ]
    )
