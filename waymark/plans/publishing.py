"""Publish snapshots as inserts, updates and deletes, with stable ids and history."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    union_all,
)
from waymark.functions.codes import COUNTRY
from waymark.operators import addresses
from waymark.operators.changes import before_image, snapshot_diff
from waymark.operators.ranking import assign_ids
from waymark.operators.territory.navigation import LINK_KEYS, build_territory_links
from waymark.operators.territory.rollup import TERRITORY_KEYS
from waymark.sources.warehouse import DELETED, Warehouse


@dataclass(frozen=True)
class Publication:
    """Configuration for a target table that is kept in sync with a source snapshot."""

    table: str
    keys: tuple[str, ...]
    id_column: str | None = None
    """If set, each key gets a stable surrogate id. With history enabled, ids are never reused."""
    keeps_history: bool = True
    deletes: bool = True

    @property
    def id_columns(self) -> tuple[str, ...]:
        """The id column as a tuple, empty if there is none."""
        return (self.id_column,) if self.id_column else ()

    @property
    def history(self) -> str:
        """The name of the table holding dated before-images of updated and deleted rows."""
        return f"{self.table}_history"


@dataclass(frozen=True)
class PublishResult:
    """The target ``table`` after publishing, and the ``snapshot_diff`` rows applied to it."""

    table: DataFrame
    changes: DataFrame


TERRITORIES = Publication(
    "published_territories", ("country", *TERRITORY_KEYS), "territory_id"
)
LINKS = Publication("published_links", tuple(LINK_KEYS))
ADDRESSES = Publication("published_addresses", ("address_code",))
CROSS_REFERENCE = Publication(
    "address_cross_reference",
    ("address_code",),
    "address_id",
    keeps_history=False,
    deletes=False,
)
COORDINATES = Publication(
    "published_coordinates", ("address_code",), keeps_history=False
)
DICTIONARIES = {
    element: Publication(
        f"published_{element.lower()}s",
        ("entry",),
        "entry_id",
        keeps_history=False,
        deletes=False,
    )
    for element in addresses.ADDRESS_LEVELS[1:]
}

# These attributes apply only to some levels, so they are published in a map column.
TERRITORY_ATTRIBUTES = ("legal_form", "z_min", "z_max")
ADDRESS_FIELDS = (
    "address_level",
    "parent_code",
    "element_name",
    "housenumber",
    "number_ext",
)


def publish(
    store: Warehouse,
    publication: Publication,
    snapshot: DataFrame,
    as_of: date | None = None,
) -> PublishResult:
    """Diff the snapshot against the target table and merge only the changed rows.

    History is written first, with the table's current version as its batch id, and the table is then
    merged atomically. An interrupted run can therefore be retried without creating duplicates.
    """
    keys = publication.keys
    id_columns = publication.id_columns
    schema_template = snapshot.withColumns(dict.fromkeys(id_columns, F.expr("0L")))
    existing = store.read_or_empty(publication.table, schema_template)
    change_signs = "'+', '!', '-'" if publication.deletes else "'+', '!'"
    changes, counts = materialize_with_metrics(
        snapshot_diff(existing, snapshot, keys).filter(
            f"change_sign IN ({change_signs})"
        ),
        added=F.expr("count_if(change_sign = '+')"),
        replaced=F.expr("count_if(change_sign != '+')"),
    )
    version = store.version(publication.table)
    if version and not any(counts.values()):
        return PublishResult(existing, changes)

    if publication.keeps_history and counts["replaced"]:
        before_images = changes.filter("change_sign != '+'").select(
            *(f"old.{name}" for name in keys + id_columns),
            "change_sign",
            F.lit(as_of).cast("date").alias("changed_on"),
            before_image("old"),
        )
        store.append(publication.history, before_images, batch=f"version {version}")
    inserts = changes.filter("change_sign = '+'").select("new.*")
    for name in id_columns:
        inserts = assign_ids(
            inserts, keys, name, counts["added"], _get_max_id(store, publication)
        )
    updates = changes.filter("change_sign = '!'").select(
        "new.*", *(f"old.{name}" for name in id_columns)
    )
    deletes = changes.filter("change_sign = '-'").selectExpr(
        *keys, f"true AS {DELETED}"
    )
    table = store.merge(publication.table, union_all([inserts, updates, deletes]), keys)
    return PublishResult(table, changes)


def publish_territories(
    store: Warehouse, territories: DataFrame, as_of: date, country: str = COUNTRY
) -> PublishResult:
    """Publish one country's working territories, leaving other countries' rows unchanged."""
    map_args = ", ".join(f"'{name}', string({name})" for name in TERRITORY_ATTRIBUTES)
    snapshot = territories.withColumn("country", F.lit(country)).selectExpr(
        *TERRITORIES.keys,
        "territory_name",
        "population",
        f"map_filter(map({map_args}), (name, value) -> value IS NOT NULL) AS attributes",
    )
    other_countries = store.read_or_empty(TERRITORIES.table, snapshot).filter(
        F.col("country") != country
    )
    return publish(
        store,
        TERRITORIES,
        snapshot.union(other_countries.select(snapshot.columns)),
        as_of,
    )


def publish_links(store: Warehouse, base: DataFrame, as_of: date) -> PublishResult:
    """Publish the child-to-parent edges of a base table."""
    return publish(store, LINKS, build_territory_links(base), as_of)


def publish_addresses(
    store: Warehouse, snapshot: DataFrame, as_of: date
) -> PublishResult:
    """Publish the address tree with each row's ``parent_id``, and the code-to-id cross-reference.

    Ids come from the insert-only cross-reference, so a re-added address gets its original id. Rows
    whose parent is not published go to ``orphan_addresses``. Parents and children are committed
    atomically, so readers never see a child without its parent.
    """
    flagged = materialize(
        addresses.mark_orphans(snapshot.select("address_code", *ADDRESS_FIELDS))
    )
    non_orphans = flagged.filter("NOT is_orphan").drop("is_orphan")
    id_lookup, _ = run_concurrently(
        store.spark,
        lambda: publish(
            store, CROSS_REFERENCE, non_orphans.select("address_code")
        ).table,
        lambda: store.replace(
            "orphan_addresses", flagged.filter("is_orphan").drop("is_orphan")
        ),
    )
    with_ids = non_orphans.join(id_lookup, "address_code")
    parents = with_ids.selectExpr(
        "address_code AS parent_code", "address_id AS parent_id"
    )
    return publish(
        store, ADDRESSES, with_ids.join(parents, "parent_code", "left"), as_of
    )


def publish_dictionaries(store: Warehouse, entries: DataFrame) -> DataFrame:
    """Insert new rows from stored ``snapshot_entries`` into the three dictionaries; return their union."""

    def upsert(element: str) -> DataFrame:
        snapshot = entries.filter(f"element = '{element}'").select("entry")
        published = publish(store, DICTIONARIES[element], snapshot).table
        return published.withColumn("element", F.lit(element))

    return union_all(
        run_concurrently(store.spark, *(partial(upsert, name) for name in DICTIONARIES))
    )


def publish_coordinates(store: Warehouse, snapshot: DataFrame) -> PublishResult:
    """Publish coordinates for streets, and for house numbers that have their own point."""
    return publish(store, COORDINATES, addresses.distinctive_points(snapshot))


def _get_max_id(store: Warehouse, publication: Publication) -> int:
    """Return the highest id in the target table and its history, or 0 if there is none."""
    tables = [
        table
        for table in (publication.table, publication.history)
        if store.exists(table)
    ]
    if not tables:
        return 0
    ids = union_all(store.read(table).select(publication.id_column) for table in tables)
    return ids.select(F.max(publication.id_column)).first()[0] or 0
