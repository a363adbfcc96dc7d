"""Repair the register's labels and links, recording history so label repairs can be rolled back.

``labels`` stores each distinct register label with an id, its ``source_entry`` and its current
``entry``. ``label_references`` maps each address to its label id. A repair updates the entry but not
the id, so labels that become identical remain distinguishable. Ids are stable across rebuilds.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import materialize, materialize_counted, materialize_with_metrics
from waymark.operators import quality
from waymark.operators.changes import before_image
from waymark.operators.dictionary.entries import (
    ENTRY_KEYS,
    complement_label,
    label_dictionary,
    with_entry_id,
)
from waymark.operators.ranking import top_n_per_group
from waymark.operators.updates import update_where
from waymark.plans.publishing import Publication, publish
from waymark.sources.warehouse import DELETED, Warehouse

ADDRESS_KEYS = ["element", "address_code"]
UNDONE_FIXES_TABLE = "undone_fixes"

_SOURCE_KEYS = ["element", "source_entry"]
_LABELS_PUBLICATION = Publication(
    "labels", tuple(_SOURCE_KEYS), "label_id", keeps_history=False, deletes=False
)
_HISTORY_KEYS = [*ADDRESS_KEYS, "labels_version"]


class RepairMismatchError(RuntimeError):
    """Raised when the found, fixed and recorded row counts differ. The repair is not committed."""


def store_labels(store: Warehouse, labels: DataFrame) -> DataFrame:
    """Sync ``labels`` and ``label_references`` with the register, and return the ``labels`` table.

    An existing label keeps its id and repairs, even when no address references it.
    """
    counts = label_dictionary(labels).selectExpr(
        "element", "entry AS source_entry", "entry", "occurs"
    )
    if store.exists("labels"):
        existing = store.read("labels").selectExpr(*_SOURCE_KEYS, "entry AS present")
        snapshot = counts.join(existing, _SOURCE_KEYS, "full").selectExpr(
            *_SOURCE_KEYS,
            "coalesce(present, entry) AS entry",
            "coalesce(occurs, 0) AS occurs",
        )
        stored = publish(store, _LABELS_PUBLICATION, snapshot).table
    else:
        stored = store.replace("labels", with_entry_id(counts, "label_id"))
    id_lookup = stored.selectExpr("element", "source_entry AS entry", "label_id")
    store.replace("label_references", labels.join(id_lookup, ENTRY_KEYS).drop("entry"))
    return stored


def get_current_labels(store: Warehouse) -> DataFrame:
    """Return one row per address with its current label."""
    entries = store.read("labels").select("label_id", "entry")
    return store.read("label_references").join(entries, "label_id")


def detect_faults(
    store: Warehouse, dictionary: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Overwrite ``label_faults`` with the faults detected in the dictionary."""
    return store.replace("label_faults", quality.detect_faults(dictionary, lexicon))


def fix_labels(
    store: Warehouse,
    corrections: DataFrame,
    lexicon: DataFrame,
    as_of: date,
    redo: bool = False,
) -> DataFrame:
    """Repair the stored ``labels``, writing a before-image per affected address to ``label_history``.

    Returns every faulty source label with its repair. Repairs are computed from the source label, so
    they are idempotent. Rolled-back repairs are reapplied only if ``redo`` is set.
    """
    labels = store.read("labels")
    version = store.version("labels")
    source_labels = labels.filter("occurs > 0").selectExpr(
        "element", "source_entry AS entry", "occurs", "label_id", "struct(*) AS stored"
    )
    fixes = quality.fix_faults(
        detect_faults(store, source_labels, lexicon), corrections, lexicon
    )
    needs_update = F.expr("fixed_label != stored.entry")
    if store.exists(UNDONE_FIXES_TABLE) and not redo:
        fixes = fixes.join(store.read(UNDONE_FIXES_TABLE), "label_id", "left")
        needs_update = needs_update & F.isnull("undone")
    fixes, found_metrics = materialize_with_metrics(
        fixes.withColumn("is_due", needs_update),
        rows=F.expr("coalesce(sum(if(is_due, occurs, 0)), 0)"),
    )
    if not found_metrics["rows"]:
        return fixes

    pending_fixes = fixes.filter("is_due")
    before_images = pending_fixes.select(
        "label_id",
        "faults",
        before_image("stored"),
        F.lit(version).alias("labels_version"),
        F.lit(as_of).alias("changed_on"),
    )
    references = store.read("label_references").select(*ADDRESS_KEYS, "label_id")
    before_images, recorded_count = materialize_counted(
        references.join(before_images, "label_id")
    )
    fixed_entries = pending_fixes.selectExpr("label_id", "fixed_label AS entry")
    repaired, fixed_metrics = materialize_with_metrics(
        labels.drop("entry").join(fixed_entries, "label_id"), rows=F.sum("occurs")
    )
    _require_equal_counts(
        found=found_metrics["rows"],
        fixed=fixed_metrics["rows"],
        recorded=recorded_count,
    )
    store.append("label_history", before_images, batch=f"version {version}")
    store.merge("labels", repaired, ["label_id"])
    return fixes


def undo_label_fixes(store: Warehouse, fault: str) -> None:
    """Restore each label from its latest before-image for ``fault``, and delete those history rows.

    The labels are recorded in ``undone_fixes`` so that a rebuild does not repair them again.
    """
    if fault not in quality.FAULTS:
        raise ValueError(f"{fault} is not one of {quality.FAULTS}")
    if not store.exists("label_history"):
        return
    history = store.read("label_history").filter(f"find_in_set('{fault}', faults) > 0")
    latest = materialize(
        top_n_per_group(history, ["label_id"], [F.desc("labels_version")])
    )
    parsed_image = F.from_json("before_image", store.read("labels").schema)
    store.merge(
        UNDONE_FIXES_TABLE,
        latest.select("label_id", F.lit(fault).alias("undone")),
        ["label_id"],
    )
    store.merge(
        "labels",
        latest.select(parsed_image.alias("image")).select("image.*"),
        ["label_id"],
    )
    restored = history.join(latest, ["label_id", "labels_version"], "left_semi")
    deletes = restored.selectExpr(*_HISTORY_KEYS, f"true AS {DELETED}")
    store.merge("label_history", deletes, _HISTORY_KEYS)


def relabel_streets(streets: DataFrame, labels: DataFrame) -> DataFrame:
    """Update ``street_name`` from ``labels``, leaving other columns unchanged."""
    names = labels.filter("element = 'STREET'").selectExpr(
        "address_code AS street_code", "entry"
    )
    joined = streets.join(names, "street_code", "left")
    return joined.withColumn("street_name", F.coalesce("entry", "street_name")).drop(
        "entry"
    )


def with_complement_labels(addresses: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each complement's ``label`` as one column, since a repair can span its building groups."""
    entries = labels.filter("element = 'COMPLEMENT'").select("address_code", "entry")
    joined = addresses.join(entries, "address_code", "left")
    return joined.withColumn("label", F.coalesce("entry", complement_label())).drop(
        "entry"
    )


def propagate_fixes(store: Warehouse, streets: DataFrame, addresses: DataFrame) -> None:
    """Write ``repaired_streets`` and ``repaired_complements`` with the current labels applied.

    A row whose label changes also gets that label's roles and short form from ``label_forms``.
    """
    labels = get_current_labels(store)
    forms = store.read("label_forms")
    street_forms = forms.filter("element = 'STREET'").withColumnRenamed(
        "entry", "street_name"
    )
    relabelled = relabel_streets(streets.selectExpr("*", "street_name AS was"), labels)
    assignments = {
        "descriptors": "coalesce(tags, '')",
        "short_name": "coalesce(short_label, street_name)",
    }
    relabelled = update_where(
        relabelled.join(street_forms, "street_name", "left"),
        "street_name != was",
        assignments,
    )

    complements = addresses.filter("address_level = 'COMPLEMENT'")
    complement_forms = forms.filter("element = 'COMPLEMENT'").withColumnRenamed(
        "entry", "label"
    )
    labelled_complements = with_complement_labels(complements, labels).join(
        complement_forms, "label", "left"
    )
    descriptors = F.when(
        F.col("label") != complement_label(), F.expr(assignments["descriptors"])
    )
    descriptors = descriptors.otherwise(F.array_join("building.descriptors", "")).alias(
        "descriptors"
    )
    store.replace_all(
        {
            "repaired_streets": relabelled.select(streets.columns),
            "repaired_complements": labelled_complements.select(
                *addresses.columns, "label", descriptors, "short_label"
            ),
        }
    )


def repair_descriptors(
    store: Warehouse, streets: DataFrame, as_of: date, copy: bool = False
) -> DataFrame:
    """Return the register's descriptors and street types that do not match ``label_forms``.

    Appends any before-images not already in ``descriptor_history``. If ``copy`` is set, also
    overwrites ``repaired_streets`` with the repaired names and the computed descriptors and types.
    """
    labels = get_current_labels(store)
    keys = [*ADDRESS_KEYS, "fault", "before_image"]
    mismatches = materialize(
        quality.find_descriptor_mismatches(labels, store.read("label_forms"), streets)
    )
    image_col = before_image(F.struct("entry", F.col("old_value").alias("value")))
    before_images = mismatches.select(
        *keys[:-1], image_col, F.lit(as_of).alias("changed_on")
    )
    history = store.read_or_empty("descriptor_history", before_images)
    new_history = materialize(before_images.join(history, keys, "left_anti"))
    if copy:
        changes = mismatches.filter("element = 'STREET'").groupBy(
            F.expr("address_code AS street_code")
        )
        changes = changes.agg(
            F.expr("map_from_entries(collect_list(struct(fault, new_value))) new")
        )
        repaired, counts = materialize_with_metrics(
            relabel_streets(streets, labels)
            .selectExpr("*", "struct(descriptors, street_type) AS was")
            .join(changes, "street_code", "left")
            .transform(_apply_correction, "DESCRIPTORS", "descriptors")
            .transform(_apply_correction, "TYPE", "street_type"),
            descriptors=F.expr("count_if(descriptors != was.descriptors)"),
            types=F.expr("count_if(NOT street_type <=> was.street_type)"),
        )
        recorded = before_images.filter("element = 'STREET'").join(
            history.unionByName(new_history), keys, "left_semi"
        )
        _require_equal_counts(fixed=sum(counts.values()), recorded=recorded.count())
    store.append("descriptor_history", new_history)
    if copy:
        store.replace("repaired_streets", repaired.select(streets.columns))
    return mismatches


def repair_links(store: Warehouse, addresses: DataFrame, as_of: date) -> DataFrame:
    """Move complements to their house number's street in ``repaired_addresses``; return the moves.

    Appends any before-images not already in ``link_history``. Nothing is written unless each misplaced
    complement has exactly one changed row, with a matching before-image in the resulting history.
    """
    moves, found_count = materialize_counted(
        quality.find_misplaced_complements(addresses)
    )
    misplaced = addresses.join(
        moves.select("address_code", "new_street_code"), "address_code"
    )
    assignments = {
        "before_image": before_image(F.struct(*addresses.columns)),
        "is_changed": F.expr("street_code != new_street_code"),
        "street_code": F.col("new_street_code"),
        "parent_code": F.expr(
            "if(parent_code = street_code, new_street_code, parent_code)"
        ),
        "changed_on": F.lit(as_of),
    }
    repaired, fixed_count = materialize_counted(
        misplaced.withColumns(assignments), "is_changed"
    )

    keys = ["address_code", "before_image"]
    before_images = repaired.select(*keys, "changed_on").distinct()
    history = store.read_or_empty("link_history", before_images)
    new_history = materialize(before_images.join(history, keys, "left_anti"))
    recorded_count = (
        history.unionByName(new_history).join(repaired, keys, "left_semi").count()
    )
    _require_equal_counts(found=found_count, fixed=fixed_count, recorded=recorded_count)

    store.append("link_history", new_history)
    unchanged = addresses.join(moves, "address_code", "left_anti")
    store.replace(
        "repaired_addresses", unchanged.union(repaired.select(unchanged.columns))
    )
    return moves


def _apply_correction(streets: DataFrame, fault: str, column: str) -> DataFrame:
    return update_where(
        streets, f"map_contains_key(new, '{fault}')", {column: f"new['{fault}']"}
    )


def _require_equal_counts(**counts: int) -> None:
    if len(set(counts.values())) > 1:
        raise RepairMismatchError(
            ", ".join(f"{count} rows {name}" for name, count in counts.items())
        )
