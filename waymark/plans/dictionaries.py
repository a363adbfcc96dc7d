"""Build the address dictionaries, their word tables and the mined lexicon."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.execution import run_concurrently, materialize, union_all
from waymark.functions import text
from waymark.operators import quality
from waymark.operators.dictionary import entries, mining, words
from waymark.operators.dictionary.entries import ENTRY_KEYS
from waymark.operators.dictionary.grammar import (
    Grammar,
    learn_complement_grammar,
    learn_street_grammar,
)
from waymark.operators.labels import learning, shortening
from waymark.operators.labels.items import with_items
from waymark.operators.labels.tagging import tag_complements, tag_streets
from waymark.operators.matching.settings import Register
from waymark.operators.territory.sources import edition, get_listed_municipalities
from waymark.plans import repairs
from waymark.plans.steps import Steps
from waymark.sources.delimited import read_delimited
from waymark.sources.tables import Tables
from waymark.sources.warehouse import DELETED, Warehouse

DICTIONARIES = {
    "STREET": "street_dictionary",
    "COMPLEMENT": "complement_dictionary",
    "HOUSENUMBER": "housenumber_dictionary",
}

_LABELS_TABLE = "repaired_labels"


@dataclass(frozen=True)
class DictionaryBuild:
    """Pipeline for all tables derived from the register's labels. Steps can also run individually.

    Repairs run first, so all downstream tables reflect the repaired labels.
    """

    steps: Steps
    tables: Tables
    corrections_path: str | None = None
    """Delimited file with element, faulty_label and correction. Defaults to the lexicon's corrections."""

    def run(self) -> DataFrame:
        """Refresh every table and return the union of the three dictionaries."""
        spark = self.steps.store.spark
        self.repair()
        run_concurrently(spark, self.list_entries, self.count_roles, self.index_words)
        return union_all(map(self.steps.store.read, DICTIONARIES.values()))

    def repair(self) -> None:
        """Repair the links and the labels concurrently."""
        run_concurrently(self.steps.store.spark, self.repair_links, self.repair_labels)

    def repair_links(self) -> None:
        """Write ``repaired_addresses``."""

        def run_repair() -> int:
            repairs.repair_links(
                self.steps.store, self.tables.addresses, self.steps.edition
            )
            return self.steps.store.rows_written("repaired_addresses")

        self.steps.run(
            "repaired_addresses", run_repair, notes=self.tables.versions("addresses")
        )

    def repair_labels(self) -> None:
        """Write ``repaired_labels``. Reverted repairs are not reapplied."""
        store, tables = self.steps.store, self.tables

        def run_repair() -> int:
            repairs.store_labels(
                store, entries.register_labels(tables.streets, tables.addresses)
            )
            repairs.fix_labels(
                store, self._corrections(), tables.lexicon, self.steps.edition
            )
            store.replace(_LABELS_TABLE, repairs.get_current_labels(store))
            return store.rows_written(_LABELS_TABLE)

        input_versions = tables.versions("streets", "addresses", "lexicon")
        input_versions["corrections"] = (
            self.corrections_path and store.files.fingerprint(self.corrections_path)
        )
        self.steps.run(
            _LABELS_TABLE,
            run_repair,
            notes=input_versions
            | {"undone": store.version(repairs.UNDONE_FIXES_TABLE)},
        )

    def describe_labels(self) -> None:
        """Mine the lexicon, and write each repaired label's tags and abbreviation to ``label_forms``."""
        self.steps.tables("mined_lexicon", self._mined_lexicon, [_LABELS_TABLE])
        self.steps.table("label_forms", self._label_forms, ["mined_lexicon"])

    def list_entries(self) -> None:
        """Run ``describe_labels``, then write the dictionaries and the address-to-entry references."""
        self.describe_labels()
        self.steps.tables("dictionaries", self._dictionaries, ["label_forms"])

    def count_roles(self) -> None:
        """Write the ranked ``word_roles``."""
        role_counts = words.word_roles(entries.tagged_labels(self._labels))
        self.steps.table(
            "word_roles", lambda: words.rank_words(role_counts), [_LABELS_TABLE]
        )

    def index_words(self) -> None:
        """Write the ``word_index`` and the per-territory ``word_counts``."""
        territory_lists = edition(self.tables.territory_lists, self.steps.edition.year)
        zones = words.zone_territories(
            self.tables.areas, get_listed_municipalities(territory_lists)
        )

        def build_word_tables() -> dict[str, DataFrame]:
            return {
                "word_index": words.word_index(entries.label_dictionary(self._labels)),
                "word_counts": words.word_counts_by_level(self._labels, zones),
            }

        input_versions = self.tables.versions("areas", "territory_lists")
        self.steps.tables(
            "word_tables", build_word_tables, [_LABELS_TABLE], input_versions
        )

    @property
    def _labels(self) -> DataFrame:
        return self.steps.store.read(_LABELS_TABLE)

    def _corrections(self) -> DataFrame:
        if self.corrections_path is None:
            return quality.get_manual_corrections(self.tables.lexicon)
        parsed = read_delimited(self.steps.store.spark, self.corrections_path)
        self.steps.store.replace("rejected_corrections", parsed.rejects)
        return parsed.rows

    def _mined_lexicon(self) -> dict[str, DataFrame]:
        tagged = materialize(entries.tagged_labels(self._labels))
        lexicon = self.tables.lexicon
        streets = repairs.relabel_streets(self.tables.streets, self._labels)
        is_street = F.expr("element = 'STREET'")
        street_grammar = learn_street_grammar(
            streets, lexicon, tagged.filter(is_street)
        )
        complement_grammar = learn_complement_grammar(
            self.tables.addresses, street_grammar, tagged.filter(~is_street)
        )
        return {
            "street_keywords": street_grammar.keywords,
            "street_word_usage": street_grammar.usage,
            "complement_keywords": complement_grammar.keywords,
            "complement_word_usage": complement_grammar.usage,
            "context_exceptions": complement_grammar.exceptions,
            "firstnames": mining.firstnames(streets, lexicon),
        }

    def _label_forms(self) -> DataFrame:
        store = self.steps.store

        def build_forms(element: str) -> DataFrame:
            grammar = Grammar(
                store.read(f"{element.lower()}_word_usage"),
                store.read(f"{element.lower()}_keywords"),
                store.read("context_exceptions"),
            )
            labels = self._labels.filter(f"element = '{element}'")
            if element == "STREET":
                tagged = tag_streets(labels, grammar).selectExpr(
                    "*", "tags AS descriptors"
                )
                tagged = with_items(tagged.withColumn("words", text.words("entry")))
                style = shortening.PLAIN_STREET
            else:
                tagged = tag_complements(labels, grammar)
                style = shortening.POSTAL_COMPLEMENT
            tagged = materialize(tagged.select("entry", "tags", "items"))
            short_labels = shortening.shorten(
                shortening.plan_edits(tagged, grammar.keywords, style), style
            )
            return tagged.join(short_labels, "entry", "left").selectExpr(
                f"'{element}' AS element",
                "entry",
                "tags",
                "short_label",
                "short_descriptors",
            )

        return union_all(
            run_concurrently(
                store.spark,
                lambda: build_forms("STREET"),
                lambda: build_forms("COMPLEMENT"),
            )
        )

    def _dictionaries(self) -> dict[str, DataFrame]:
        all_labels = union_all(
            [self._labels, entries.number_labels(self.tables.addresses)]
        )
        spelling_counts = self._labels.groupBy(ENTRY_KEYS).agg(
            F.expr("count(DISTINCT label_id) spellings")
        )
        distinct_entries = (
            all_labels.groupBy(ENTRY_KEYS)
            .agg(
                F.expr("count(*) AS occurs"),
                F.expr("count(DISTINCT area_code) AS zones"),
            )
            .join(spelling_counts, ENTRY_KEYS, "left")
            .join(self.steps.store.read("label_forms"), ENTRY_KEYS, "left")
            .fillna(1, ["spellings"])
            .withColumn("word_count", F.array_size(text.words("entry")))
        )
        entries_with_id = materialize(entries.with_entry_id(distinct_entries))
        references = all_labels.join(entries_with_id, ENTRY_KEYS)
        references = references.select(*repairs.ADDRESS_KEYS, "entry_id", "publishable")
        dictionaries = {
            table: entries_with_id.filter(f"element = '{element}'")
            for element, table in DICTIONARIES.items()
        }
        return {"dictionary_references": references, **dictionaries}


def build_element_view(
    store: Warehouse, areas: DataFrame, element: str, live_only: bool = False
) -> DataFrame:
    """Join each active street, house number or complement to its stored dictionary entry and zone.

    Zone attributes are null for unknown zones. With ``live_only``, only publishable rows are returned.
    """
    references = store.read("dictionary_references").filter(F.col("element") == element)
    links = store.read("repaired_addresses")
    links = links.select("address_code", "area_code", "street_code", "number_code")
    zones = areas.select(
        "area_code", "postcode", "municipality_code", "town_name", "former_name"
    )
    return (
        (references.filter("publishable") if live_only else references)
        .join(store.read(DICTIONARIES[element]).drop("element"), "entry_id")
        .join(links, "address_code")
        .join(zones, "area_code", "left")
        .select(
            *repairs.ADDRESS_KEYS,
            "entry",
            "occurs",
            "publishable",
            "tags",
            "short_label",
            *links.columns[1:],
            *zones.columns[1:],
        )
    )


def load_register(store: Warehouse, tables: Tables) -> Register:
    """Load the repaired register and its word statistics from the latest build."""
    labels = store.read(_LABELS_TABLE)
    table_versions = {
        name: store.version(name)
        for name in (_LABELS_TABLE, "repaired_addresses", "word_roles")
    }
    return Register(
        tables.areas,
        repairs.relabel_streets(tables.streets, labels),
        repairs.with_complement_labels(store.read("repaired_addresses"), labels),
        store.read("word_roles"),
        table_versions | tables.versions("areas", "streets"),
    )


def index_words(
    store: Warehouse, dictionary: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Rebuild ``word_index`` in full, or incrementally for each ``element`` and ``entry`` in ``only``."""
    if only is None:
        return store.replace("word_index", words.word_index(dictionary))
    upserts = words.word_index(dictionary.join(only, ENTRY_KEYS, "left_semi"))
    tombstones = only.selectExpr(*ENTRY_KEYS, f"true AS {DELETED}")
    return store.merge("word_index", union_all([upserts, tombstones]), ENTRY_KEYS)


def plan_street_abbreviations(tables: Tables) -> DataFrame:
    """Return the edits that shorten long street names to fit a postal line, using the register's tags."""
    street_types = mining.street_types(tables.streets, tables.lexicon)
    keywords = mining.build_street_keywords(street_types, tables.lexicon)
    labels = with_items(entries.tagged_labels(entries.street_labels(tables.streets)))
    return shortening.plan_edits(labels, keywords, shortening.PLAIN_STREET)


def train_street_tagger(
    store: Warehouse, train_labels: DataFrame, test_labels: DataFrame
) -> DataFrame:
    """Train and save a ``street_tagger``, and return its predictions for the held-out tagged labels.

    Per-role accuracy on those labels is written to ``street_tagger_accuracy``.
    """
    model = store.replace("street_tagger", learning.train_tagger(train_labels))
    predictions = materialize(
        learning.predict_roles(test_labels, model)
        .join(test_labels.select("entry", "descriptors"), "entry")
        .selectExpr(
            "* EXCEPT (descriptors)", "substring(descriptors, word_no, 1) AS true_role"
        )
    )
    store.replace("street_tagger_accuracy", learning.accuracy_by_role(predictions))
    return predictions
