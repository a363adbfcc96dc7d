"""Match and geocode client addresses, and measure label similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.execution import (
    run_concurrently,
    materialize,
    release,
    union_all,
    ensure_min_partitions,
)
from waymark.operators.dictionary.entries import label_dictionary, street_labels
from waymark.operators.dictionary.words import municipality_words
from waymark.operators.matching import (
    candidates,
    cascade,
    geocoding,
    likeness,
    pivots,
    rarity,
)
from waymark.operators.matching.keys import (
    AREA,
    COMPLEMENT,
    LEVELS,
    NUMBER,
    STREET,
    Level,
    distinct_keys,
    with_match_keys,
)
from waymark.operators.matching.settings import MatchSettings, Register
from waymark.operators.matching.standardize import Lookups, standardize
from waymark.operators.spatial.points import parse_points
from waymark.operators.territory import measures
from waymark.plans.geometry import load_zoning_points
from waymark.plans.reports import export
from waymark.plans.territories import derive_base_table
from waymark.queries import VINTAGE
from waymark.sources.tables import Tables
from waymark.sources.warehouse import Warehouse
from waymark.streaming.match_cache import MatchCache

DEFAULT_SETTINGS = MatchSettings()
EXACT_STREETS_ONLY = MatchSettings(near_streets=False)
TARGETED_LEVELS = ("COM", "CP", "EPCI", "DEP", "REG", "PAYS")


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean client addresses, validate them against the zones and fill in missing fields."""
    return _standardize_clients(Tables(spark, data_dir)).drop("file_name", "point")


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct address prefixes to look up during matching, with their parent keys."""
    keyed = materialize(with_match_keys(_standardize_clients(Tables(spark, data_dir))))
    return union_all(
        distinct_keys(keyed, level).selectExpr(f"'{level.name}' AS match_level", "*")
        for level in LEVELS
    )


def match_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each client row at all four levels and return the most specific register address."""
    return cascade.row_results(
        _match_clients(Tables(spark, data_dir), COMPLEMENT, DEFAULT_SETTINGS)
    )


def match_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match client rows to zones: exactly, then by fuzzy name, then ignoring the postcode."""
    return _match_clients(Tables(spark, data_dir), AREA, DEFAULT_SETTINGS).selectExpr(
        "row_id",
        "area_status",
        "area_mode AS search_mode",
        "array_join(area_codes, ',') AS area_codes",
    )


def match_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each client street within its matched zones, by exact label or word similarity."""
    matched = _match_clients(Tables(spark, data_dir), STREET, DEFAULT_SETTINGS)
    return matched.filter(STREET.supplied).selectExpr(
        "row_id",
        "street_mode <=> 'STRICT' AS by_equal_label",
        "street_status",
        "array_join(street_codes, ',') AS street_codes",
        "street_score AS score",
    )


def match_ambiguous_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuzzy street match with its runner-up and flag ambiguous matches as KO_12."""
    matched = _match_clients(
        Tables(spark, data_dir), STREET, MatchSettings(reject_ambiguous=True)
    )
    return matched.filter("street_status IN ('OK_2', 'KO_12')").selectExpr(
        "row_id",
        "street_status",
        "coalesce(street_contenders[0].code, street_codes[0]) AS best_code",
        "street_score AS best_score",
        "street_contenders[1].code AS rival_code",
        "street_contenders[1].score AS rival_score",
    )


def match_housenumbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each client house number within its exactly matched street."""
    matched = _match_clients(Tables(spark, data_dir), NUMBER, EXACT_STREETS_ONLY)
    return matched.filter(f"street_mode = 'STRICT' AND {NUMBER.supplied}").selectExpr(
        "row_id", "number_status", "array_join(number_codes, ',') AS number_codes"
    )


def match_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each client complement within its house number or exactly matched street."""
    matched = _match_clients(
        Tables(spark, data_dir), COMPLEMENT, EXACT_STREETS_ONLY, COMPLEMENT.supplied
    )
    return matched.filter("street_mode = 'STRICT'").selectExpr(
        "row_id",
        "complement_status",
        "array_join(complement_codes, ',') AS complement_codes",
        "complement_score AS score",
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of rows, distinct addresses and exact matches per client file."""
    report = cascade.file_report(
        _match_clients(Tables(spark, data_dir), COMPLEMENT, EXACT_STREETS_ONLY)
    )
    return export(Warehouse.scratch(spark), "match_report", report)


def rematch_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply register changes to the cached client matches and flag rows whose result changed."""
    tables = Tables(spark, data_dir)
    cache = MatchCache(
        Warehouse.scratch(spark), _build_register(tables), DEFAULT_SETTINGS, LEVELS
    )
    keyed = materialize(cache.keyed(tables.client_addresses))
    cache.add_keyed(keyed)
    before = cascade.row_results(cache.results(keyed))
    cache.apply_changes(tables.address_changes)

    result_columns = [
        f"{level.prefix}_{suffix}"
        for level in LEVELS[1:]
        for suffix in ("status", "codes")
    ]
    before = before.select(
        "row_id",
        F.col("address_code").alias("old_address_code"),
        F.struct(*result_columns).alias("old"),
    )
    changed = (F.col("old") != F.struct(*result_columns)).alias("changed")
    after = cascade.row_results(cache.results(keyed)).join(before, "row_id")
    return after.select(
        "row_id",
        *result_columns,
        "matched_level",
        "address_code",
        "old_address_code",
        changed,
    )


def client_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of house numbers in client files per territory, for a targeting map."""
    tables = Tables(spark, data_dir)
    matched, base_table = run_concurrently(
        spark,
        lambda: _match_clients(
            tables, NUMBER, DEFAULT_SETTINGS, NUMBER.supplied, attach=(NUMBER,)
        ),
        lambda: materialize(derive_base_table(tables, VINTAGE)),
    )
    matched_numbers = matched.selectExpr("number_codes[0] AS number_code")
    points = load_zoning_points(tables, inherit=["number_code"])
    penetration = measures.compute_client_penetration(
        matched_numbers, tables.addresses, points, base_table, TARGETED_LEVELS
    )
    return Warehouse.scratch(spark).replace(
        "client_penetration", penetration, partition_by=["territory_level"]
    )


def geocode_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client row's best register point and its distance from the supplied point."""
    tables = Tables(spark, data_dir)
    matched = _match_clients(tables, NUMBER, EXACT_STREETS_ONLY)
    return geocoding.geocode(
        matched, parse_points(tables.client_addresses), _build_register(tables)
    )


def reverse_geocode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the register house number nearest to each client point, ignoring the address text."""
    tables = Tables(spark, data_dir)
    return geocoding.reverse_geocode(
        parse_points(tables.client_addresses), _build_register(tables)
    )


def find_rare_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word or house number that almost uniquely identifies each client row's address."""
    tables = Tables(spark, data_dir)
    return rarity.find_rarest_tokens(
        _standardize_clients(tables), _build_register(tables), DEFAULT_SETTINGS
    )


def pivot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each client street's most distinctive word from its municipality's vocabulary."""
    tables = Tables(spark, data_dir)
    return pivots.select_pivot_words(
        _standardize_clients(tables), _build_register(tables), DEFAULT_SETTINGS
    )


def rank_street_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four register labels that contain each client street's pivot word."""
    tables = Tables(spark, data_dir)
    register = _build_register(tables)
    street_pivots = pivots.select_pivot_words(
        _standardize_clients(tables), register, DEFAULT_SETTINGS
    )
    return candidates.rank_candidates(street_pivots, register, DEFAULT_SETTINGS)


def phonetic_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Metaphone keys for each active street name and each of its words."""
    return likeness.phonetic_keys(
        label_dictionary(street_labels(Tables(spark, data_dir).streets))
    )


def score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of each client town name to the register's names for its postcode."""
    tables = Tables(spark, data_dir)
    return likeness.score_place_names(tables.client_addresses, tables.areas)


def soft_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute street word frequencies per municipality, including similar spellings."""
    tables = Tables(spark, data_dir)
    vocabulary = municipality_words(street_labels(tables.streets), tables.areas)
    return likeness.soft_word_frequency(vocabulary)


def similar_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate street names per municipality (likely typos or ambiguous matches)."""
    tables = Tables(spark, data_dir)
    return likeness.find_similar_street_names(tables.streets, tables.areas)


def _build_register(tables: Tables) -> Register:
    return Register(tables.areas, tables.streets, tables.addresses)


def _standardize_clients(tables: Tables, lookups: Lookups | None = None) -> DataFrame:
    lookups = lookups or Lookups.of(tables.areas, tables.streets)
    return standardize(
        ensure_min_partitions(tables.client_addresses),
        lookups,
        keep=["row_id", "file_name"],
    )


def _match_clients(
    tables: Tables,
    deepest_level: Level,
    settings: MatchSettings,
    row_filter: str = "true",
    attach: tuple[Level, ...] = LEVELS,
) -> DataFrame:
    lookups = Lookups.of(tables.areas, tables.streets).stored()
    standardized = _standardize_clients(tables, lookups).select(
        "row_id", "file_name", "missing_ref", *deepest_level.fields
    )
    matched = cascade.match_rows(
        standardized.filter(row_filter),
        _build_register(tables),
        settings,
        deepest_level,
        attach,
    )
    release(*lookups)
    return matched
