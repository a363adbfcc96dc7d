"""Match streaming client rows once per distinct address, and refresh results on register changes.

The cache doubles as a reverse index from a key's matched codes to its child keys. A change under a
zone, street or house number therefore invalidates only the keys that were searched under that parent.
"""

from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waymark.execution import (
    run_concurrently,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    union_all,
)
from waymark.operators.matching import revision
from waymark.operators.matching.areas import index_zones
from waymark.operators.matching.cascade import attach_results, match_level
from waymark.operators.matching.keys import (
    AREA,
    COMPLEMENT,
    NUMBER,
    STREET,
    Level,
    with_match_keys,
)
from waymark.operators.matching.settings import MatchSettings, Register
from waymark.operators.matching.standardize import Lookups, standardize
from waymark.scratch import scratch_scope
from waymark.sources.warehouse import Warehouse
from waymark.streaming.files import start

CACHE_TABLE = "match_cache"
CHANGES_TABLE = "match_cache_changes"

_RESULT_COLUMNS = ["match_key", "status", "search_mode", "codes", "score"]
_CACHED_SCHEMA = """
    match_key string, status string, search_mode string, codes array<string>, score double,
    client_rows bigint"""


@dataclass(frozen=True)
class MatchCache:
    """Persists the match result and ``client_rows`` count of each key seen at the leading ``levels``.

    Keys are matched against the ``register``, including all changes applied so far. With ``force``,
    incoming keys are rematched even if cached, and applying changes also rematches unaffected keys.
    """

    store: Warehouse
    register: Register
    settings: MatchSettings = field(default_factory=MatchSettings)
    levels: tuple[Level, ...] = (AREA, STREET)
    force: bool = False

    def follow(
        self, rows: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that adds each micro-batch of client rows to the cache."""
        return start(self.store, CACHE_TABLE, rows, self.add, trigger_interval)

    def keyed(
        self, rows: DataFrame, keep: tuple[str, ...] = ("row_id", "file_name")
    ) -> DataFrame:
        """Standardize client rows and add their match keys, passing through the ``keep`` columns."""
        standardized_df = standardize(rows, self._prepared[0], keep=keep)
        return with_match_keys(
            standardized_df.select(*keep, *self.levels[-1].fields), self.levels
        )

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Update the client row count of each key and match any uncached keys."""
        if batch_id is None or self.store.last_batch(CACHE_TABLE) != batch_id:
            keyed_df = self.keyed(rows, keep=("row_id",))
            with scratch_scope(self.store.spark):
                self.add_keyed(materialize(keyed_df), batch_id)

    def add_keyed(self, keyed_df: DataFrame, batch_id: str | None = None) -> None:
        """Like ``add``, but for materialized rows that already have match keys."""
        register = self._current_register()
        counts_df = union_all(
            _count_keys(keyed_df.filter(AREA.supplied), level) for level in self.levels
        )
        template_df = self.store.spark.createDataFrame([], _CACHED_SCHEMA)
        cache_df = self.store.read_or_empty(CACHE_TABLE, template_df).select(
            template_df.columns
        )
        needs_match = "true" if self.force else "status IS NULL"
        value_columns = _RESULT_COLUMNS[1:]
        metrics = {
            level.name: F.expr(
                f"count_if({needs_match} AND {_match_level_predicate(level)})"
            )
            for level in self.levels
        }
        with scratch_scope(self.store.spark):
            keys_df, pending_counts = materialize_with_metrics(
                counts_df.join(cache_df, "match_key", "left"), **metrics
            )
            results: dict[Level, DataFrame] = {}
            entry_dfs = [keys_df.filter(f"NOT {needs_match}")]
            for level in self.levels:
                results[level] = keys_df.filter(
                    f"{_match_level_predicate(level)} AND NOT {needs_match}"
                ).select(_RESULT_COLUMNS)
                if pending_counts[level.name]:
                    pending_df = keys_df.filter(
                        f"{_match_level_predicate(level)} AND {needs_match}"
                    )
                    new_results_df = self._match(level, pending_df, results, register)
                    results[level] = results[level].union(new_results_df)
                    entry_dfs.append(
                        pending_df.drop(*value_columns).join(
                            new_results_df, "match_key"
                        )
                    )
            updates_df = union_all(entry_dfs).withColumn(
                "client_rows", F.expr("coalesce(client_rows, 0) + count")
            )
            columns = [*keys_df.drop("count", *value_columns).columns, *value_columns]
            self.store.merge(
                CACHE_TABLE, updates_df.select(columns), ["match_key"], batch_id
            )

    def apply_changes(self, changes_df: DataFrame) -> dict[str, int]:
        """Apply register changes, rematch the affected keys and return the rematch count per level.

        A key is affected if something changed under one of its parents, or if its parents have changed.
        Changes may be late or duplicated. They are committed last, so an interrupted run is safe to retry.
        """
        store = self.store
        old_register = self._current_register()
        applied_df = store.read_or_empty(
            CHANGES_TABLE, changes_df.select(revision.CHANGE_COLUMNS)
        )
        rematch_counts = {level.name: 0 for level in self.levels[1:]}
        with scratch_scope(store.spark):
            existing_df = applied_df.join(changes_df, "address_code", "left_semi")
            latest_df = revision.get_latest_changes(
                union_all([changes_df, existing_df])
            )
            new_changes_df, new_count = materialize_counted(
                latest_df.join(applied_df, ["address_code", "change_id"], "left_anti")
            )
            if store.exists(CACHE_TABLE) and (new_count or self.force):
                all_changes_df = materialize(
                    applied_df.join(
                        new_changes_df, "address_code", "left_anti"
                    ).unionByName(new_changes_df)
                )
                new_register = revision.apply_register_changes(
                    self._prepared[1], all_changes_df
                )
                affected_parents_df = revision.find_affected_parents(
                    old_register, new_register, all_changes_df.select("address_code")
                )
                rematch_counts = self._rematch(
                    materialize(affected_parents_df), new_register
                )
            if new_count:
                store.merge(CHANGES_TABLE, new_changes_df, ["address_code"])
        return rematch_counts

    def results(self, keyed_df: DataFrame) -> DataFrame:
        """Join the current cached results to previously added keyed rows, using ``attach_results``."""
        cache_df = self.store.read(CACHE_TABLE)
        matched_df = attach_results(
            keyed_df,
            {
                level: cache_df.filter(_match_level_predicate(level)).select(
                    _RESULT_COLUMNS
                )
                for level in self.levels
            },
        )
        # Rows that supply no area are not cached, since their lower levels cannot be matched.
        status_template = (
            "if({0.supplied} AND area_status IS NULL, 'KO_11', {0.prefix}_status)"
        )
        return matched_df.withColumns(
            {
                f"{level.prefix}_status": F.expr(status_template.format(level))
                for level in self.levels[1:]
            }
        )

    @cached_property
    def _prepared(self) -> tuple[Lookups, Register]:
        """Lookups and aggregates of the original register, materialized once for all batches."""
        register, levels = self.register, self.levels
        zone_index, lookups, extensions_df, _ = run_concurrently(
            self.store.spark,
            lambda: materialize(index_zones(register.areas)),
            lambda: Lookups.of(register.areas, register.streets).stored(),
            lambda: (
                materialize(register.extension_abbreviations())
                if NUMBER in levels
                else None
            ),
            lambda: register.prepare(STREET in levels, COMPLEMENT in levels),
        )
        role_dfs = [
            getattr(register, f"{level.prefix}_roles")
            for level in levels
            if level in (STREET, COMPLEMENT)
        ]
        prepared_register = replace(
            register,
            roles=union_all(role_dfs) if role_dfs else None,
            extensions=extensions_df,
            zone_index=zone_index,
        )
        return lookups, prepared_register

    def _current_register(self) -> Register:
        register = self._prepared[1]
        if not self.store.exists(CHANGES_TABLE):
            return register
        return revision.apply_register_changes(register, self.store.read(CHANGES_TABLE))

    def _match(
        self,
        level: Level,
        keys_df: DataFrame,
        results: dict[Level, DataFrame],
        register: Register,
    ) -> DataFrame:
        """Match keys against only the register entries under their own parents."""
        keys_df = keys_df.select("match_key", "parent_key", *level.fields)
        parent_keys_df = keys_df.selectExpr("parent_key AS match_key").distinct()
        parent_results = {
            parent_level: df.join(parent_keys_df, "match_key", "left_semi")
            for parent_level, df in results.items()
        }
        return materialize(
            match_level(level, keys_df, parent_results, register, self.settings).select(
                _RESULT_COLUMNS
            )
        )

    def _rematch(
        self, affected_parents_df: DataFrame, register: Register
    ) -> dict[str, int]:
        cache_df = self.store.read(CACHE_TABLE)
        reverse_index_df = cache_df.selectExpr(
            "explode(codes) AS code", "match_key AS parent_key"
        )
        stale_df = materialize(
            reverse_index_df.join(affected_parents_df, "code")
            .select("match_level", "parent_key")
            .distinct()
        )
        results = {
            level: cache_df.filter(_match_level_predicate(level)).select(
                _RESULT_COLUMNS
            )
            for level in self.levels
        }
        rematch_counts, update_dfs = {}, []
        for level in self.levels[1:]:
            changed_parent_dfs = (
                df.filter("has_moved").selectExpr("match_key AS parent_key")
                for df in update_dfs
            )
            keys_df = cache_df.filter(_match_level_predicate(level))
            if not self.force:
                keys_df = keys_df.join(
                    union_all(
                        [
                            stale_df.filter(_match_level_predicate(level)),
                            *changed_parent_dfs,
                        ]
                    ),
                    "parent_key",
                    "left_semi",
                )
            keys_df, rematch_counts[level.name] = materialize_counted(keys_df)
            if rematch_counts[level.name]:
                new_results_df = self._match(level, keys_df, results, register)
                results[level] = (
                    results[level]
                    .join(new_results_df, "match_key", "left_anti")
                    .union(new_results_df)
                )
                value_columns = _RESULT_COLUMNS[1:]
                comparison_df = (
                    keys_df.withColumn("old", F.struct(*value_columns))
                    .drop(*value_columns)
                    .join(new_results_df, "match_key")
                )
                changed_df = comparison_df.filter(
                    F.col("old") != F.struct(*value_columns)
                )
                update_dfs.append(
                    changed_df.selectExpr(
                        *cache_df.columns, "NOT old.codes <=> codes AS has_moved"
                    )
                )
        if update_dfs:
            self.store.merge(
                CACHE_TABLE, union_all(update_dfs).drop("has_moved"), ["match_key"]
            )
        return rematch_counts


def _match_level_predicate(level: Level) -> str:
    return f"match_level = '{level.name}'"


def _count_keys(keyed_df: DataFrame, level: Level) -> DataFrame:
    keys_df = keyed_df.filter(level.supplied).selectExpr(
        f"'{level.name}' AS match_level",
        f"{level.prefix}_key AS match_key",
        f"{level.parent_key} AS parent_key",
        *level.fields,
    )
    return keys_df.groupBy(keys_df.columns).count()
