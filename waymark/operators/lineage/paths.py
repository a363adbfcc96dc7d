"""Trace codes through change events, forward or backward in time."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.execution import (
    materialize,
    materialize_all,
    materialize_counted,
    union_all,
)
from waymark.operators.lineage.events import drop_noop_changes
from waymark.operators.updates import update_where


@dataclass(frozen=True)
class Direction:
    """SQL rules for traversing events forward or backward in time.

    A path can store an earlier code in ``remembered``, so that a merger that is later reversed
    resolves to the path's original code rather than to every restored municipality.
    """

    origin: str
    """The event column holding the source code of a transition."""
    successor: str
    name: str
    """The event columns holding the destination code and name."""
    day: str
    """The event date as a day number that increases in traversal order."""
    first_day: str
    """The first day number on which events apply to a path."""
    in_range: str
    """Predicate that excludes events beyond the ``{target}`` date in traversal order."""
    ending_kind: int
    narrowed_kinds: tuple[int, ...]
    """Event kinds that restrict a path to its ``remembered`` code, if it has one."""
    remembered: str
    """The code to store after an event of type ``{kind}``, given the previous value ``{before}``."""


FORWARD = Direction(
    origin="code_before",
    successor="code_after",
    name="name_after",
    day="unix_date(effective)",
    first_day="unix_date(start_date) + 1",
    in_range="effective <= DATE '{target}'",
    ending_kind=30,
    narrowed_kinds=(21,),
    remembered="""CASE
        WHEN {kind} = 21 THEN NULL
        WHEN {before} IS NOT NULL THEN {before}
        WHEN {kind} IN (31, 32, 33) OR {moves_whole} THEN code END""",
)

BACKWARD = Direction(
    origin="code_after",
    successor="code_before",
    name="name_before",
    day="-unix_date(effective)",
    first_day="-unix_date(start_date)",
    in_range="effective > DATE '{target}'",
    ending_kind=20,
    narrowed_kinds=(31, 32, 33),
    remembered="coalesce({before}, if({kind} = 21, code, NULL))",
)


def trace_codes(
    start_codes: DataFrame,
    events: DataFrame,
    target: date,
    direction: Direction = FORWARD,
) -> DataFrame:
    """Trace each distinct row's ``start_code`` from its ``start_date`` to the ``target`` date.

    The result has the columns of ``start_codes`` and one row per ``end_code`` reached. ``weight`` is
    the fraction allocated to that code, split equally at each branch and 0 for a ``deleted`` path.
    ``steps`` is the length of the longest of the ``paths``, and ``name`` and ``remembered`` hold their
    final values. An optional ``start_memory`` column sets the initial ``remembered`` code.
    """
    grouped_paths = trace_paths(start_codes, events, target, direction).groupBy(
        *start_codes.columns, "end_code"
    )
    return grouped_paths.agg(
        *_path_aggregates(),
        F.expr("bool_or(deleted) AS deleted"),
        F.expr("min(remembered) AS remembered"),
    )


def trace_paths(
    start_codes: DataFrame,
    events: DataFrame,
    target: date,
    direction: Direction = FORWARD,
) -> DataFrame:
    """Trace codes like ``trace_codes``, but return one row per final state rather than per end code.

    Each iteration advances all paths by one code change and merges paths with the same state.
    """
    keys = start_codes.columns
    remembered_sql = "start_memory" if "start_memory" in keys else "string(NULL)"
    event_index = _EventIndex(
        events.filter(direction.in_range.format(target=target)), direction
    )
    paths = event_index.plan_next(
        start_codes.selectExpr(
            "*",
            "start_code AS code",
            f"{direction.first_day} AS day",
            "CAST(array() AS array<int>) AS used_kinds",
            f"{remembered_sql} AS remembered",
            "false AS deleted",
            "1D AS weight",
            "0 AS steps",
            "1D AS paths",
            "string(NULL) AS name",
        )
    )
    state_columns = [*keys, "code", "day", "used_kinds", "remembered", "deleted"]
    completed_paths = []
    has_active_paths = True
    while has_active_paths:
        merged = event_index.step(paths).groupBy(state_columns).agg(*_path_aggregates())
        paths, has_active_paths = materialize_counted(
            event_index.plan_next(merged), "next IS NOT NULL"
        )
        completed_paths.append(paths.filter("next IS NULL"))
        paths = paths.filter("next IS NOT NULL")
    return union_all(completed_paths).withColumnRenamed("code", "end_code")


class _EventIndex:
    """Index for finding a path's next step with equi-joins, however many events its code has.

    ``agenda`` lists the day and kind of each event for a code, and ``returns`` lists those leading
    to a given ``remembered`` code. ``_choices`` holds the successors of each event, either
    unrestricted or restricted to the ``remembered`` code through the ``only`` join key.
    """

    def __init__(self, events: DataFrame, direction: Direction):
        self._direction = direction
        self._narrowed = ", ".join(map(str, direction.narrowed_kinds))
        is_terminal = f"event_kind = {direction.ending_kind}"
        transitions = materialize(
            drop_noop_changes(events)
            .groupBy(
                F.expr(f"{direction.origin} AS code"),
                F.expr(f"struct({direction.day} AS day, event_kind AS kind) AS next"),
                F.expr(
                    f"if({is_terminal}, {direction.origin}, {direction.successor}) AS successor"
                ),
            )
            .agg(F.expr(f"min({direction.name}) AS new_name"))
        )
        restricted = transitions.filter(f"next.kind IN ({self._narrowed})")
        keeps_code = f"bool_and(successor = code) AND next.kind != {direction.ending_kind} AS stays"
        outcomes = transitions.groupBy("code", "next").agg(
            F.expr("count(*) AS branches"),
            F.expr(keeps_code),
            F.expr("bool_or(successor = code) AS may_stay"),
            F.expr("min(new_name) AS name"),
        )
        unrestricted = transitions.join(
            outcomes.select("code", "next", "branches"), ["code", "next"]
        )
        self._choices, self._agenda, self._returns = materialize_all(
            unrestricted.selectExpr("*", "'' AS only").union(
                restricted.selectExpr("*", "1", "successor")
            ),
            # These arrays are bounded: each code has at most one entry per calendar day and event kind.
            outcomes.groupBy("code").agg(
                F.expr(
                    "sort_array(collect_list(struct(next, stays, may_stay, name))) AS agenda"
                )
            ),
            restricted.groupBy("code", F.expr("successor AS remembered")).agg(
                F.expr("collect_list(next) AS returns")
            ),
        )

    def plan_next(self, paths: DataFrame) -> DataFrame:
        """Add the day and kind of the ``next`` event that changes or deletes each path's code, if any.

        Earlier events that keep the code are applied inline, so a municipality that repeatedly
        absorbs its neighbours needs no extra iterations.
        """
        is_applicable = f"""NOT deleted AND path.next IS NULL
            AND (e.next.day > path.day
                 OR e.next.day = path.day AND NOT array_contains(path.used_kinds, e.next.kind))
            AND (path.remembered IS NULL OR e.next.kind NOT IN ({self._narrowed})
                 OR if(path.remembered = code, e.may_stay, array_contains(returns, e.next)))"""
        updates = self._after("path.", "e.next", moves_whole="false") | {
            "name": "e.name"
        }
        initial_state = f"struct({', '.join(updates)}, CAST(NULL AS struct<day int, kind int>) AS next)"
        aggregate_sql = f"""aggregate(coalesce(agenda, array()), {initial_state}, (path, e) -> CASE
            WHEN ({is_applicable}) IS NOT TRUE THEN path
            WHEN e.stays THEN {_struct_sql(updates | {"next": "NULL"})}
            ELSE {_struct_sql({name: f"path.{name}" for name in updates} | {"next": "e.next"})} END)"""
        return (
            paths.join(self._agenda, "code", "left")
            .join(self._returns, ["code", "remembered"], "left")
            .selectExpr(*paths.drop(*updates).columns, f"{aggregate_sql} AS path")
            .selectExpr("* EXCEPT (path)", "path.*")
        )

    def step(self, paths: DataFrame) -> DataFrame:
        """Apply each path's next event, if any, producing one row per successor."""
        is_terminal = f"next.kind = {self._direction.ending_kind}"
        updates = {
            **self._after("", "next", moves_whole="branches = 1 AND successor != code"),
            "code": "successor",
            "name": "new_name",
            "deleted": is_terminal,
            "weight": f"if({is_terminal}, 0, weight / branches)",
        }
        restriction_sql = (
            f"coalesce(if(next.kind IN ({self._narrowed}), remembered, NULL), '')"
        )
        return (
            paths.selectExpr("*", f"{restriction_sql} AS only")
            .join(self._choices, ["code", "next", "only"], "left")
            .transform(update_where, "next IS NOT NULL", updates)
        )

    def _after(self, path: str, event: str, moves_whole: str) -> dict[str, str]:
        """Build SQL for the state after an event. ``path`` is the prefix of the previous state's fields."""
        same_day_kinds = f"filter({path}used_kinds, _ -> {path}day = {event}.day)"
        remembered_sql = self._direction.remembered.format(
            kind=f"{event}.kind", before=f"{path}remembered", moves_whole=moves_whole
        )
        return {
            "day": f"{event}.day",
            "used_kinds": f"sort_array(array_append({same_day_kinds}, {event}.kind))",
            "remembered": remembered_sql,
            "steps": f"{path}steps + 1",
        }


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def _path_aggregates() -> list[Column]:
    aggregations = {"weight": "sum", "steps": "max", "paths": "sum", "name": "min"}
    return [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in aggregations.items()
    ]
