"""Reference implementation of municipality code lineage that traverses each path recursively."""

from collections import defaultdict
from datetime import date, timedelta
from typing import NamedTuple

from tests.support import group_rows
from waymark.queries.lineage_sql import MUNICIPALITY_EVENTS

FIRST_DAY = date(2009, 1, 1)
LAST_DAY = date(2025, 1, 1)


class Path(NamedTuple):
    code: str
    day: date
    remembered: str | None = None
    used: frozenset = frozenset()
    weight: float = 1.0
    name: str | None = None


class History:
    def __init__(self, data, until=date.max):
        self.events = [
            e for e in data.sql(MUNICIPALITY_EVENTS) if e["effective"] <= until
        ]
        relevant_events = [
            event
            for event in self.events
            if (event["event_kind"], event["code_before"], event["name_before"])
            != (34, event["code_after"], event["name_after"])
        ]
        self.leaving = group_rows(relevant_events, "code_before")
        self.arriving = group_rows(relevant_events, "code_after")

    def forward(self, code, start, tracked_code=None):
        return list(self._forward(Path(code, start + timedelta(1), tracked_code)))

    def backward(self, code):
        return list(self._backward(Path(code, LAST_DAY)))

    def _forward(self, path):
        events = [
            event
            for event in self.leaving[path.code]
            if path.day <= event["effective"] <= LAST_DAY
            and (
                event["event_kind"] != 21
                or path.remembered in (None, event["code_after"])
            )
        ]
        steps = group_rows(events, "effective", "event_kind")
        step = min(steps.keys() - path.used, default=None)
        if step is None:
            yield path
        elif step[1] == 30:
            yield path._replace(weight=0.0, used=path.used | {step})
        else:
            successors = group_rows(steps[step], "code_after")
            for code, rows in successors.items():
                should_track = step[1] in (31, 32, 33) or (
                    len(successors) == 1 and code != path.code
                )
                tracked_code = path.remembered or (path.code if should_track else None)
                name = min({row["name_after"] for row in rows} - {None}, default=None)
                weight = path.weight / len(successors)
                tracked_code = None if step[1] == 21 else tracked_code
                yield from self._forward(
                    Path(code, step[0], tracked_code, path.used | {step}, weight, name)
                )

    def _backward(self, path):
        events = [
            event
            for event in self.arriving[path.code]
            if FIRST_DAY < event["effective"] <= path.day
            and (
                event["event_kind"] not in (31, 32, 33)
                or path.remembered in (None, event["code_before"])
            )
        ]
        steps = group_rows(events, "effective", "event_kind")
        step = max(
            steps.keys() - path.used, key=lambda step: (step[0], -step[1]), default=None
        )
        if step is None:
            yield path
        elif step[1] == 20:
            yield path._replace(weight=0.0, used=path.used | {step})
        else:
            predecessors = group_rows(steps[step], "code_before")
            tracked_code = path.remembered or (path.code if step[1] == 21 else None)
            for code in predecessors:
                weight = path.weight / len(predecessors)
                yield from self._backward(
                    Path(code, step[0], tracked_code, path.used | {step}, weight)
                )


def ends(paths):
    """Aggregate paths into (final code, total weight, maximum step count) tuples."""
    by_code = defaultdict(list)
    for path in paths:
        by_code[path.code].append(path)
    return [
        (
            code,
            sum(path.weight for path in group),
            max(len(path.used) for path in group),
        )
        for code, group in by_code.items()
    ]
