"""Reference implementation of address matching that compares each row with every candidate."""

from functools import cache
from typing import NamedTuple

from tests.brute_force.labels import (
    clean,
    content_words,
    label_score,
    spelling,
    threshold,
)
from tests.support import group_rows
from waymark.queries.common_sql import COMPLEMENT_LABEL
from waymark.queries.dictionary_sql import WORD_ROLES
from waymark.queries.matching_sql import MATCH_AREAS, STANDARDIZE_ADDRESSES


class Outcome(NamedTuple):
    status: str | None = None
    codes: tuple = ()
    score: float | None = None

    @property
    def is_exact(self):
        return self.status in ("OK_1", "OK_3")

    @property
    def columns(self):
        return self.status, ",".join(self.codes) or None


def outcome_from_codes(codes, unique_status="OK_1"):
    return Outcome(
        unique_status if len(set(codes)) == 1 else "OK_3", tuple(sorted(set(codes)))
    )


class Matcher:
    def __init__(self, data):
        self.roles = {
            element: {row["word"]: row["default_role"] for row in rows}
            for element, rows in group_rows(data.sql(WORD_ROLES), "element").items()
        }
        self.streets = group_rows(
            data.sql("FROM streets WHERE active AND publishable"), "area_code"
        )
        numbers = data.sql("FROM addresses WHERE address_level = 'HOUSENUMBER'")
        self.numbers = group_rows(numbers, "street_code", "housenumber")
        self.extensions = group_rows(
            (row for row in numbers if row["active"]), "number_ext"
        )
        complements = data.sql(
            f"""SELECT unnest([number_code, street_code]) AS parent, address_code,
                       {COMPLEMENT_LABEL} AS name
                FROM addresses WHERE active AND publishable AND address_level = 'COMPLEMENT'
                AND name IS NOT NULL"""
        )
        self.complements = group_rows(complements, "parent")
        self.clean = cache(clean)

    def street(self, zones, label):
        names = self._street_names(zones)
        if label in names.values():
            return outcome_from_codes(
                [code for code, name in names.items() if name == label]
            )
        best = self._best(
            self.near_scores(zones, label), threshold(label, self.roles["STREET"])
        )
        return best if best.codes else Outcome("KO_10" if names else "KO_11")

    def near_scores(self, zones, label):
        def get_significant_words(name):
            return [
                word
                for word in content_words(name)
                if self.roles["STREET"].get(word) != "V"
            ]

        query_words = get_significant_words(label)
        return {
            code: label_score(label, name)
            for code, name in self._street_names(zones).items()
            if any(
                round(spelling(a, b), 6) >= 0.5
                for b in get_significant_words(name)
                for a in query_words
            )
        }

    def _street_names(self, zones):
        rows = [row for zone in zones for row in self.streets[zone]]
        return {row["street_code"]: self.clean(row["street_name"]) for row in rows}

    def number(self, streets, number, extension):
        rows = [row for street in streets for row in self.numbers[street, number]]
        if exact_matches := [
            r["address_code"] for r in rows if extension in (None, r["number_ext"])
        ]:
            return outcome_from_codes(exact_matches)
        short_exts = sorted(
            {row["ext_short"] for row in rows and self.extensions[extension]} - {None}
        )
        fuzzy_matches = [
            row["address_code"] for row in rows if row["ext_short"] in short_exts[:1]
        ]
        return (
            outcome_from_codes(fuzzy_matches, "OK_2")
            if fuzzy_matches
            else Outcome("KO_11")
        )

    def complement(self, parents, label):
        rows = [row for parent in parents for row in self.complements[parent]]
        names = {row["address_code"]: self.clean(row["name"]) for row in rows}
        if label in names.values():
            return outcome_from_codes(
                [code for code, name in names.items() if name == label]
            )
        scores = {code: label_score(label, name) for code, name in names.items()}
        return self._best(scores, threshold(label, self.roles["COMPLEMENT"]))

    @staticmethod
    def _best(scores, min_score):
        if not scores:
            return Outcome("KO_11")
        code = min(scores, key=lambda code: (-round(scores[code], 6), code))
        if round(scores[code], 6) >= round(min_score, 6):
            return Outcome("OK_2", (code,), scores[code])
        return Outcome("KO_10", (), scores[code])


class RevisedMatcher(Matcher):
    """Match against the register with address changes applied, using the original roles and abbreviations."""

    def __init__(self, data):
        super().__init__(data)
        latest = {
            row["address_code"]: row
            for row in data.sql("FROM address_changes ORDER BY changed_at, change_id")
        }
        changes = {
            code: row for code, row in latest.items() if row["address_level"] != "AREA"
        }
        for table in (self.streets, self.numbers, self.complements):
            for rows in table.values():
                rows[:] = [
                    row
                    for row in rows
                    if row.get("address_code", row.get("street_code")) not in changes
                ]
        upserts = group_rows(
            (row for row in changes.values() if row["movement"] != "S"), "address_level"
        )
        for row in upserts["STREET"]:
            if row["element_name"] is not None:
                street = {
                    "street_code": row["address_code"],
                    "street_name": row["element_name"],
                }
                self.streets[row["area_code"]].append(street)
        for row in upserts["HOUSENUMBER"]:
            short_exts = {
                other["ext_short"] for other in self.extensions[row["number_ext"]]
            } - {None}
            self.numbers[row["parent_code"], row["housenumber"]].append(
                row | {"ext_short": min(short_exts, default=None)}
            )
        street_by_number = {
            row["address_code"]: street
            for (street, _), rows in self.numbers.items()
            for row in rows
        }
        for row in upserts["COMPLEMENT"]:
            if row["element_name"] is None:
                continue
            for parent in {
                row["parent_code"],
                street_by_number.get(row["parent_code"]),
            }:
                self.complements[parent].append(row | {"name": row["element_name"]})


@cache
def matched_rows(data, kind=Matcher):
    """Return the standardized rows with their match outcomes in ``at_area``, ``at_street``, etc."""
    matcher, matched = kind(data), []
    for row in data.sql(
        f"""FROM ({STANDARDIZE_ADDRESSES}) JOIN ({MATCH_AREAS}) USING (row_id)
            JOIN (SELECT row_id, file_name FROM client_addresses) USING (row_id)"""
    ):
        area = Outcome(
            row["area_status"],
            tuple(filter(None, (row["area_codes"] or "").split(","))),
        )
        street = number = complement = Outcome()
        if row["street"]:
            street = matcher.street(area.codes, row["street"])
        if row["housenumber"]:
            number = matcher.number(street.codes, row["housenumber"], row["number_ext"])
        if row["complement"]:
            parent = number if row["housenumber"] else street
            complement = matcher.complement(parent.codes, row["complement"])
        outcomes = {
            "area": area,
            "street": street,
            "number": number,
            "complement": complement,
        }
        matched.append(
            row | {f"at_{level}": outcome for level, outcome in outcomes.items()}
        )
    return matched


def row_results(data, *kind):
    for row in matched_rows(data, *kind):
        outcomes = [
            row[f"at_{level}"] for level in ("area", "street", "number", "complement")
        ]
        levels = zip(("AREA", "STREET", "HOUSENUMBER", "COMPLEMENT"), outcomes)
        matches = [
            (None, None),
            *((level, outcome.codes[0]) for level, outcome in levels if outcome.codes),
        ]
        columns = [value for outcome in outcomes for value in outcome.columns]
        columns.insert(2, row["at_street"].is_exact)
        yield row["row_id"], row["file_name"], *columns, *matches[-1]
