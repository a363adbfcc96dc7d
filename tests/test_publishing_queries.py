"""Test published changes against reference SQL and check that IDs are unique and stable."""

from tests.support import assert_same_rows, group_rows
from waymark.queries import publishing, publishing_sql


def assert_stable_ids(rows, id_column):
    previous_ids = [row["first_id"] for row in rows if row["first_id"] is not None]
    current_ids = [row[id_column] for row in rows if row[id_column] is not None]
    assert len(set(previous_ids)) == len(previous_ids) and len(set(current_ids)) == len(
        current_ids
    )
    max_previous_id = max(previous_ids, default=0)
    for row in rows:
        change_sign = row.get("change_sign") or ("+" if row["is_new"] else "=")
        assert (row["first_id"] is None, row[id_column] is None) == (
            change_sign == "+",
            change_sign == "-",
        )
        if change_sign == "+":
            assert row[id_column] > max_previous_id
        elif change_sign != "-":
            assert row[id_column] == row["first_id"]


def test_published_territories_match_sql_with_stable_ids(data):
    rows = data.result(publishing.publish_territories)
    assert_same_rows(rows, data.sql(publishing_sql.TERRITORY_CHANGES))
    assert_stable_ids(rows, "territory_id")


def test_published_addresses_match_sql_with_stable_ids(data):
    rows = data.result(publishing.publish_addresses)
    assert_same_rows(rows, data.sql(publishing_sql.ADDRESS_CHANGES))
    assert_stable_ids(rows, "address_id")
    ids_by_code = {row["address_code"]: row["address_id"] for row in rows}
    for row in rows:
        assert row["parent_id"] == (
            row["address_id"] and ids_by_code.get(row["parent_code"])
        )


def test_published_dictionaries_match_sql_with_stable_ids(data):
    rows = data.result(publishing.publish_dictionaries)
    assert_same_rows(rows, data.sql(publishing_sql.DICTIONARY_USAGES))
    for entries in group_rows(rows, "element").values():
        assert_stable_ids(entries, "entry_id")


def test_addresses_are_sampled_per_municipality_without_replacement(data):
    house_numbers = data.sql(
        """SELECT municipality_code, address_code FROM addresses a JOIN areas USING (area_code)
           WHERE a.active AND publishable AND address_level = 'HOUSENUMBER'"""
    )
    populations = group_rows(house_numbers, "municipality_code")
    samples = group_rows(data.result(publishing.sample_addresses), "municipality_code")
    assert samples.keys() == populations.keys()
    for code, sample in samples.items():
        population = {row["address_code"] for row in populations[code]}
        sample_size = min(len(population), 20)
        assert sorted(row["draw_no"] for row in sample) == list(
            range(1, sample_size + 1)
        )
        assert len({row["address_code"] for row in sample} & population) == sample_size
        assert {row["population_size"] for row in sample} == {len(population)}
