"""Check that client penetration avoids redundant scans and joins of client rows and addresses."""

import re

import pytest

from tests.support import (
    executed_plans,
    make_table,
    physical_plan,
    collect_sorted_tuples,
)
from waymark.operators.territory.building import find_dominant_sites
from waymark.queries.matching import client_penetration


@pytest.fixture(scope="module")
def totals_plan(spark, odd_country):
    plans = executed_plans(client_penetration, spark, odd_country.folder)
    return next(plan for plan in plans if "AS shortfall" in plan)


def test_points_are_joined_to_addresses_once(totals_plan):
    assert len(re.findall(r"FileScan.*/addresses\.parquet", totals_plan)) == 2


def test_client_rows_are_joined_only_on_house_number_key(totals_plan):
    assert set(re.findall(r"Join \[(\w+)_key#", totals_plan)) == {"number"}


def test_addresses_are_aggregated_before_zone_join(spark):
    address_rows = [
        {"area_code": zone, "site_code": site}
        for zone, site in zip("1112222", "AABABBB")
    ]
    addresses_df = make_table(
        spark, "addresses", address_rows, active=True, publishable=True
    )
    zones_df = make_table(
        spark, "areas", [{"area_code": zone} for zone in "12"], postcode="P"
    )
    sites_df = find_dominant_sites(
        addresses_df, zones_df, make_table(spark, "territory_lists", [])
    )
    assert re.search(r"keys=\[area_code#\d+, site_code#\d+\]", physical_plan(sites_df))
    assert collect_sorted_tuples(sites_df, "postcode", "site_code", "addresses") == [
        ("P", "B", 7)
    ]
