"""Check the physical plan properties required for scalability, for every table a query writes."""

import re

import pytest

from waymark.queries.catalogue import all_queries

QUERIES = all_queries()

# NumPy or Python is used only for graph blocks, Voronoi cell clipping, chain splitting and file transcoding.
PYTHON_UDF_QUERIES = {
    "build_territory_geometry",
    "dissolve_territories",
    "fill_holes",
    "internal_borders",
    "repair_coverage",
    "simplify_coverage",
    "snap_borders",
    "thin_points",
    "voronoi_cells",
    "zones_from_points",
}


@pytest.fixture
def plan_of(data):
    return lambda name: "\n".join(data.plans(QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_only_partial_aggregates_are_shuffled_to_single_partition(plan_of, name):
    exchange_children = re.findall(
        r"SinglePartition, ENSURE_REQUIREMENTS.*\n(.*)", plan_of(name)
    )
    assert all("partial_" in child for child in exchange_children)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("greatest_number_gap")
    assert "EqualTo(address_level,HOUSENUMBER)" in plan
    assert (
        "struct<address_level:string,street_code:string,housenumber:int,active:boolean>"
        in plan
    )


def test_base_territories_do_not_read_outline_column(plan_of):
    assert "outline" not in plan_of("build_base_territories")


@pytest.mark.parametrize("name", ["sample_addresses"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
