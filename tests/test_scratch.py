"""Test that jobs retain only the intermediate tables their result depends on."""

from tests.support import scratch_tables, collect_sorted_tuples
from waymark.execution import materialize_counted
from waymark.operators import graph
from waymark.queries.matching import match_addresses


def test_shortest_distances_does_not_accumulate_scratch_tables(spark, monkeypatch):
    table_counts = []

    def materialize_spy(*args):
        table_counts.append(len(scratch_tables(spark)))
        return materialize_counted(*args)

    monkeypatch.setattr(graph, "materialize_counted", materialize_spy)
    edges_df = spark.createDataFrame(
        list(zip("abc", "bcd")), "origin string, node string"
    )
    sources_df = spark.createDataFrame([("a",)], "node string")
    result_df = graph.shortest_distances(sources_df, edges_df, rows_per_block=1)
    assert collect_sorted_tuples(result_df) == [("a", 0), ("b", 1), ("c", 2), ("d", 3)]
    _, _, *steady_state_counts = table_counts
    assert len(steady_state_counts) > 1 and len(set(steady_state_counts)) == 1


def test_cycle_order_is_correct_after_intermediate_tables_are_released(spark):
    nodes_df = spark.range(6).selectExpr("id node", "(id + 5) % 6 previous")
    ordered = (
        graph.order_cycles(nodes_df, ["node"], rows_per_block=2)
        .orderBy("place")
        .collect()
    )
    assert len(ordered) == 6 and len({row.cycle for row in ordered}) == 1
    assert [row.previous for row in ordered[1:]] == [row.node for row in ordered[:-1]]
