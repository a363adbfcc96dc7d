"""Test that ranking by a count sorts only the distinct counts, not the input rows."""

import re

from tests.support import physical_plan, collect_sorted_tuples
from waymark.operators.ranking import rank_by_value


def test_rank_by_value_does_not_sort_input_rows(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(6).selectExpr(
        "id", "if(id < 5, 'here', NULL) AS place", "id DIV 2 AS occurs"
    )
    ranked_df = rank_by_value(df, ["place"], "occurs", "rank")
    assert len(re.findall(r"\bSort \[", physical_plan(ranked_df))) == 1
    assert collect_sorted_tuples(ranked_df, "id", "rank") == [
        (0, 4),
        (1, 4),
        (2, 2),
        (3, 2),
        (4, 1),
        (5, None),
    ]
