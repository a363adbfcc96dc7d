"""The equivalent of SQL UPDATE for immutable DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_where(
    frame: DataFrame, condition: str, values: Mapping[str, str]
) -> DataFrame:
    """Set columns to the SQL expressions in ``values`` for rows that match ``condition``.

    All expressions are evaluated against the original row.
    """
    return frame.withColumns(
        {
            name: F.expr(f"if({condition}, {value}, {name})")
            for name, value in values.items()
        }
    )
