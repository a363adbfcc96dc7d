"""Load log reports: latest runs, dataset staleness and load planning."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from waymark.execution import materialize, union_all
from waymark.operators.graph import shortest_distances
from waymark.operators.json_nodes import flatten_json
from waymark.operators.ranking import top_n_per_group


def get_latest_runs(
    log: DataFrame, status: str = "SUCCESS", data_end: date | None = None
) -> DataFrame:
    """Return each dataset's latest run with ``status``, by ``data_end`` then id, optionally for one date."""
    runs = log.filter(F.col("run_status") == status)
    if data_end is not None:
        runs = runs.filter(F.to_date("data_end") == data_end)
    return top_n_per_group(runs, ["dataset"], [F.desc("data_end"), F.desc("run_id")])


def check_dataset_staleness(log: DataFrame) -> DataFrame:
    """Report whether each dataset must be rebuilt, and why.

    The ``reason`` is NEVER_BUILT, INPUT_NEWER if an input has been updated since it was read,
    INPUT_STALE if either applies to a dataset ``distance`` hops upstream, and otherwise FRESH.
    """
    latest_runs = materialize(
        get_latest_runs(log).select("dataset", "run_id", "data_end", "inputs")
    )
    dependencies = latest_runs.selectExpr("dataset AS node", "explode(inputs) AS input")
    dependencies = dependencies.selectExpr(
        "node", "input.dataset AS origin", "input.data_end AS read_end"
    )
    dependencies = dependencies.filter("origin IS NOT NULL")
    datasets = log.select("dataset").union(dependencies.select("origin")).distinct()
    upstream_runs = dependencies.join(latest_runs, F.expr("origin = dataset"))
    outdated = upstream_runs.filter("read_end IS NULL OR data_end > read_end").select(
        "node"
    )
    stale_roots = materialize(
        outdated.union(datasets.join(latest_runs, "dataset", "left_anti")).distinct()
    )
    distances = shortest_distances(stale_roots, dependencies).toDF(
        "dataset", "distance"
    )
    return (
        datasets.join(latest_runs, "dataset", "left")
        .join(distances, "dataset", "left")
        .selectExpr(
            "dataset",
            "run_id",
            "data_end",
            """CASE WHEN run_id IS NULL THEN 'NEVER_BUILT' WHEN distance = 0 THEN 'INPUT_NEWER'
                    WHEN distance > 0 THEN 'INPUT_STALE' ELSE 'FRESH' END AS reason""",
            "distance",
        )
    )


def plan_loads(releases: DataFrame, log: DataFrame) -> DataFrame:
    """Return a SKIP, WAIT, RETRY or LOAD decision for each release, with the run it is based on."""
    precedence_sql = (
        "int(array_position(array('ERROR', 'RUNNING', 'SUCCESS'), run_status))"
    )
    runs = log.groupBy("dataset", F.expr("date(data_end) AS release_date")).agg(
        F.expr(f"max(struct({precedence_sql} AS precedence, run_id)) AS run")
    )
    return releases.join(runs, ["dataset", "release_date"], "left").selectExpr(
        *releases.columns,
        "array('LOAD', 'RETRY', 'WAIT', 'SKIP')[coalesce(run.precedence, 0)] AS decision",
        "if(run.precedence > 0, run.run_id, NULL) AS run_id",
    )


def compute_dataset_coverage(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dataset's ``row_count`` and date range across all its date and timestamp columns."""

    def compute_coverage(name: str, df: DataFrame) -> DataFrame:
        date_types = (DateType, TimestampType, TimestampNTZType)
        dates_sql = ", ".join(
            f"date({field.name})"
            for field in df.schema
            if isinstance(field.dataType, date_types)
        )
        return df.selectExpr(
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"date(min(array_min(array({dates_sql})))) AS data_begin",
            f"date(max(array_max(array({dates_sql})))) AS data_end",
        )

    return union_all(compute_coverage(*dataset) for dataset in datasets.items())


def merge_run_notes(log: DataFrame, later_wins: bool = True) -> DataFrame:
    """Deep-merge the JSON objects in each dataset's ``run_notes`` and return the leaf nodes.

    Objects merge key by key; any other value overwrites the existing one. Notes are flattened into
    nodes to avoid merging a dataset's runs in a single task. Each path keeps its highest-precedence
    node, unless a run with higher precedence set one of the path's ancestors to a non-object value.
    """
    agg_func, comparison_op = ("max", ">") if later_wins else ("min", "<")
    notes = log.filter("run_notes IS NOT NULL").selectExpr(
        "dataset", "struct(started_at, run_id) AS run", "run_notes"
    )
    paths = materialize(
        flatten_json(notes, "run_notes")
        .groupBy("dataset", "key_path", "ancestors")
        .agg(
            F.expr(f"{agg_func}(struct(run, json_type, leaf_text)) AS node"),
            F.expr(f"{agg_func}(if(json_type = 'object', NULL, run)) AS reset"),
        )
    )
    resets = paths.filter("reset IS NOT NULL").selectExpr(
        "dataset", "key_path AS ancestor", "reset"
    )
    overwritten = (
        paths.selectExpr(
            "dataset", "key_path", "node.run", "explode(ancestors) AS ancestor"
        )
        .join(resets, ["dataset", "ancestor"])
        .filter(f"reset {comparison_op} run")
    )
    retained = paths.join(overwritten, ["dataset", "key_path"], "left_anti")
    parents = retained.selectExpr(
        "dataset", "try_element_at(ancestors, -1) AS key_path"
    )
    leaves = retained.join(parents, ["dataset", "key_path"], "left_anti")
    return leaves.select("dataset", "key_path", "node.json_type", "node.leaf_text")
