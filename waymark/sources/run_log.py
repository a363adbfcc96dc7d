"""Log dataset loads and builds, with the inputs and status of each run."""

import json
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from waymark.sources.filesystem import FileSystem
from waymark.sources.tables import SCHEMAS


class RunLog:
    """Run history stored as one JSON file per run and state, readable with the ``load_log`` schema."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._spark = spark
        self._folder = log_dir
        self._files = FileSystem(spark)

    def run(
        self,
        dataset: str,
        edition: date,
        build: Callable[[], int | None],
        inputs: Sequence[str] = (),
        notes: Mapping | None = None,
        force: bool = False,
    ) -> bool:
        """Call ``build`` and log the outcome, unless the dataset is up to date. Return True if it ran.

        A dataset is up to date if its latest run succeeded with the same ``edition`` and ``notes``
        (its settings), and none of its ``inputs`` has been rebuilt since. ``build`` may return the
        number of rows it processed.
        """
        run_params = {
            "data_begin": _start_of_day_iso(edition),
            "data_end": _start_of_day_iso(edition),
            "inputs": [self._input_entry(name) for name in inputs],
            "run_notes": json.dumps(notes or {}, sort_keys=True, default=str),
        }
        latest_run = self.latest(dataset) or {}
        params_unchanged = all(
            latest_run.get(name) == value for name, value in run_params.items()
        )
        if params_unchanged and latest_run["run_status"] == "SUCCESS" and not force:
            return False
        if latest_run.get("run_status") == "RUNNING":
            # The previous process was terminated before it could log a final status.
            self._end(latest_run, "ERROR")

        run = self._begin(dataset, run_params)
        try:
            row_count = build()
        except BaseException:
            self._end(run, "ERROR")
            raise
        self._end(run, "SUCCESS", row_count)
        return True

    def seed(
        self, dataset: str, begin: date | None, end: date | None, rows: int
    ) -> None:
        """Log a successful run for an externally loaded dataset, unless one already exists."""
        if self.latest(dataset, "SUCCESS") is None:
            period = {
                "data_begin": _start_of_day_iso(begin),
                "data_end": _start_of_day_iso(end),
            }
            self._end(self._begin(dataset, period), "SUCCESS", rows)

    def latest(self, dataset: str, status: str = "") -> dict | None:
        """Return the dataset's most recent run, optionally filtered by ``status``."""
        dataset_dir = self._dataset_folder(dataset)
        names = [
            name
            for name in self._files.names(dataset_dir)
            if name.endswith(f"{status}.json")
        ]
        return self._files.read_json(f"{dataset_dir}/{names[-1]}") if names else None

    def table(self) -> DataFrame:
        """Return the latest state of every run."""
        reader = self._spark.read.schema(SCHEMAS["load_log"]).option(
            "recursiveFileLookup", True
        )
        states = reader.json(self._folder)
        finished = states.filter("run_status != 'RUNNING'")
        return finished.unionByName(
            states.join(finished, ["run_id", "dataset"], "left_anti")
        )

    def _input_entry(self, dataset: str) -> dict:
        run = self.latest(dataset, "SUCCESS") or {}
        return {
            "dataset": dataset,
            "data_end": run.get("data_end"),
            "run_id": run.get("run_id"),
        }

    def _begin(self, dataset: str, run_params: Mapping) -> dict:
        previous_run = self.latest(dataset) or {"run_id": 0}
        run_id = max(time.time_ns() // 1000, previous_run["run_id"] + 1)
        run = {
            "run_id": run_id,
            "dataset": dataset,
            "started_at": _utc_now_iso(),
            **run_params,
        }
        self._store({**run, "run_status": "RUNNING"}, step=0)
        return run

    def _end(self, run: Mapping, status: str, rows: int | None = None) -> None:
        self._store(
            {
                **run,
                "run_status": status,
                "ended_at": _utc_now_iso(),
                "rows_processed": rows,
            },
            step=1,
        )

    def _store(self, run: Mapping, step: int) -> None:
        file_name = f"{run['run_id']:019d}-{step}-{run['run_status']}.json"
        self._files.create_json(self._dataset_folder(run["dataset"]), file_name, run)

    def _dataset_folder(self, dataset: str) -> str:
        return f"{self._folder}/{quote(dataset, safe='')}"


def _utc_now_iso() -> str:
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="milliseconds")


def _start_of_day_iso(day: date | None) -> str | None:
    return day and f"{day.isoformat()}T00:00:00"
