"""Storage for a set of tables and their run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termwise.functions.columns import literal
from termwise.sources.journal import Journal
from termwise.sources.scratch import new_scratch_path
from termwise.sources.tables import UNPARTITIONED, Layout, Table


class Warehouse:
    """A directory with one table per subdirectory. `root` defaults to a new path in the shared scratch space.

    If `database` is set, builds also publish their models there so that any session can query them by name.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark, self.database = spark, database
        self.root = root or new_scratch_path(spark, "warehouse")
        if database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(f'{self.root}/database')}"
            )

    def table(self, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", layout)

    def store(
        self, name: str, df: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a table with `df` and return a DataFrame that reads it back."""
        table = self.table(name, layout)
        table.replace(df)
        return table.read()

    def publish_view(self, name: str, query: str) -> None:
        """Create a view in the database, or atomically replace its query."""
        view_name = f"{self.database}.{name}"
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
        )

    def begin_run(self, request: str, *, resume: bool = False) -> int:
        """Return a new run ID or, with `resume`, the ID of the latest run with the same `request`.

        A finished run is resumed only if no other run has started since; resuming it is a no-op.
        """
        started_runs = self._runs("started")
        latest_run_id, _ = started_runs.last()
        if resume:
            matching_run_id = next(
                (
                    run_id
                    for run_id, run in started_runs.newest_first()
                    if run["request"] == request
                ),
                None,
            )
            if matching_run_id and (
                matching_run_id == latest_run_id
                or matching_run_id not in self._runs("finished")
            ):
                return matching_run_id
        started_runs.add(latest_run_id + 1, {"request": request})
        return latest_run_id + 1

    def finish_run(self, run_id: int) -> None:
        """Mark a run as finished."""
        if run_id not in self._runs("finished"):
            self._runs("finished").add(run_id, {})

    def _runs(self, state: str) -> Journal:
        return Journal(self.spark, f"{self.root}/runs/{state}")
