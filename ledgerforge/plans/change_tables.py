"""Tables kept as the changes of successive runs.

Each run adds a folder ``run_id=N`` with only the rows that it inserted or
changed, so a run writes as much as it changes, and an unchanged rerun writes
nothing.  A changed row names the run whose version it replaces; readers leave
those versions out.  Folders are never altered, so the table as of an earlier
run stays readable.  Once half of what readers go through is replaced, a run
carries the other rows over into its own folder, and reading starts there.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The run that wrote a row; the run whose version a row replaces; whether a row was only carried over.
RUN, REPLACES, CARRIED = "_run", "_replaces", "_carried"
# Folders that are read together at most.
MOST_RUNS = 30


@dataclass(frozen=True)
class ChangeTable:
    """One table as of a run: its folder, key, the runs to read, its live rows and all rows stored in those runs."""

    spark: SparkSession
    path: str
    key: str
    runs: tuple[int, ...] = ()
    live: int = 0
    stored: int = 0

    @cached_property
    def schema(self) -> T.StructType:
        """Columns of the stored rows, looked up in one folder; all runs write the same."""
        return self.spark.read.parquet(os.path.join(self.path, f"run_id={self.runs[-1]}")).schema

    def _stored(self, runs: tuple[int, ...]) -> DataFrame:
        folders = [os.path.join(self.path, f"run_id={run}") for run in runs]
        schema = T.StructType([*self.schema, T.StructField("run_id", T.LongType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).withColumnRenamed("run_id", RUN)

    def versions(self) -> DataFrame:
        """The live rows, with the run that wrote each."""
        rows = self._stored(self.runs)
        if len(self.runs) > 1:
            replaced = self._stored(self.runs[1:]).where(F.col(REPLACES).isNotNull()).select(self.key, F.col(REPLACES).alias(RUN))
            rows = rows.join(replaced, [self.key, RUN], "left_anti")
        return rows.drop(REPLACES, CARRIED)

    def rows(self) -> DataFrame:
        return self.versions().drop(RUN)

    def changes(self, run_id: int) -> DataFrame:
        """The rows that a run inserted or changed; ``_replaces`` is NULL for inserted ones."""
        if run_id not in self.runs:
            return self._stored(self.runs[-1:]).where(F.lit(False)).drop(RUN, CARRIED)
        return self._stored((run_id,)).where(~F.col(CARRIED)).drop(RUN, CARRIED)

    def add(self, run_id: int, changes: DataFrame, count: int, inserted: int) -> ChangeTable:
        """The table after a run's ``changes``: ``count`` rows with ``_replaces``, ``inserted`` of them new."""
        if not count and self.runs:
            return self
        live, stored = self.live + inserted, self.stored + count
        rows, runs = changes.withColumn(CARRIED, F.lit(False)), (*self.runs, run_id)
        if self.runs and (stored > 2 * live or len(runs) > MOST_RUNS):
            replaced = changes.select(self.key, F.col(REPLACES).alias(RUN))
            carried = self.versions().join(replaced, [self.key, RUN], "left_anti").drop(RUN)
            carried = carried.withColumns({REPLACES: F.lit(None).cast("bigint"), CARRIED: F.lit(True)})
            rows, runs, stored = rows.unionByName(carried), (run_id,), live
        rows.write.mode("errorifexists").parquet(os.path.join(self.path, f"run_id={run_id}"))
        return replace(self, runs=runs, live=live, stored=stored)
