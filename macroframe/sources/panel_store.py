"""A versioned, atomically published store for the panel.

Layout under the store folder (any Hadoop-compatible path):

``runs/run=<id>/<part>``
    Everything one build writes: staged tables, the panel snapshot, its
    audit and the fetches it applied.  Nothing here is visible to readers
    until the run is committed.
``commits/``
    One small Parquet file per committed run.  Appending it is the commit:
    a run either has its commit file or it does not, so a stopped build
    leaves at most an unreferenced run folder and the previous panel stays
    current.  Readers take the greatest committed run id.

Run ids sort by creation time, so "greatest" is "latest".  Old runs are kept
(they make earlier panels reproducible); removing them is a retention
decision for whoever operates the store.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "run_id string, committed_at timestamp, kind string, fingerprint string, rows long"


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class PanelStore:
    """Stored panel versions under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # ----------------------------------------------------------- locations
    def run_path(self, run_id: str, part: str) -> str:
        return f"{self.path}/runs/run={run_id}/{part}"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    # -------------------------------------------------------------- writes
    def write_part(self, run_id: str, part: str, df: DataFrame) -> DataFrame:
        """Write one table of a run and return it read back from storage.

        Reading back cuts the lineage: later stages start from the written
        files, not from the feeds, and survive lost executors.
        """
        path = self.run_path(run_id, part)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, run_id: str, kind: str, fingerprint: str, rows: int) -> None:
        record = self.spark.createDataFrame(
            [(run_id, _dt.datetime.now(_dt.timezone.utc), kind, fingerprint, rows)],
            COMMIT_SCHEMA,
        )
        record.coalesce(1).write.mode("append").parquet(self.commits_path)

    # --------------------------------------------------------------- reads
    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self, fingerprint: str | None = None) -> str | None:
        """Greatest committed run id (optionally with a given fingerprint)."""
        commits = self.commits()
        if commits is None:
            return None
        if fingerprint is not None:
            commits = commits.where(F.col("fingerprint") == fingerprint)
        row = commits.agg(F.max("run_id").alias("r")).first()
        return row["r"] if row else None

    def read_part(self, run_id: str, part: str) -> DataFrame:
        return self.spark.read.parquet(self.run_path(run_id, part))

    def read(self, fingerprint: str | None = None) -> DataFrame:
        """The current stored panel."""
        run_id = self.current(fingerprint)
        if run_id is None:
            raise FileNotFoundError(f"no committed panel under {self.path}")
        return self.read_part(run_id, "panel")
