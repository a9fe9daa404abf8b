"""Staging area for one delivery's cleaned and rejected rows, ahead of the warehouse load."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.schemas.model import Table
from trastienda.sources import files
from trastienda.sources.csv_files import read_csv, write_csv
from trastienda.sources.outputs import observe_row_count
from trastienda.sources.scratch import materialize


@dataclass(frozen=True)
class Staging:
    """Stores staged rows as gzipped CSV in `<table>/`, overwritten on each run.

    Rejected rows are stored as Parquet in `rejected/<job>/run=<n>/`.
    """

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        return files.join(self.folder, table.name)

    def write(self, table: Table, df: DataFrame) -> int:
        return write_csv(df.select(*table.columns), self.path(table), compress=True)

    def read(self, table: Table) -> DataFrame:
        return read_csv(self.spark, self.path(table), table.schema)

    def quarantine(
        self, job: str, df: DataFrame, malformed_df: DataFrame | None = None
    ) -> int:
        """Write rows with a rejection `reason`, plus any malformed rows, and return the count.

        Each run writes to its own folder, since a rerun may no longer see the rejected rows.
        """
        rejected_df = df.filter("reason IS NOT NULL")
        if malformed_df is not None:
            rejected_df = rejected_df.unionByName(
                malformed_df, allowMissingColumns=True
            )
        return self._write_run(job, rejected_df.withColumn("job", F.lit(job)))[0]

    def list_values(
        self, name: str, df: DataFrame, column: str
    ) -> dict[str, int | str]:
        """Write each distinct `value` of a column and its `affected` row count under `rejected/`.

        Returns the `count` of distinct values and the output `path`, for the job report.
        """
        counts_df = df.groupBy(F.col(column).alias("value")).agg(
            F.count("*").alias("affected")
        )
        count, path = self._write_run(name, counts_df)
        return {"count": count, "path": path}

    def rejected(self, job: str, run: int | None = None) -> DataFrame:
        """Read a job's rejected rows for the given run (1-based), defaulting to the latest."""
        return self.spark.read.parquet(
            self._rejects_path(job, run or self._last_run(job))
        )

    def _write_run(self, name: str, df: DataFrame) -> tuple[int, str]:
        path = self._rejects_path(name, self._last_run(name) + 1)
        df, observation = observe_row_count(df)
        df.write.parquet(path)
        return observation.get["rows"], path

    def _last_run(self, job: str) -> int:
        return files.find_last_path_number(self.spark, partial(self._rejects_path, job))

    def _rejects_path(self, job: str, run: int) -> str:
        return files.join(self.folder, "rejected", job, f"run={run}")


def materialize_valid_and_rejected(
    validated_df: DataFrame, raw_table: Table, clean_columns: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize validated rows once and split them into valid and rejected DataFrames.

    Each row is stored in only one form: `clean_columns` if valid, its raw columns if rejected.
    """
    rejected_struct = F.when(
        F.isnotnull("reason"), F.struct(*raw_table.columns, "reason")
    ).alias("rejected")
    valid_struct = F.when(F.isnull("reason"), F.struct(*clean_columns)).alias("valid")
    materialized_df = materialize(
        validated_df.select("reason", rejected_struct, valid_struct)
    )
    valid_df = materialized_df.filter("reason IS NULL").select("valid.*")
    return valid_df, materialized_df.filter("reason IS NOT NULL").select("rejected.*")
