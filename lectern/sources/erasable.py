"""A stored table from which the rows of some accounts can be erased.

Rows are sorted by account over files, so that an account lies in few of them. An
erasure writes only those files anew, without the account, and then a manifest
that names all files of the table. A manifest is a single file, which appears as a
whole: readers see the table before the erasure or after it.

    path/rows/version=N/...       files that version N wrote
    path/manifests/version=N/...  one row with the files of the table
    path/erased/version=N/...     erased rows per account

Files that were replaced stay for readers that have begun with them. Whoever runs
the table removes them to complete an erasure; ``replaced_files`` names them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ErasableTable:
    """Rows of ``schema`` under ``path``; ``account`` is the column that names their owner."""

    def __init__(self, spark: SparkSession, path: str, schema: str, account: str) -> None:
        self.spark, self.path, self.schema, self.account = spark, path, schema, account

    def _manifests(self) -> dict[int, list[str]]:
        try:
            return {r.version: r.files for r in self.spark.read.schema("files array<string>, version int")
                    .parquet(f"{self.path}/manifests").collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*files) if files \
            else self.spark.createDataFrame([], self.schema)

    def _add_version(self, version: int, rows: DataFrame, others: list[str]) -> None:
        """Write rows sorted by account, then name them and the other files as the table."""
        path = f"{self.path}/rows/version={version}"
        spread = [self.account, *[c for c in rows.columns if c != self.account]]
        (rows.repartitionByRange(*spread).sortWithinPartitions(self.account)
         .write.mode("overwrite").parquet(path))
        files = sorted(others + self.spark.read.schema(self.schema).parquet(path).inputFiles())
        (self.spark.createDataFrame([(files,)], "files array<string>").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/manifests/version={version}"))

    def replace(self, rows: DataFrame) -> None:
        """Make these the rows of the table."""
        self._add_version(max(self._manifests(), default=-1) + 1, rows, [])

    def files(self) -> list[str]:
        """The files that hold the table."""
        manifests = self._manifests()
        return manifests[max(manifests)] if manifests else []

    def rows(self) -> DataFrame:
        """The table as the last complete change left it."""
        return self._read(self.files())

    def replaced_files(self) -> list[str]:
        """Files of earlier versions that the table no longer has."""
        return sorted({f for files in self._manifests().values() for f in files} - set(self.files()))

    def erase(self, accounts: DataFrame) -> DataFrame:
        """Erase all rows of the accounts in the column of that name; returns the erased rows of each.

        Null names nobody. Accounts without rows change nothing and are not in the report.
        """
        manifests = self._manifests()
        version, files = max(manifests, default=-1) + 1, self.files()
        listed = accounts.select(self.account).dropna().distinct()
        report = f"{self.path}/erased/version={version}"
        (self._read(files).select(self.account, F.input_file_name().alias("file")).join(listed, self.account, "left_semi")
         .groupBy(self.account, "file").agg(F.count("*").alias("erased_rows"))
         .write.mode("overwrite").parquet(report))
        found = self.spark.read.parquet(report)
        # Names of files are unique, but their folders are written in more than one way.
        names = {r.file.rsplit("/", 1)[-1] for r in found.select("file").distinct().collect()}
        touched = [f for f in files if f.rsplit("/", 1)[-1] in names]
        if touched:
            kept = self._read(touched).join(listed, self.account, "left_anti")
            self._add_version(version, kept, [f for f in files if f not in set(touched)])
        return found.groupBy(self.account).agg(F.sum("erased_rows").alias("erased_rows"))
