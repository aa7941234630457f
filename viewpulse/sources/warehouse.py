"""The tables that jobs write: ordinary Spark tables in one database.

Each table's files lie in a folder of their own below the database's folder, so
the catalog only names them. Replacing a table writes the new version beside the
old one and then gives it the name: readers see the old rows until the new ones are
complete, and a job may read the table that it replaces. Files of old versions
stay; the library never deletes what an earlier run wrote.

A session's own catalog forgets its tables when the program ends. To go on from
an earlier run, give the session a catalog that lasts, such as a Hive metastore.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewpulse.session import new_run_dir


class Warehouse:
    """Tables of one database, with their files below ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.database = database or f"viewpulse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        place = self.root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{place}'")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> Warehouse:
        """A new database in a folder of its own in the cluster's shared folder."""
        return cls(spark, new_run_dir(spark, job))

    def full_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def names(self, prefix: str = "") -> list[str]:
        """Names of the tables that begin with ``prefix``."""
        return sorted(t.name for t in self.spark.catalog.listTables(self.database)
                      if not t.isTemporary and t.name.startswith(prefix))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """The rows of a table, with the columns of ``schema`` if it is given."""
        self.spark.catalog.refreshTable(self.full_name(name))  # a stream's session may have added files
        table = self.spark.table(self.full_name(name))
        return table if schema is None else table.select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def drop(self, name: str) -> None:
        """Forget a table. Its files stay, so tables that own their files are refused."""
        if self.exists(name):
            kind = self.spark.catalog.getTable(self.full_name(name)).tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{self.full_name(name)} is {kind}; dropping it would delete its files")
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), source: str = "parquet",
                **options: str) -> None:
        """Write ``df`` as the new version of a table, and switch to it once it is complete.

        ``source`` and ``options`` are those of Spark's writer, for tables of another format.
        """
        new = f"{name}__new"
        self.drop(new)
        self._write(df, new, name, partition_by, source, **options)
        self.drop(name)
        self.spark.sql(f"ALTER TABLE {self.full_name(new)} RENAME TO {self.full_name(name)}")

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows to a table, by column name; the first rows create it."""
        if self.exists(name):
            df.write.mode("append").format("parquet").partitionBy(*partition_by).saveAsTable(self.full_name(name))
        else:
            self._write(df, name, name, partition_by)

    def _write(self, df: DataFrame, table: str, folder: str, partition_by: Sequence[str],
               source: str = "parquet", **options: str) -> None:
        (df.write.format(source).options(**options).option("path", f"{self.root}/{folder}/{uuid.uuid4().hex}")
         .partitionBy(*partition_by).saveAsTable(self.full_name(table)))

    def create(self, name: str, schema: StructType) -> None:
        """Create a table without rows; an earlier one of that name is dropped."""
        self.drop(name)
        self.spark.catalog.createTable(
            self.full_name(name), f"{self.root}/{name}/{uuid.uuid4().hex}", "parquet", schema)

    def ensure(self, name: str, make: Callable[[], DataFrame]) -> None:
        """Create a table from ``make()`` when the database doesn't have it yet."""
        if not self.exists(name):
            self.replace(name, make())
