"""Control-table storage.

Tables are Parquet datasets in a folder, one sub-folder per table, so the
loader runs on any Spark deployment without a metastore.  Parquet does not
enforce ``NOT NULL`` and matches nothing by name on its own, so every write
here aligns columns by name to the table schema and guards required columns.

Appends are single Spark jobs: if the guard fires inside a task the job aborts
and the table keeps its earlier rows.  Replacements write the new rows elsewhere
and only then let go of the old ones.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadgate.schemas import CONTROL_SCHEMAS, EXTRA_SCHEMAS, required_columns
from loadgate.sources.folders import Folder
from loadgate.sources.versions import VersionedTable


class GuardError(RuntimeError):
    """A batch broke a control-table rule and nothing was written."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order, matched by name; absent ones null."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def guarded(df: DataFrame, table: str, message: str) -> DataFrame:
    """Wrap each required column so that writing a null in it fails the job.

    The check sits in the written values themselves, so the optimizer cannot
    prune it away, and it runs inside the write task, in the same pass.
    """
    for name in required_columns(table):
        df = df.withColumn(
            name,
            F.when(F.col(name).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(name)),
        )
    return df


def null_required(table: str):
    """Predicate true for rows with a null in a required column of ``table``."""
    cond = F.lit(False)
    for name in required_columns(table):
        cond = cond | F.col(name).isNull()
    return cond


def _schema_of(table: str) -> T.StructType:
    return CONTROL_SCHEMAS.get(table, EXTRA_SCHEMAS.get(table))


class ControlStore:
    """The control tables of one deployment, kept as Parquet under ``root``.

    One folder of versions per table.  Besides the control tables the store
    holds the rows refused by writers (``refused_<table>``), built targets
    (``targets/<name>``) and snapshots.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- storage primitives -------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _table(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(table))

    def versioned(self, table: str) -> VersionedTable | None:
        """The table's folder of versions, where the store has one."""
        return self._table(table)

    def exists(self, table: str) -> bool:
        """Whether the table has a complete version."""
        return bool(self._table(table).versions())

    def _create_empty(self, table: str, schema: T.StructType) -> None:
        self._table(table).replace(self.spark.createDataFrame([], schema))

    def _read_raw(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        rows = self._table(table).read(schema and _nullable(schema))
        if rows is None:
            raise LookupError(f"no table {table} in {self.root}")
        return rows

    def _append_raw(self, df: DataFrame, table: str) -> None:
        self._table(table).append(df)

    def _replace_raw(self, df: DataFrame, table: str) -> None:
        self._table(table).replace(df)

    def journal_folder(self) -> str:
        """Where load runs keep the journals of their outcomes."""
        return f"{self.root}/load_journal"

    # -- operations shared by every store -----------------------------------

    def create(self, reset: bool = False) -> None:
        """Create every control table that does not exist yet.

        With ``reset`` the tables are emptied instead.  Safe to call again on
        an existing store; rows are kept unless ``reset`` is given.
        """
        for table, schema in CONTROL_SCHEMAS.items():
            if reset or not self.exists(table):
                self._create_empty(table, schema)

    def read(self, table: str) -> DataFrame:
        return self._read_raw(table, _schema_of(table))

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows matched by name; the whole batch fails on a null key.

        The guard runs inside the write, so the rows are read once and a
        refused batch leaves no file behind.
        """
        message = f"batch refused: null in a required column of {table}"
        batch = guarded(align_to(rows, _schema_of(table)), table, message)
        try:
            self._append_raw(batch, table)
        except Exception as exc:  # surfaces as a JVM error from the aborted job
            if "batch refused" in str(exc):
                raise GuardError(message) from exc
            raise

    def replace(self, rows: DataFrame, table: str) -> None:
        """Replace the table's rows once the new ones are checked and written.

        A refused batch leaves the table as it was, and so does a job that stops.
        """
        message = f"batch refused: null in a required column of {table}"
        batch = guarded(align_to(rows, _schema_of(table)), table, message)
        try:
            self._replace_raw(batch, table)
        except Exception as exc:
            if "batch refused" in str(exc):
                raise GuardError(message) from exc
            raise

    def set_aside(self, rows: DataFrame, table: str) -> None:
        """Keep refused rows of ``table``, tagged with it, for inspection."""
        self._append_raw(rows.withColumn("refused_from", F.lit(table)), f"refused_{table}")

    def read_refused(self, table: str) -> DataFrame:
        return self._read_raw(f"refused_{table}")

    def build_target(self, name: str, result: DataFrame) -> None:
        """Replace a built target's rows once its new rows are fully written."""
        self._replace_raw(result, f"targets/{name}")

    def build_targets(self, names: list[str], results: DataFrame) -> None:
        """Replace several built targets, whose rows ``results`` holds with their
        ``target_name``, once one job has written them all in full."""
        staged = Folder(self.spark, f"{self.journal_folder()}-staged/{uuid.uuid4().hex}")
        by_name = results.withColumn("_of", F.sha2("target_name", 256)).drop("target_name")
        by_name.hint("rebalance", F.col("_of")).write.partitionBy("_of").parquet(staged.path)
        written = set(staged.names())
        none = self.spark.createDataFrame([], by_name.drop("_of").schema)
        for name in names:
            part = f"_of={hashlib.sha256(name.encode()).hexdigest()}"
            if part in written:
                self._take_over(f"targets/{name}", staged.folder(part))
            else:
                self.build_target(name, none)

    def _take_over(self, table: str, folder: Folder) -> None:
        self._table(table).take_over(folder)

    def read_target(self, name: str) -> DataFrame:
        return self._read_raw(f"targets/{name}")


class CatalogStore(ControlStore):
    """The control tables as Parquet tables of a catalog database.

    ``create`` runs ``CREATE DATABASE/TABLE IF NOT EXISTS ... USING parquet``;
    appends go through ``insertInto`` after the rows are aligned by name, because
    ``insertInto`` matches by position.  A replacement, also that of ``reset``,
    writes a new folder and then points the table to it, so a stop at any moment
    leaves the old rows or the new ones.  The old folder stays for queries that
    have begun.  Built targets are catalog tables named by the target.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.root = database
        self.location = location

    def _ensure_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def path(self, table: str) -> str:
        return f"`{self.database}`.`{_safe(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_safe(table)}")

    def _folder(self) -> str:
        self._ensure_database()
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def journal_folder(self) -> str:
        return f"{self._folder()}/load_journal"

    def versioned(self, table: str) -> None:
        return None

    def _create_empty(self, table: str, schema: T.StructType) -> None:
        if self.exists(table):
            self._replace_raw(self.spark.createDataFrame([], schema), table)
            return
        self._ensure_database()
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}"
            for f in schema.fields
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.path(table)} ({cols}) USING parquet")

    def _read_raw(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        return self.spark.table(self.path(table))

    def _append_raw(self, df: DataFrame, table: str) -> None:
        if self.exists(table):
            target = self.spark.table(self.path(table)).schema
            df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.insertInto(
                self.path(table), overwrite=False
            )
        else:
            self._ensure_database()
            df.write.format("parquet").saveAsTable(self.path(table))

    def _take_over(self, table: str, folder: Folder) -> None:
        self._replace_raw(self.spark.read.parquet(folder.path), table)

    def _replace_raw(self, df: DataFrame, table: str) -> None:
        folder = f"{self._folder()}/{_safe(table)}-{uuid.uuid4().hex}"
        if self.exists(table):
            target = self.spark.table(self.path(table)).schema
            df.select(*[F.col(f.name).cast(f.dataType) for f in target.fields]).write.parquet(folder)
            self.spark.sql(f"ALTER TABLE {self.path(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(self.path(table))
        else:
            df.write.parquet(folder)
            self.spark.sql(f"CREATE TABLE {self.path(table)} USING parquet LOCATION '{folder}'")


def _safe(table: str) -> str:
    """The catalog name of a table.  Built targets keep distinct names: all but
    lower-case letters and digits is written as its code point."""
    folder, _, name = table.rpartition("/")
    if not folder:
        return table
    coded = (c if c.isascii() and (c.islower() or c.isdigit()) else f"_{ord(c):x}_" for c in name)
    return f"{folder}_{''.join(coded)}"


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
