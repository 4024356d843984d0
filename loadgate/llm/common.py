"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.sources.lineage import ensure_checkpoint_dir

#: Rows that one slice of a distributed running total aims to hold.
SLICE_ROWS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared checkpoint folder
    and read it back, so later steps neither recompute it nor depend on the
    executors that made it."""
    ensure_checkpoint_dir(df)
    spark = df.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return freed memory to the system.  A worker lives as long as its executor,
    so what it keeps is missing in every later stage."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells even equal rows apart, and store the rows, as
    the numbers would change if they were computed again."""
    return stored(rows.withColumn("row_id", F.monotonically_increasing_id()))


def running_total(
    df: DataFrame, key: str, order: Column, amount: Column, name: str, n_rows: int, *ties: Column
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``key``
    that precede a row in a fixed order, so amounts of 1 number the rows from 0.

    A key of any size is spread over slices by hash of ``order`` (a unique
    column); slices are summed first and each row adds its slice's start to its
    place within the slice.  The order is thus pseudorandom, but every run
    gives the same one.  ``n_rows`` sets the number of slices.  Where ``order``
    can repeat, ``ties`` order the rows that share it.
    """
    slices = n_rows // SLICE_ROWS + 1
    sliced = df.withColumns({"_slice": F.pmod(F.xxhash64(order), F.lit(slices)), "_amount": amount})
    starts = (
        sliced.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_of"))
        .agg(F.sum("_amount").alias("_sum"))
        .withColumn(
            "_start",
            F.sum("_sum").over(Window.partitionBy("_key").orderBy("_of")) - F.col("_sum"),
        )
    )
    earlier = Window.partitionBy(key, "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_amount").over(earlier), F.lit(0))
    return (
        sliced.withColumn("_before", before)
        .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_before"))
        .drop("_slice", "_amount", "_key", "_of", "_sum", "_start", "_before")
    )
