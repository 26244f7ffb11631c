"""Spark helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthgauge.session import work_dir

#: Stands for a missing document id inside the operators; it sorts before every other id.
NO_ID = -(2**63)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


#: Whether Spark deletes the shuffle files of a command when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: How many bytes of rows Spark hands to a Python task at a time.
BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """What runs inside gets its rows in batches of about ``size``: for rows of megabytes, which JVM and Python both hold."""
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH, before)


def write_parquet(df: DataFrame, path: str, **options: str) -> None:
    """Writes ``df`` and lets go of the shuffle files that only this needed."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.options(**options).parquet(path)
    finally:
        conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    path = work_dir(df.sparkSession, name)
    write_parquet(df, path, **options)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    found.stored_path = path
    return found


def discard(df: DataFrame) -> None:
    """Deletes the files of a frame that ``stored`` returned, once nothing reads it any more."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(df.stored_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long, missing: NO_ID) and ``text`` (missing: empty); other columns can't clash."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def own_id(column: str = "doc_id"):
    """The document id as given: NO_ID turns back into null."""
    return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column, end to end, and the ``n + 1`` offsets of its texts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def give_back() -> None:
    """Returns memory that a finished task no longer needs to the system: Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)


def giving_back(run: Callable) -> Callable:
    """``run`` for ``mapInArrow``, with the task's memory given back at its end."""
    @wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()
    return task


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 21
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with about ``size`` bytes of ``text`` each, or one longer text; with its bytes and offsets.

    Small blocks keep the arrays made from them in the processor's cache and bound a task's memory.
    """
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
        del batch, data, offsets
        give_back()
