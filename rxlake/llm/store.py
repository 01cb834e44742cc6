"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rxlake.session import new_work_dir

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads files that every executor can see, so
    a lost executor costs no recomputation. Each call takes a fresh folder.
    """
    path = new_work_dir(df.sparkSession, name)
    if _made.get() is not None:
        _made.get().append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Remove every table that ``stored`` writes inside the block when it ends.

    Only folders that those calls have just made are removed.
    """
    outer = _made.set([])
    try:
        yield
    finally:
        made = _made.get()
        _made.reset(outer)
        for path in made:
            _remove(spark, path)


def settled(spark: SparkSession, work: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``work`` and remove the tables that it stored on the way."""
    path = new_work_dir(spark, name)
    with passing(spark):
        df = work()
        df.write.parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df``, after limiting the session's Arrow batches to ``rows`` rows.

    Texts can be long, and a Python worker holds a whole batch of them.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, rows)
    return df
