"""Reading a corpus and storing intermediate tables on shared storage."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once under ``folder`` and read it back.

    Later steps then neither recompute it nor depend on the executors that made it, and
    Spark knows its size when it chooses a join.
    """
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def held_out(doc_id: Column | str) -> Column:
    """True for the quarter of ids that models never learn from; a null id counts as ''."""
    return F.crc32(F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))) % 4 == 2


def shared(spark: SparkSession, value: object, build: Callable = lambda value: value) -> Callable[[], object]:
    """Broadcast ``value``; inside tasks the returned function gives ``build(value)``.

    That is made once in each Python worker and kept with the broadcast, so that later
    tasks of the worker find it ready.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get():
        if not hasattr(packed, "built"):
            packed.built = build(pickle.loads(packed.value))
        return packed.built

    return get


class Remembered(dict):
    """A dictionary that fills itself by ``make(key)`` and starts anew beyond ``most`` entries."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value

    def __reduce__(self):
        return Remembered, (self.make, self.most)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, to be broadcast if it has at most ``most_rows`` rows, which must be short.

    Beyond that, Spark joins it like any other table.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
