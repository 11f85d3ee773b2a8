"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of ASCII white space, as a Java regular expression.
SPACES = r"[\x20\x09-\x0D]+"
#: Words longer than this are not remembered, so that a number of words is also a number of bytes.
LONGEST_KNOWN_WORD = 40

_MEMORY: list = [None, None]


def worker_memory(owner: object, make: Callable = dict):
    """What this worker process remembers for `owner`, made on first use.

    A process serves one operator after another; the memory of the last one is released when
    the next asks for its own.
    """
    if _MEMORY[0] is not owner:
        _MEMORY[:] = [None, None]
        _MEMORY[:] = [owner, make()]
    return _MEMORY[1]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The text's words between runs of ASCII white space; null gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
