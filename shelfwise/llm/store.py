"""Intermediate tables in the folder that all executors share, and filters made from them."""

from __future__ import annotations

import uuid
import weakref

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stored(df: DataFrame, *by: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return a frame that reads it.

    With columns ``by``, a filter on them reads only the files that it needs.

    Later steps don't compute it again, don't depend on the executors that made it, and know
    its true size, so that Spark broadcasts it only where it is small.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path, compression=compression)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def discard(df: DataFrame) -> None:
    """Delete the files of a frame that ``stored`` returned and that nothing will read again."""
    path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
    path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


FILTER_BITS = 26


def key_bits(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit map of 2**bits bits, as 64-bit words, with those set that the first ``bits`` bits of a long column name."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    words = (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def key_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """A bit map of the hashes in a long column, for dropping most other hashes early.

    It takes 2**bits bits however many keys there are. It never misses a key, but lets
    others through, more of them as it fills; whoever uses it checks the keys afterwards.
    """
    return keys.sparkSession.sparkContext.broadcast(key_bits(keys, column, bits))


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes a ``key_filter`` lets through."""
    slot = hashes >> np.uint64(64 - (len(bits).bit_length() + 5))
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them, chosen by a hash of ``key``, where there are more."""
    rows = df.count()
    if rows <= most:
        return df
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(most / rows * (1 << 40)))
