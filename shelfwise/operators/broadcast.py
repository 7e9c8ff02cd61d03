"""Broadcast of reference dimensions behind a size check.

Dimensions derived from reference tables (orgs, catalogue, rules) through self-joins get
size estimates far above their real size, so Spark would shuffle a fact to join them. A
frame is marked for broadcast only when the files it reads are within a limit; beyond it
the join is left to Spark's own planning (sort-merge, adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# on-disk (compressed) bytes a reference dimension may read and still be broadcast
DIMENSION_BROADCAST_LIMIT = 16 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame reads (metadata only; 0 for in-memory frames)."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def small_dimension(df: DataFrame, limit: int = DIMENSION_BROADCAST_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when the files it reads fit the limit, else unchanged.

    The size of a frame that reads no files is unknown, so it gets no hint.
    """
    return F.broadcast(df) if 0 < input_bytes(df) <= limit else df
