"""The catalogue of raw tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import RAW_TABLES


class RetailTables:
    """Raw chain tables stored as ``<root>/<name>.parquet``, read with declared schemas.

    A table is read once per catalogue and the same DataFrame is handed to every job that
    asks for it, so a plan that uses a table in several places scans it through one
    relation and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = RAW_TABLES.get(name)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def has(self, name: str) -> bool:
        """Whether a frame for ``name`` was handed to the catalogue (derived tables only)."""
        return name in self._frames

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.read(name)

    def with_table(self, name: str, df: DataFrame) -> "RetailTables":
        """A copy of the catalogue with one table replaced, e.g. by a streamed batch."""
        frames = dict(self._frames)
        frames[name] = df
        return RetailTables(self.spark, self.root, frames)
