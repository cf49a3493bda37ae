"""Read-only input tables, each stored as one Parquet file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from campaignmart.sources.schemas import DECLARED_SCHEMAS


@dataclass(frozen=True)
class Warehouse:
    """Reader for tables at ``<folder>/<name>.parquet`` on any file system that Spark supports."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(DECLARED_SCHEMAS[name])
            if name in DECLARED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables in the given order."""
        return [self.table(name) for name in names]
