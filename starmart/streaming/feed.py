"""The tire reading feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources import schemas


def single_file_glob(path: str) -> str:
    """A one-element glob naming a single file, which the file stream source accepts as its path."""
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading feed landing under ``path`` (a folder, a glob, or one file) as a stream.

    Files are read under the declared schema in arrival order; each new file
    is picked up once and its position is kept in the query's checkpoint.
    """
    reader = spark.readStream.schema(schemas.TIRE_TELEMETRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = single_file_glob(path)
    return reader.parquet(path)
