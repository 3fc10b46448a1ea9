"""Stored tables in Spark's catalog, and the shared folder that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there.  The setting belongs
    to whoever runs the cluster; this library only reads it.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job state and stored tables"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def replace_table(spark: SparkSession, name: str, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Make ``rows`` the contents of the catalog table ``name`` (``database.table``) and return the table.

    The rows are written to a new folder first, and the table is then pointed at
    it.  A stopped run so leaves the old table, a rerun gives the same one, and
    whoever reads the old folder can finish.  Old folders stay until somebody clears them.
    ``rows`` may be computed from the table itself.

    With ``bucket_by``, rows are dealt into as many buckets as there are shuffle partitions, and
    tables with equal buckets join on that column without a shuffle.  Such a table is switched by
    dropping the old one and renaming the new; a run stopped in between leaves only the new one,
    with a version after its name, and a rerun mends that.
    """
    database, table = name.split(".")
    home, version = f"{shared_dir(spark)}/starmart/{database}", uuid.uuid4().hex
    folder = f"{home}/{table}/{version}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{home}'")
    if bucket_by:
        # Spark writes buckets only through a table, so the folder gets one of its own for the time of writing
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        written = f"`{database}`.`{table}_{version}`"
        dealt = rows.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
        dealt.option("path", folder).format("parquet").saveAsTable(written)
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.sql(f"ALTER TABLE {written} RENAME TO `{database}`.`{table}`")
        return spark.table(name)
    rows.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE `{database}`.`{table}` SET LOCATION '{folder}'")
    else:  # new, or with other columns than before
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)
