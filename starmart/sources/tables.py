"""Reading raw extracts under their declared schemas.

``Tables`` is the entry point: ``Tables(spark, base_dir)`` reads
``{base_dir}/{name}.parquet`` lazily, conforms each extract to its declared
schema, and caches nothing, so Catalyst prunes columns and pushes filters into
every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources import schemas


def conform(df: DataFrame, schema: T.StructType, defaults: dict[str, str] | None = None) -> DataFrame:
    """Give ``df`` the declared ``schema``, binding columns by name.

    Present columns are cast to their declared types; an explicit NULL stays
    NULL.  Columns the input lacks are filled with their declared default, or
    a typed NULL when there is none.  Extra input columns are dropped.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present and df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw extract stored as Parquet at ``path`` under the declared schema of ``name``."""
    raw = spark.read.parquet(path)
    return conform(raw, schemas.DECLARED[name], schemas.DEFAULTS.get(name))


def extract_sql(spark: SparkSession, path: str, name: str) -> str:
    """A query that reads the extract at ``path`` under the declared schema of ``name``, as ``read_extract`` does."""
    present, defaults = set(spark.read.parquet(path).columns), schemas.DEFAULTS.get(name, {})

    def value(column: str) -> str:
        if column in present:
            return f"`{column}`"
        return f"'{defaults[column]}'" if column in defaults else "NULL"

    columns = [f"CAST({value(f.name)} AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schemas.DECLARED[name].fields]
    return f"SELECT {', '.join(columns)} FROM parquet.`{path}`"


class Tables:
    """The raw extracts of one data set, read lazily from ``{base_dir}/{name}.parquet``.

    ``base_dir`` may also name a database of the catalog, such as ``analysis``, which
    ``load_analysis_tables`` writes; every job runs on it as on a folder.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._stored = self.base_dir.isidentifier() and spark.catalog.databaseExists(self.base_dir)
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in schemas.DECLARED:
            raise KeyError(f"unknown table {name!r}; expected one of {sorted(schemas.DECLARED)}")
        if name not in self._frames:
            if self._stored:
                frame = conform(self.spark.table(f"{self.base_dir}.{name}"), schemas.DECLARED[name], schemas.DEFAULTS.get(name))
            else:
                frame = read_extract(self.spark, self.path(name), name)
            self._frames[name] = frame
        return self._frames[name]

    @property
    def products(self) -> DataFrame:
        return self["products"]

    @property
    def stores(self) -> DataFrame:
        return self["stores"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def sales_orders(self) -> DataFrame:
        return self["sales_orders"]

    @property
    def sales_order_items(self) -> DataFrame:
        return self["sales_order_items"]

    @property
    def tire_telemetry(self) -> DataFrame:
        return self["tire_telemetry"]

    @property
    def warranty_claims(self) -> DataFrame:
        return self["warranty_claims"]

    @property
    def service_events(self) -> DataFrame:
        return self["service_events"]

    @property
    def tire_mounts(self) -> DataFrame:
        return self["tire_mounts"]

    def as_dict(self) -> dict[str, DataFrame]:
        """The eight core tables by name."""
        return {name: self[name] for name in schemas.EXTRACTS}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table, by name: ``table_name, rows``.

    Each count is a separate global aggregate; the union is a handful of rows.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
