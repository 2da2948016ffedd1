"""The layered table store: session-catalog databases holding Parquet tables.

Layers are databases (``staging``, ``intermediate``, ``marts``, ``reference``)
in the session catalog, and every model is a table that a build replaces
whole. Tables live under the session's warehouse folder, which on a cluster is
shared storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Start of the name of the folder that holds one build of a table; later builds sort after earlier ones.
BUILD = "build-"

LAYERS = ("staging", "intermediate", "marts", "reference")

RAW_TABLE = ("staging", "raw_vaccinations")

# The nine model tables a publish writes, in build order.
MODEL_TABLES = (
    ("staging", "stg_vaccinations"),
    ("intermediate", "int_vaccinations_parsed"),
    ("intermediate", "int_vaccinations_validated"),
    ("intermediate", "int_vaccinations_deduplicated"),
    ("marts", "fct_vaccination_events"),
    ("marts", "dim_patient"),
    ("marts", "dim_site"),
    ("marts", "dim_vaccine"),
    ("marts", "mart_vaccination_summary"),
)


def ensure_layer(spark: SparkSession, layer: str) -> None:
    """Create the layer's database if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def table_name(layer: str, table: str) -> str:
    return f"`{layer}`.`{table}`"


def table_exists(spark: SparkSession, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{table}")


def _location(spark: SparkSession, layer: str, table: str) -> str:
    """Folder of ``layer.table`` under its layer's database folder."""
    db = spark.catalog.getDatabase(layer)
    return f"{db.locationUri.rstrip('/')}/{table}"


def replace_table(df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``layer.table`` with ``df`` and return the stored table.

    Every build goes to a fresh folder of its own, and the catalog is pointed at
    it once it is complete. A failed build leaves the table as it was, and
    DataFrames that read an earlier build stay readable. Earlier builds are never
    deleted here: drop them when no reader can still need them.
    """
    spark = df.sparkSession
    ensure_layer(spark, layer)
    build = f"{_location(spark, layer, table)}/{BUILD}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").partitionBy(*partition_by).parquet(build, compression="zstd")
    if partition_by:
        # Without rows there is no file to take the columns from, so they are stated.
        _forget(spark, layer, table)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {table_name(layer, table)} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{build}'")
        spark.sql(f"ALTER TABLE {table_name(layer, table)} RECOVER PARTITIONS")
    else:
        _point(spark, layer, table, build)
    return spark.read.schema(spark.table(table_name(layer, table)).schema).parquet(build)


def _point(spark: SparkSession, layer: str, table: str, path: str) -> None:
    """Make the catalog read ``layer.table`` from ``path``; the files of external tables stay."""
    _forget(spark, layer, table)
    spark.catalog.createTable(f"{layer}.{table}", path=path, source="parquet")


def _forget(spark: SparkSession, layer: str, table: str) -> None:
    """Take a table or view out of the catalog."""
    if table_exists(spark, layer, table):
        kind = "VIEW" if spark.catalog.getTable(f"{layer}.{table}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table_name(layer, table)}")


def replace_view(spark: SparkSession, layer: str, table: str, query: str) -> None:
    """Make ``layer.table`` show the result of ``query`` from now on."""
    ensure_layer(spark, layer)
    _forget(spark, layer, table)
    spark.sql(f"CREATE VIEW {table_name(layer, table)} AS {query}")


def newest_build(spark: SparkSession, layer: str, table: str) -> str:
    """Folder of the last complete build of ``layer.table``."""
    ensure_layer(spark, layer)
    build = _newest_build(spark, _location(spark, layer, table))
    if build is None:
        raise ValueError(f"{layer}.{table} has not been built")
    return build


def changes_folder(build: str) -> str:
    """Folder beside a build for rows that changed since."""
    parent, name = build.rsplit("/", 1)
    return f"{parent}/changes-{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to this folder has ended well."""
    return path_exists(spark, f"{path}/_SUCCESS")


def location(spark: SparkSession, layer: str, table: str) -> str:
    """Folder that ``layer.table`` is read from and appended to."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(layer, table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def _newest_build(spark: SparkSession, path: str) -> str | None:
    """The last complete build under a table's folder."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    builds = [x.getPath() for x in fs.listStatus(root) if x.getPath().getName().startswith(BUILD)]
    done = [x.toString() for x in builds if fs.exists(jvm.org.apache.hadoop.fs.Path(x, "_SUCCESS"))]
    return max(done, default=None)


def _has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table's folder itself holds files or partitions; folders of builds do not count."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    found = [(s.isFile(), s.getPath().getName()) for s in fs.listStatus(p)]
    return any("=" in name or is_file and not name.startswith(("_", ".")) for is_file, name in found)


def register_existing(spark: SparkSession, layer: str, table: str, partitioned: bool = False) -> bool:
    """Register a table whose files exist at its location but not in this session's catalog.

    A session without a persistent metastore forgets tables between runs;
    registering the location again keeps appends from replacing earlier data.
    Returns whether the table exists afterwards.
    """
    if table_exists(spark, layer, table):
        return True
    ensure_layer(spark, layer)
    location = _location(spark, layer, table)
    if not partitioned and (build := _newest_build(spark, location)):
        _point(spark, layer, table, build)
        return True
    if not _has_data(spark, location):
        return False
    spark.catalog.createTable(f"{layer}.{table}", path=location, source="parquet")
    if partitioned:
        spark.sql(f"ALTER TABLE `{layer}`.`{table}` RECOVER PARTITIONS")
    return True


def append_table(df: DataFrame, layer: str, table: str) -> None:
    """Append ``df`` to ``layer.table``, creating the table on first use."""
    spark = df.sparkSession
    ensure_layer(spark, layer)
    if register_existing(spark, layer, table):
        df.write.mode("append").format("parquet").saveAsTable(f"{layer}.{table}")
    else:
        replace_table(df, layer, table)


def read_table(spark: SparkSession, layer: str, table: str) -> DataFrame:
    return spark.table(table_name(layer, table))
