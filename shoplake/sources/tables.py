"""Publishing and scanning tables.

A published table is replaced atomically, by any number of writers at once.
Every load writes the whole new version into a folder of its own and then
commits it with an empty marker file in ``_loads``, whose name holds the load's
number and folder. The greatest name is the live version. A load that stops half
way leaves the previous version live, and a re-run simply writes again, so a
table is never partial or doubled. Loads that commit at the same moment may take
the same number; all readers then agree on the same one of them.

A committed folder never changes, so whoever reads it keeps one whole version.
Superseded folders stay until an operator removes those that
:func:`superseded_loads` lists.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.session import checkpoint_root

# Folder of the marker files; readers of the table skip such names.
COMMITS = "_loads"
# Changes to the catalog take several statements, so one thread at a time makes them.
_catalog = threading.RLock()


def clean_name(name: str) -> str:
    """A configured database name, trimmed of surrounding white space."""
    return name.strip()


def with_loaded_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``_loaded_at``, one UTC instant for the whole load."""
    if at is None:
        at = dt.datetime.now(dt.timezone.utc)
    return df.withColumn("_loaded_at", F.lit(at).cast("timestamp"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, marker = _fs(spark, path)
    fs.create(marker).close()


def _loads(spark: SparkSession, folder: str) -> list[str]:
    """Names of the committed loads of a table folder, the oldest first."""
    fs, pattern = _fs(spark, f"{folder}/{COMMITS}/*")
    return sorted(found.getPath().getName() for found in fs.globStatus(pattern) or [])


def _load_path(folder: str, load: str) -> str:
    return f"{folder}/load-{load.split('-')[1]}"


def table_folder(root: str, database: str, name: str) -> str:
    return f"{root.rstrip('/')}/{clean_name(database)}.db/{name}"


def live_path(spark: SparkSession, folder: str) -> str | None:
    """The live version of a table folder, or None if none was ever committed."""
    loads = _loads(spark, folder)
    return _load_path(folder, loads[-1]) if loads else None


def superseded_loads(spark: SparkSession, root: str, database: str, name: str, keep: int = 2) -> list[str]:
    """Folders of a table's loads before the latest ``keep``, for whoever tidies the storage."""
    folder = table_folder(root, database, name)
    return [_load_path(folder, load) for load in _loads(spark, folder)[:-keep]]


def _register(spark: SparkSession, database: str, name: str, path: str, schema: StructType | None = None) -> None:
    database = clean_name(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {qualified}")
    else:
        spark.catalog.createTable(f"{database}.{name}", path, "parquet", schema)


def _commit(spark: SparkSession, folder: str, load: str) -> None:
    loads = _loads(spark, folder)
    number = int(loads[-1].split("-")[0]) + 1 if loads else 1
    mark(spark, f"{folder}/{COMMITS}/{number:012d}-{load}")


def store_table(df: DataFrame, root: str, database: str, name: str) -> tuple[DataFrame, int]:
    """Replace a table with ``df``; returns this very load as stored, and its number of rows.

    The rows are counted while they are written, so the data is read once. Zstandard
    halves the space of ids, on which Parquet's default compression saves nothing.
    """
    spark = df.sparkSession
    folder, load = table_folder(root, database, name), uuid.uuid4().hex
    observation = Observation(f"rows_{load}")
    df.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/load-{load}", compression="zstd")
    with _catalog:
        _commit(spark, folder, load)
        _register(spark, database, name, live_path(spark, folder))
    return spark.read.parquet(f"{folder}/load-{load}"), int(observation.get["rows"])


def replace_table(df: DataFrame, root: str, database: str, name: str) -> int:
    """Replace a table with ``df`` and return the number of rows written."""
    return store_table(df, root, database, name)[1]


def store_tables(
    frames: dict[str, DataFrame], root: str, database: str, parallelism: int = 4
) -> dict[str, tuple[DataFrame, int]]:
    """:func:`store_table` for several independent tables of one database concurrently.

    Each table is its own Spark job; running them from a few driver threads
    lets small tables load while a large one still occupies the cluster.
    """
    if not frames:
        return {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(frames)))) as pool:
        futures = {name: pool.submit(store_table, df, root, database, name) for name, df in frames.items()}
        return {name: future.result() for name, future in futures.items()}


def replace_buckets(df: DataFrame, root: str, database: str, name: str) -> None:
    """Replace only those buckets of a table that ``df`` has in its column ``bucket``.

    They are committed together, so readers see either all of them replaced or none.
    """
    folder, load = table_folder(root, database, name), uuid.uuid4().hex
    df.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/load-{load}")
    _commit(df.sparkSession, folder, load)


def scan_buckets(
    spark: SparkSession, root: str, database: str, name: str, schema: str, buckets: list[int] | None = None
) -> DataFrame:
    """The latest version of each bucket, or of the given ``buckets`` only; empty if there is none."""
    folder, live = table_folder(root, database, name), {}
    for load in _loads(spark, folder):
        fs, pattern = _fs(spark, f"{_load_path(folder, load)}/bucket=*")
        live |= {int(found.getPath().getName().split("=")[1]): found.getPath().toString() for found in fs.globStatus(pattern) or []}
    paths = [path for bucket, path in sorted(live.items()) if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder in shared storage for one intermediate table."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to shared storage and read it back.

    This cuts the lineage, so that a lost executor repeats little work, and lets
    adaptive execution split skewed joins on the table.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_appended(spark: SparkSession, database: str, name: str, path: str, schema: StructType) -> None:
    """Show the Parquet folder that a stream appends to under a table's name.

    Whoever reads the table by name, stored views included, then reads what the
    stream has committed, until :func:`replace_table` loads that table anew.
    """
    with _catalog:
        _register(spark, database, name, path, schema)


def scan_table(spark: SparkSession, root: str, database: str, name: str) -> DataFrame:
    """Read the live version of a published table by its location.

    Works from a new session too: the table is found from its folder and
    registered in the catalog again.
    """
    folder = table_folder(root, database, name)
    path = live_path(spark, folder)
    if path is None:
        raise FileNotFoundError(f"table {database}.{name} has no committed version in {folder}")
    with _catalog:
        if not spark.catalog.tableExists(f"{clean_name(database)}.{name}"):
            _register(spark, database, name, path)
    return spark.read.parquet(path)


def qualified_name(database: str, name: str) -> str:
    return f"`{clean_name(database)}`.`{name}`"


def publish_view(spark: SparkSession, database: str, name: str, query: str) -> DataFrame:
    """Store a query as a view that anyone can read by name.

    It is evaluated when it is read, so it shows the current load of its tables. A view
    that already has this query stays as it is, since replacing one hides it for a moment.
    """
    view = qualified_name(database, name)
    with _catalog:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{clean_name(database)}`")
        if not spark.catalog.tableExists(f"{clean_name(database)}.{name}") or _view_query(spark, view) != query:
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        return spark.table(view)


def _view_query(spark: SparkSession, view: str) -> str | None:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {view}").where("col_name = 'View Text'").first()
    return row["data_type"] if row else None


def table_exists(spark: SparkSession, root: str, database: str, name: str) -> bool:
    return bool(_loads(spark, table_folder(root, database, name)))
