"""Session settings and storage locations.

Every job calls :func:`prepare` on the session it is given. Time zone matters
for correctness: text without a zone means UTC, and calendar dates of instants
are UTC dates, so the session zone must be UTC.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that survives executor loss. When
    the session names none, a folder under the warehouse is used and set as the
    context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scoped_folder(base: str, name: str, *inputs: str) -> str:
    """A stable sub-folder of ``base`` for one job over one set of inputs.

    The same job over the same inputs always gets the same folder, so a re-run
    resumes or replaces its own output, while other inputs never collide.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{base}/{name}-{digest}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Sorted full paths in ``folder`` whose names end with ``suffix``: files, or folders of part files."""
    if not exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if p.getName().endswith(suffix):
            names.append(p.toString())
    return sorted(names)
