"""Where jobs keep their tables, and how they replace them.

All stored tables live under one shared folder: the session setting
``spark.crashlens.warehouse`` when present, else ``<spark.checkpoint.dir>/crashlens``.
Both name storage the whole cluster sees, never a machine-local folder.
Each data directory gets its own sub-folder so loads of different inputs
never mix.

Two layouts:

* **Snapshot tables** (summaries, dashboard results)
  are written as a new ``version-<n>`` folder on every refresh.  A version
  is visible only once its ``_SUCCESS`` marker exists, which the output
  committer writes after every file is in place, so readers see the old or
  the new table, never a partial one, and a failed refresh leaves the old
  one readable.
* **Year-partitioned tables** (the typed feeds) are replaced one year at a
  time with dynamic partition overwrite: only years present in the new data
  are rewritten, the rest stay as they are.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_SETTING = "spark.crashlens.warehouse"
# Version of the stored layout; a new layout never reads tables of an old one.
LAYOUT = "layout-4"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            f"no shared folder configured: set {WAREHOUSE_SETTING} or spark.checkpoint.dir to storage all executors see"
        )
    return f"{checkpoint.rstrip('/')}/crashlens"


def warehouse(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the tables derived from one data directory."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/{LAYOUT}/{digest}"


def scratch(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for intermediate results of one run."""
    return f"{shared_root(spark)}/scratch/{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a completion marker."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


# Snapshot tables ------------------------------------------------------------


def _committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    names = sorted(d for d in list_dirs(spark, table_path) if d.startswith("version-"))
    return [n for n in names if path_exists(spark, f"{table_path}/{n}/_SUCCESS")]


def publish_snapshot(df: DataFrame, table_path: str) -> DataFrame:
    """Write ``df`` as the new version of a snapshot table and return it read back."""
    spark = df.sparkSession
    version = f"version-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{table_path}/{version}")
    return spark.read.parquet(f"{table_path}/{version}")


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    versions = _committed_versions(spark, table_path)
    if not versions:
        raise FileNotFoundError(f"no committed version of {table_path}")
    return spark.read.parquet(f"{table_path}/{versions[-1]}")


def has_snapshot(spark: SparkSession, table_path: str) -> bool:
    return bool(_committed_versions(spark, table_path))


# Year-partitioned tables -----------------------------------------------------


def replace_years(df: DataFrame, table_path: str, years: list[int], empty_schema_ddl: str) -> dict[int, int]:
    """Replace the requested years of a year-partitioned Parquet table; returns the rows loaded of each.

    ``df`` must already hold only rows of ``years``.  Years present in ``df``
    are overwritten through dynamic partition overwrite in one write; years
    never requested keep their files.  A requested year without rows is
    overwritten with an empty partition so it ends empty.

    Rows are rebalanced on ``year`` before the write (the ``rebalance``
    hint): adaptive execution splits a year holding many rows over as many
    tasks as its size needs and merges small ones, so one busy year never
    lands in a single task and the table does not get one file per year per
    input split, at any data size.  The shuffle hashes deterministic input,
    so a retried task writes the same rows.

    Rows are counted by the tasks that write them, so nothing is read again.
    Only the result of a task that commits counts, also when tasks are repeated.
    """
    spark = df.sparkSession
    loaded = Observation()
    counts = [F.count_if(F.col("year") == y).alias(str(y)) for y in years]
    (
        df.hint("rebalance", "year")
        .observe(loaded, F.count(F.lit(1)).alias("rows"), *counts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(table_path)
    )
    rows = {y: int(loaded.get[str(y)]) for y in years}
    for year in (y for y, n in rows.items() if not n):
        spark.createDataFrame([], empty_schema_ddl).drop("year").write.mode("overwrite").parquet(f"{table_path}/year={year}")
    return rows


def files_state(df: DataFrame) -> str | None:
    """A digest of the files that a table is read from, with their sizes and times of change; None without files."""
    found = []
    for path in df.inputFiles():
        fs, hpath = _fs(df.sparkSession, path)
        status = fs.getFileStatus(hpath)
        found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest() if found else None


def read_year_table(spark: SparkSession, table_path: str, schema_ddl: str) -> DataFrame:
    """Read a year-partitioned table; an absent table reads as empty."""
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], schema_ddl)
    return spark.read.schema(schema_ddl).parquet(table_path)
