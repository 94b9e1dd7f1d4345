"""Current-state tables: the latest row of every key, kept as sets of changes.

With ``pick=earliest_by_key`` a table holds the first row of every key instead.

A table is a folder of numbered Parquet sets.  A merge only writes the rows that
arrived, as one more set, and reading picks the latest row of each key over the
newest full set and the changes after it.  A set counts once it is complete, so a
merge stopped half-way leaves the table as it was; merging rows again changes
nothing.  Older sets are kept; one job at a time may write to a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens.operators.versions import latest_by_key
from crashlens.sources import storage

#: Sets of changes after which a merge also writes a full set, so that reads stay cheap.
CHANGES_KEPT = 50


def _sets(spark: SparkSession, table: str) -> list[str]:
    return sorted(name for name in storage.list_dirs(spark, table) if name.startswith("set-"))


def _in_use(spark: SparkSession, table: str) -> list[str]:
    """The newest full set, if any, and the changes after it."""
    done = [name for name in _sets(spark, table) if storage.path_exists(spark, f"{table}/{name}/_SUCCESS")]
    full = [at for at, name in enumerate(done) if name.endswith("-full")]
    return done[full[-1] :] if full else done


def _write(rows: DataFrame, table: str, kind: str) -> None:
    last = max((int(name.split("-")[1]) for name in _sets(rows.sparkSession, table)), default=0)
    rows.write.parquet(f"{table}/set-{last + 1:09d}-{kind}")


def replace_current(rows: DataFrame, table: str, key: str) -> None:
    """Make the table hold the latest of ``rows`` for each key and nothing else."""
    _write(latest_by_key(rows, key), table, "full")


def merge_current(rows: DataFrame, table: str, key: str, changes_kept: int = CHANGES_KEPT, pick: Callable = latest_by_key) -> None:
    """Merge rows into the table: a row counts only if it is the latest of its key."""
    spark = rows.sparkSession
    _write(pick(rows, key), table, "changes")
    if len(_in_use(spark, table)) > changes_kept:
        _write(read_current(spark, table, rows.schema, key, pick=pick), table, "full")


def read_current(spark: SparkSession, table: str, schema: StructType | str, key: str, *columns: str, pick: Callable = latest_by_key) -> DataFrame:
    """The latest row of every key, or only its ``columns`` beside key and arrival time."""
    paths = [f"{table}/{name}" for name in _in_use(spark, table)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return pick(rows.select(key, *columns, "landed_at") if columns else rows, key)
