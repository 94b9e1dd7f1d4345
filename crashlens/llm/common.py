"""Helpers that the corpus operators share: reading a folder's documents,
per-document Arrow functions, stored intermediate tables and ranks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that separate words: space, and tab to carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

#: Text bytes that a task works on at a time.
SLICE_BYTES = 1 << 23


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The documents table of a data folder, reduced to ``columns`` if given."""
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table.select(*columns) if columns else table


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors must see."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to storage that all executors see")
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and return it as read from there.

    Later steps then start from files that every executor sees, so a lost
    executor costs only its own tasks.
    """
    path = f"{shared_folder(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like ``stored``, dealt into ``parts`` buckets by ``key``: grouping by it later needs no further shuffle."""
    table = f"{name}_{uuid.uuid4().hex}"
    dealt = df.repartition(parts, key).write.option("compression", "zstd").option("path", f"{shared_folder(df.sparkSession)}/llm/{table}")
    dealt.bucketBy(parts, key).saveAsTable(table)
    return df.sparkSession.table(table)


def sampled(df: DataFrame, key: str | Column, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, and never over twice as many, chosen by a hash of ``key``; all rows of a smaller table."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) <= int(share * (1 << 30))).limit(2 * rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the last one ends)."""
    texts = texts.cast(pa.large_binary())
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def by_document(
    docs: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Sequence],
    fields: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add what ``compute`` returns for whole texts.

    ``compute`` gets the texts of some rows as an Arrow array without nulls (a
    null text is empty) and returns one array or list for each of ``fields``
    (a DDL string).  The result has a struct column ``doc`` with all of the
    row's own columns, so their names never clash with the added ones.
    """
    added = T.StructType.fromDDL(fields)
    place = docs.columns.index(text)
    rows = docs.withColumn(text, F.col(text).cast("string")).select(F.struct("*").alias("doc"))
    schema = T.StructType([*rows.schema.fields, *added.fields])
    types = [_ARROW[f.dataType.simpleString()] for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0)
            texts = doc.field(place).fill_null("")
            ends = text_bytes(texts)[1][1:]
            at = 0
            while at < len(texts):
                limit = (ends[at - 1] if at else 0) + slice_bytes
                end = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
                found = compute(texts.slice(at, end - at))
                columns = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(found, types, strict=True)]
                yield pa.RecordBatch.from_arrays([doc.slice(at, end - at), *columns], names=schema.names)
                at = end

    return rows.mapInArrow(run, schema)


_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()),
}


def unpacked(df: DataFrame, *added: str | Column) -> DataFrame:
    """The columns in ``doc`` followed by ``added``, which replace columns of the same name."""
    extra = df.select(*added).columns
    own = [F.col("doc").getField(f.name).alias(f.name) for f in df.schema["doc"].dataType if f.name.lower() not in {x.lower() for x in extra}]
    return df.select(*own, *added)


def ranked(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int, groups: DataFrame | None = None, name: str = "rank",
    part: Column | None = None,
) -> DataFrame:
    """Number the rows of each group from 0, in an order that depends on the ``order`` columns alone.

    A group is dealt into ``parts`` by a hash of the ``order`` columns.  Rows
    are numbered within their part, and the sizes of earlier parts are added,
    so with enough parts no task holds a large group.  Columns of ``groups``,
    which has a row for each group, are added too.  Keys must not be null.
    ``part`` replaces the hash; if it rises with the order, ``parts`` doesn't change the numbers.
    ``df`` is evaluated twice and shuffled once.
    """
    dealt = df.withColumn("_part", (F.pmod(F.xxhash64(*order), F.lit(parts)) if part is None else part).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if groups is not None:
        sizes = sizes.join(groups, [*keys])
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    numbered = dealt.join(sizes, [*keys, "_part"]).withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
    return numbered.drop("_part", "_before")


def rank_parts(rows: int) -> int:
    """Parts for ``ranked`` that hold a million rows on average even if all rows are in one group."""
    return 1 + rows // 1_000_000


_BLANK = np.isin(np.arange(256), list(BLANKS))
_STOP = np.isin(np.arange(256), list(b".,"))
_LETTER = np.isin(np.arange(256), list(range(65, 91)) + list(range(97, 123)))


def words(texts: pa.Array, split_stops: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in a row, as bytes, and where each text's words start (and the last one's end).

    With ``split_stops``, a full stop or comma after an ASCII letter starts a word of its own.
    """
    data, starts = text_bytes(texts)
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1] | (_STOP[data[1:]] & _LETTER[data[:-1]] if split_stops else False)
    heads = starts[:-1][np.diff(starts) > 0]
    begins[heads] = ~blank[heads]
    at = np.flatnonzero(begins)
    letters = np.cumsum(~blank, dtype=np.int64)
    ends = np.append(letters[at] - 1, letters[-1] if len(letters) else 0)
    found = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[~blank])])
    return found, np.searchsorted(at, starts)
