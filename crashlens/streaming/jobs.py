"""Structured Streaming jobs over the arriving raw feeds.

Every job reads a feed folder as a file stream, keeps its progress in a
checkpoint folder and writes with exactly-once effect:

* file sinks (typed crash table, person-crash pairs) commit through the
  sink's own log, so a restarted query neither loses nor repeats files;
* ``foreachBatch`` sinks write the output of micro-batch ``N`` into a place
  named by ``N`` (a ``batch=N`` partition, a ``version-N`` snapshot or a
  staged ``merges/batch=N`` change set) with overwrite, so a batch replayed
  after a failure rewrites the same place instead of adding to it;
* windowed counts keep their state in the checkpointed state store, so a
  restart resumes with it.

Queries run with ``availableNow`` triggers: each call processes what has
arrived since the last run, in as many micro-batches as the source limits
allow, and stops; scheduling it repeatedly gives a continuously updated
result, and a long-running trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.parse import parse_date, try_parse_int, utc_date, utc_wall_clock
from crashlens.operators.current import merge_current, read_current
from crashlens.operators.versions import earliest_by_key
from crashlens.sources import storage
from crashlens.sources.feeds import CRASHES, DEFAULT_YEARS, typed_feed


def feed_stream(
    spark: SparkSession, folder: str, file_pattern: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` matching ``file_pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def ingest_crash_stream(stream: DataFrame, table_path: str, checkpoint: str, years=DEFAULT_YEARS) -> None:
    """Append typed crash rows of ``years`` to a year-partitioned table (file sink)."""
    typed = typed_feed(stream, CRASHES, years)
    _run(typed.writeStream.format("parquet").option("path", table_path).partitionBy("year").outputMode("append"), checkpoint)


def latest_state_stream(stream: DataFrame, table: str, checkpoint: str, key: str = "collision_id") -> None:
    """Merge each micro-batch into a current-state table keyed by ``key``.

    A row replaces the stored row of its key only when its ``landed_at`` is
    later, so out-of-order arrivals never overwrite newer rows, and a batch that
    is replayed after a stop changes nothing.
    """
    _run(stream.writeStream.foreachBatch(lambda batch, _: merge_current(batch, table, key)), checkpoint)


def hourly_counts_stream(stream: DataFrame, table_path: str, checkpoint: str, years=DEFAULT_YEARS) -> None:
    """Crash rows and injured per one-hour event-time window, late rows included.

    No watermark: every window stays open, so a row of any lateness still
    updates its window (state holds one row per hour with crashes, a few
    hundred thousand rows for decades).  The complete result of batch ``N``
    is published as snapshot ``version-N``.
    """
    typed = typed_feed(stream, CRASHES, years).where(F.col("crash_time").isNotNull())
    event_time = utc_wall_clock("crash_date", "crash_time")
    counts = typed.groupBy(F.window(event_time, "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("crashes"), F.sum(F.coalesce(F.col("injured"), F.lit(0))).cast("bigint").alias("injured")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "crashes", "injured")
        out.write.mode("overwrite").parquet(f"{table_path}/version-{batch_id:015d}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def _fatal(rows: DataFrame) -> DataFrame:
    killed = try_parse_int("number_of_persons_killed")
    return rows.where(killed > 0).select("collision_id", "landed_at", killed.alias("killed"))


def fatal_alert_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    """One alert per collision at its first fatal row; later fatal rows raise nothing."""
    first_arrival_stream(_fatal(stream), table, checkpoint, "collision_id")


def read_fatal_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts so far."""
    schema = T.StructType.fromDDL("collision_id bigint, landed_at timestamp, killed int")
    return read_current(spark, table, schema, "collision_id", pick=earliest_by_key).withColumnRenamed("landed_at", "alerted_at")


QUARANTINE_DDL = "unique_id bigint, collision_id bigint, crash_date date, landed_at timestamp, lag_days int"


def late_row_quarantine_stream(
    stream: DataFrame, main_path: str, quarantine_path: str, checkpoint: str, late_after_days: int = 30
) -> None:
    """Route each arriving person row to the main table or the quarantine table.

    A row is quarantined when undated or when its crash date lies more than
    ``late_after_days`` before the calendar day it landed.  Both tables get
    batch ``N`` in ``batch=N``, so each row lands in exactly one of them once.
    """
    day = parse_date("crash_date")
    lag = F.datediff(utc_date("landed_at"), day)
    routed = stream.select(
        "*", day.alias("_crash_day"), lag.cast("int").alias("_lag"), (day.isNull() | (lag > late_after_days)).alias("_held")
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            held = batch.where("_held").select(
                "unique_id", "collision_id", F.col("_crash_day").alias("crash_date"), "landed_at", F.col("_lag").alias("lag_days")
            )
            _write_batch(held, quarantine_path, batch_id)
            _write_batch(batch.where(~F.col("_held")).drop("_crash_day", "_lag", "_held"), main_path, batch_id)
        finally:
            batch.unpersist()

    _run(routed.writeStream.foreachBatch(route), checkpoint)


def first_arrival_stream(stream: DataFrame, table: str, checkpoint: str, key: str = "unique_id") -> None:
    """Keep the row of every ``key`` that landed first, read with ``read_current`` and ``earliest_by_key``.

    Each micro-batch is one more set of changes, and the earliest row wins when the
    table is read.  So files may come in any order and any number at a time, a replayed
    batch changes nothing, and the query keeps no state.
    """
    _run(stream.writeStream.foreachBatch(lambda batch, _: merge_current(batch, table, key, pick=earliest_by_key)), checkpoint)


def _close_pairs(persons: DataFrame, crashes: DataFrame, within_days: int) -> DataFrame:
    """Pairs of stored person and crash rows of one collision that landed close to each other.

    Rows meet by collision and span of time, since the catch-all collision number has very
    many persons.  A span is several windows long, so most crash rows are in one or two.
    """
    day = 86_400_000_000
    # A day more than the window: days may have 25 hours in the session's time zone.
    span = lambda days: F.floor((F.unix_micros("landed_at") + F.lit(days * day)) / F.lit(4 * (within_days + 1) * day))
    p = persons.select(
        "unique_id", "collision_id", F.col("detail").alias("person_injury"), F.col("landed_at").alias("person_landed_at"), span(0).alias("span")
    )
    c = crashes.select(
        "collision_id", F.col("detail").alias("borough"), F.col("landed_at").alias("crash_landed_at"),
        F.explode(F.sequence(span(-within_days - 1), span(within_days + 1))).alias("span"),
    )
    window = F.expr(f"INTERVAL {within_days} DAYS")
    close = F.col("person_landed_at").between(F.col("crash_landed_at") - window, F.col("crash_landed_at") + window)
    return p.join(c, ["collision_id", "span"]).where(close).select(
        "unique_id", "collision_id", "person_injury", "person_landed_at", "borough", "crash_landed_at"
    )


def person_crash_join_stream(persons: DataFrame, crashes: DataFrame, table_path: str, checkpoint: str, within_days: int = 30) -> None:
    """Pairs of person and crash rows of one collision landing at most ``within_days`` apart.

    Files can arrive in any order, so no row is ever too late: each micro-batch stores its
    rows once, beside the checkpoint, and joins them with each other and with the earlier
    ones that landed around the same time.  So every pair is found whenever its second row
    comes.  At the end of a run, the new pairs are appended to the table (file sink).
    """
    spark = persons.sparkSession
    arrivals, pairs = f"{checkpoint}/arrivals", f"{checkpoint}/pairs"
    rows = persons.select(F.lit("persons").alias("feed"), "unique_id", "collision_id", F.col("person_injury").alias("detail"), "landed_at").unionByName(
        crashes.select(F.lit("crashes").alias("feed"), "collision_id", F.col("borough").alias("detail"), "landed_at"), allowMissingColumns=True
    )
    stored = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])

    def match(batch: DataFrame, number: int) -> None:
        _write_batch(batch, arrivals, number)
        known = batch.sparkSession.read.schema(stored).parquet(arrivals)
        of = lambda feed, when: known.where((F.col("feed") == feed) & when)
        new = F.col("batch") == number
        found = _close_pairs(of("persons", new), of("crashes", new), within_days)
        reach = F.lit((within_days + 1) * 86_400_000_000)
        spans = known.where(new).select((F.unix_micros(F.min("landed_at")) - reach).alias("start"), (F.unix_micros(F.max("landed_at")) + reach).alias("end"))
        start, end = spans.first() if number else (None, None)
        if start is not None:
            around = (F.col("batch") < number) & F.col("landed_at").between(F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
            found = found.unionByName(_close_pairs(of("persons", new), of("crashes", around), within_days))
            found = found.unionByName(_close_pairs(of("persons", around), of("crashes", new), within_days))
        _write_batch(found, pairs, number)

    _run(rows.writeStream.foreachBatch(match), f"{checkpoint}/matching")
    if storage.path_exists(spark, pairs):
        schema = _close_pairs(*[spark.createDataFrame([], rows.schema)] * 2, within_days).schema
        found = feed_stream(spark, pairs, "*.parquet", schema).select(*schema.names)
        _run(found.writeStream.format("parquet").option("path", table_path).outputMode("append"), f"{checkpoint}/delivery")
