"""Loading raw feeds into typed, year-partitioned tables.

* :func:`ingest_feed` loads one feed for a set of years, replacing only
  those years in the stored table.
* :func:`apply_load_requests` runs the requests in the loader's log,
  recording each finished one so a restarted run skips it.
* :func:`rejected_rows` gives the rows that loading drops or alters.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parse import is_missing_text, parse_date, parse_time
from crashlens.sources import storage
from crashlens.sources.feeds import DEFAULT_YEARS, FEEDS_BY_CODE, FeedSpec, normalize_years, typed_feed


log = logging.getLogger(__name__)


def ingest_feed(raw: DataFrame, spec: FeedSpec, table_path: str, years: Iterable[int] | None = DEFAULT_YEARS) -> dict[int, int]:
    """Load one raw feed into its typed table, replacing only ``years``.

    Missing required columns fail before anything is written.  Rows are
    parsed, filtered and counted in the same pass that writes them; the rows
    loaded of every requested year are returned.  Rerunning
    with the same input rewrites the same partitions, so a run that was
    stopped half-way is repaired by running it again.  A marker for each year
    tells which state of the feed it holds, and is void while the year is replaced.
    """
    spark = raw.sparkSession
    wanted = normalize_years(years)
    typed = typed_feed(raw, spec, wanted)
    state = storage.files_state(raw)
    _mark(spark, table_path, wanted, "")
    loaded = storage.replace_years(typed, table_path, wanted, spec.ddl())
    _mark(spark, table_path, wanted, state or "")
    log.info("%s: loaded %d rows of %d years", spec.name, sum(loaded.values()), len(wanted))
    return loaded


def _mark(spark: SparkSession, table_path: str, years: list[int], state: str) -> None:
    for year in years:
        storage.write_marker(spark, f"{table_path}/_loaded/{year}", state)


def load_changed_years(raw: DataFrame, spec: FeedSpec, table_path: str, years: Iterable[int]) -> list[int]:
    """Load the years whose stored rows don't come from the feed's present files; returns them."""
    spark, state = raw.sparkSession, storage.files_state(raw)
    stale = [y for y in normalize_years(years) if not state or storage.read_marker(spark, f"{table_path}/_loaded/{y}") != state]
    if stale:
        ingest_feed(raw, spec, table_path, stale)
    return stale


def read_typed(spark: SparkSession, table_path: str, spec: FeedSpec, years: Iterable[int] | None = None) -> DataFrame:
    """A stored typed table; filtering on ``year`` prunes partitions."""
    df = storage.read_year_table(spark, table_path, spec.ddl())
    if years is not None:
        df = df.where(F.col("year").isin(normalize_years(years)))
    return df


def parse_request(feed: str | None, years: list | None) -> tuple[FeedSpec, list[int]] | None:
    """The feed and years of a loader request, or None when it changes nothing.

    ``C``, ``V`` and ``P`` name the crash, vehicle and person feeds, alone
    or followed by `` reload`` (same meaning).  ``check``, unknown codes and
    requests without years change nothing.
    """
    if feed is None or not years:
        return None
    code = feed[: -len(" reload")] if feed.endswith(" reload") else feed
    spec = FEEDS_BY_CODE.get(code)
    if spec is None:
        return None
    return spec, normalize_years(years)


def apply_load_requests(spark: SparkSession, raw_feeds: dict[str, DataFrame], requests: DataFrame, root: str) -> DataFrame:
    """Run loader requests and report the final contents.

    The years of all valid requests that are due are loaded in one pass over each
    feed into its typed table under ``root``; as all read the same feed, that gives
    what loading them one by one gives.  A marker per finished request is written under
    ``root/_requests``; a restarted run skips requests already marked.  The request log is a
    short control table, so it is read on the driver; the loads themselves run on the cluster.

    Output: one row per (feed letter, year) requested by a valid request,
    with the number of rows that year holds at the end.
    """
    requested: dict[str, set[int]] = {}
    due: dict[str, dict[str, list[int]]] = {}
    for request in requests.select("request_id", "feed", "years").orderBy("request_id").collect():
        parsed = parse_request(request["feed"], request["years"])
        if parsed is None:
            continue
        spec, years = parsed
        requested.setdefault(spec.code, set()).update(years)
        marker = f"{root}/_requests/request-{int(request['request_id'])}"
        if not storage.path_exists(spark, marker):
            due.setdefault(spec.code, {})[marker] = years
    for code, markers in due.items():
        spec = FEEDS_BY_CODE[code]
        counts = ingest_feed(raw_feeds[spec.name], spec, f"{root}/{spec.name}", [y for years in markers.values() for y in years])
        for marker, years in markers.items():
            storage.write_marker(spark, marker, ",".join(f"{y}:{counts[y]}" for y in years))

    frames = []
    for code, years in sorted(requested.items()):
        spec = FEEDS_BY_CODE[code]
        table = read_typed(spark, f"{root}/{spec.name}", spec, years)
        frames.append(table.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(code)))
    wanted = spark.createDataFrame(
        [(code, int(y)) for code, years in sorted(requested.items()) for y in sorted(years)], "feed string, year int"
    )
    if not frames:
        return wanted.withColumn("rows", F.lit(0).cast("bigint"))
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    return (
        wanted.join(counts, ["feed", "year"], "left")
        .select("feed", "year", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("feed", "year")
    )


def rejected_rows(raw_feeds: dict[str, DataFrame], years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Raw rows that loading drops or alters, with feed and reason; ``row`` is the raw row as JSON.

    ``undated``: the date does not parse; ``out_of_range``: it parses to a
    year not loaded; ``bad_time``: a loaded row whose time text is present
    but invalid, so it loads with a NULL time.  A row has at most one reason.
    """
    wanted = normalize_years(years)
    frames = []
    for name in ("crashes", "vehicles", "persons"):
        raw = raw_feeds[name]
        day = parse_date("crash_date")
        reason = (
            F.when(day.isNull(), "undated")
            .when(~F.year(day).isin(wanted), "out_of_range")
            .when(~is_missing_text("crash_time") & parse_time("crash_time").isNull(), "bad_time")
        )
        tagged = raw.select(F.lit(name).alias("feed"), reason.alias("reason"), F.to_json(F.struct(*raw.columns)).alias("row"))
        frames.append(tagged.where(F.col("reason").isNotNull()))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def count_rejects(rejected: DataFrame) -> DataFrame:
    """Number of rejected rows per feed and reason."""
    return rejected.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("rows"))

