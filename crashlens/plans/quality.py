"""Data-quality reports over the raw feeds and the typed tables.

Reports that scan many columns compute them in one aggregation per table
(one ``count_if`` per column) and only then unpivot the single result row,
so each table is read once whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.functions.numeric import ratio
from crashlens.functions.parse import is_na_token, parse_date, utc_date
from crashlens.functions.text import normalized_or_null

LAT_MIN, LAT_MAX = 40.45, 41.0
LON_MIN, LON_MAX = -74.3, -73.65

FEED_NAMES = {"crash_reports": "crashes", "vehicle_reports": "vehicles", "person_reports": "persons"}
ID_COLUMNS = ("collision_id", "unique_id", "vehicle_id")


def _count():
    return F.count(F.lit(1))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def repeated_row_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, repeats, distinct ids and revised ids.

    Rows collapse to distinct rows (with their multiplicity) in a first
    aggregation; a second one per id counts versions.  Both combine map-side.
    """
    frames = []
    for table, df in raw_tables.items():
        id_col = df.columns[0]
        distinct_rows = df.groupBy(*df.columns).agg(_count().alias("n"))
        per_id = distinct_rows.groupBy(id_col).agg(_count().alias("versions"), F.sum("n").alias("rows"))
        frames.append(
            per_id.agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                _count().alias("distinct_ids"),
                F.count_if(F.col("versions") > 1).alias("revised_ids"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "distinct_ids", "revised_ids"
    )


def orphan_records(raw_crashes: DataFrame, raw_vehicles: DataFrame, raw_persons: DataFrame) -> DataFrame:
    """Vehicle and person rows per collision number that no crash record has.

    Rows are counted per collision number first (a hot number combines
    map-side), then anti-joined against the distinct crash numbers.
    """
    crash_ids = raw_crashes.select("collision_id").distinct()
    frames = []
    for feed, df in (("vehicles", raw_vehicles), ("persons", raw_persons)):
        counts = df.groupBy("collision_id").agg(_count().alias("rows"))
        frames.append(counts.join(crash_ids, "collision_id", "left_anti").select(F.lit(feed).alias("feed"), "collision_id", "rows"))
    return frames[0].unionByName(frames[1])


def normalize_vehicle_types(raw_vehicles: DataFrame) -> DataFrame:
    """Normalized vehicle types with their number of raw spellings and rows.

    Rows are counted per raw spelling first; only the distinct spellings
    (a vocabulary, not the feed) go through normalization.
    """
    spellings = (
        raw_vehicles.where(F.col("vehicle_type").isNotNull() & ~is_na_token("vehicle_type"))
        .groupBy("vehicle_type")
        .agg(_count().alias("rows"))
    )
    normalized = spellings.select(normalized_or_null("vehicle_type").alias("vehicle_type_norm"), "rows")
    return (
        normalized.where(F.col("vehicle_type_norm").isNotNull())
        .groupBy("vehicle_type_norm")
        .agg(_count().alias("variants"), F.sum("rows").cast("bigint").alias("rows"))
    )


def street_pairs(raw_crashes: DataFrame) -> DataFrame:
    """(collision_id, street_a, street_b) of rows naming two different streets.

    Names are normalized and the pair ordered (street_a < street_b in code
    point order), so (A, B) and (B, A) are one pair.  Normalization runs once
    for each pair of raw spellings, not for each crash.
    """
    streets = ["on_street_name", "cross_street_name"]
    raw_pairs = raw_crashes.select("collision_id", *streets).dropna(subset=streets)
    named = raw_pairs.select(*streets).distinct().select(
        *streets, normalized_or_null("on_street_name").alias("a"), normalized_or_null("cross_street_name").alias("b")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    ordered = named.select(*streets, F.least("a", "b").alias("street_a"), F.greatest("a", "b").alias("street_b"))
    return raw_pairs.join(ordered, streets).select("collision_id", "street_a", "street_b")


def intersection_counts_normalized(raw_crashes: DataFrame) -> DataFrame:
    """Distinct crashes per unordered pair of normalized street names."""
    return (
        street_pairs(raw_crashes)
        .groupBy("street_a", "street_b")
        .agg(F.count_distinct("collision_id").alias("crashes"))
    )


def _missing_counts(df: DataFrame) -> list:
    text = set(_text_columns(df))
    out = []
    for c in df.columns:
        col = F.col(c)
        missing = col.isNull()
        if c in text:
            missing = missing | (F.trim(col) == "") | is_na_token(col)
        out.append(F.count_if(missing).alias(c))
    return out


def field_completeness(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Share of missing values (NULL, blank, missing-value token) per raw column."""
    frames = []
    for table, df in raw_tables.items():
        counts = df.agg(_count().alias("_rows"), *_missing_counts(df))
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("missing")) for c in df.columns])
        frames.append(
            counts.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(pairs))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", "rows", "missing", ratio("missing", "rows").alias("missing_share"))


def na_token_census(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table, text column and missing-value token they equal."""
    frames = []
    for table, df in raw_tables.items():
        text_cols = [c for c in _text_columns(df) if c not in ID_COLUMNS]
        hits = F.filter(
            F.array(*[F.when(is_na_token(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token"))) for c in text_cols]),
            lambda x: x.isNotNull(),
        )
        exploded = df.select(F.inline(hits))
        frames.append(exploded.groupBy("column_name", "token").agg(_count().alias("rows")).select(F.lit(table).alias("table_name"), "*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def value_range_violations(crashes: DataFrame, vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Typed rows breaking plausibility rules, per table and rule (NULL breaks none)."""

    def outside(c, lo, hi):
        return (F.col(c) == 0) | (F.col(c) < lo) | (F.col(c) > hi)

    rules = {
        "crashes": (
            crashes,
            {
                "negative_count": (F.col("injured") < 0) | (F.col("killed") < 0),
                "coordinates": outside("latitude", LAT_MIN, LAT_MAX) | outside("longitude", LON_MIN, LON_MAX),
            },
        ),
        "vehicles": (
            vehicles,
            {
                "model_year": (F.col("vhc_year") < 1900) | (F.col("vhc_year") > F.col("year") + 1),
                "state_code": ~F.col("state_reg").rlike("^[A-Z]{2}$"),
            },
        ),
        "persons": (persons, {"age_range": (F.col("age") < 0) | (F.col("age") > 110)}),
    }
    frames = []
    for table, (df, checks) in rules.items():
        counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
        pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in checks])
        frames.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("rows") > 0)


def feed_freshness(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, first and last arrival, latest parseable crash date."""
    frames = [
        df.agg(
            F.lit(table).alias("table_name"),
            _count().alias("rows"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.max(parse_date("crash_date")).alias("last_crash_date"),
        )
        for table, df in raw_tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _tagged_arrivals(raw_tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        df.select(
            F.lit(FEED_NAMES.get(table, table)).alias("feed"),
            parse_date("crash_date").alias("crash_day"),
            utc_date("landed_at").alias("landed_day"),
        )
        for table, df in raw_tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def late_arrival_profile(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed, crash year and lag bucket (days from crash to arrival)."""
    lag = F.datediff("landed_day", "crash_day")
    bucket = (
        F.when(lag < 0, "negative").when(lag <= 14, "0-14").when(lag <= 120, "15-120").when(lag <= 364, "121-364").otherwise("365+")
    )
    dated = _tagged_arrivals(raw_tables).where(F.col("crash_day").isNotNull())
    return dated.groupBy("feed", F.year("crash_day").alias("year"), bucket.alias("lag_bucket")).agg(_count().alias("rows"))


def feed_arrival_daily(raw_tables: dict[str, DataFrame], late_after_days: int = 30) -> DataFrame:
    """Rows arriving per feed and day, with the late and undated among them."""
    arrivals = _tagged_arrivals(raw_tables)
    late = F.datediff("landed_day", "crash_day") > late_after_days
    return arrivals.groupBy("feed", "landed_day").agg(
        _count().alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("crash_day").isNull()).alias("undated_rows"),
    )

