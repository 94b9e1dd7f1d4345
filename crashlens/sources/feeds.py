"""Feed specs and typed projections of the raw crash, vehicle and person feeds.

A raw feed row has every field as text (ids and ``landed_at`` excepted).
A :class:`FeedSpec` states which raw column feeds which typed column and how
it is parsed.  :func:`typed_feed` applies a spec as one ``select`` of
built-in expressions plus a year filter, so Catalyst prunes every raw column
the caller does not use and the parsing runs inside the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import na_to_null, parse_date, parse_double, parse_int, parse_time

# Kinds of typed columns.
ID, DATE, TIME, TEXT, INT, DOUBLE = "id", "date", "time", "text", "int", "double"

DEFAULT_YEARS = tuple(range(2012, 2024))


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed becomes a typed table."""

    name: str  # typed table name: crashes, vehicles, persons
    code: str  # request code: C, V, P
    raw_table: str  # raw table name
    columns: tuple[tuple[str, str, str], ...]  # (typed name, raw name, kind)
    id_column: str

    @property
    def raw_columns(self) -> list[str]:
        return [raw for _, raw, _ in self.columns]

    @property
    def typed_columns(self) -> list[str]:
        return [name for name, _, _ in self.columns] + ["year"]

    def ddl(self) -> str:
        types = {ID: "bigint", DATE: "date", TIME: "string", TEXT: "string", INT: "int", DOUBLE: "double"}
        return ", ".join(f"{n} {types[k]}" for n, _, k in self.columns) + ", year int"


CRASHES = FeedSpec(
    name="crashes",
    code="C",
    raw_table="crash_reports",
    id_column="collision_id",
    columns=(
        ("collision_id", "collision_id", ID),
        ("crash_date", "crash_date", DATE),
        ("crash_time", "crash_time", TIME),
        ("borough", "borough", TEXT),
        ("injured", "number_of_persons_injured", INT),
        ("killed", "number_of_persons_killed", INT),
        ("vhc_1_code", "vehicle_type_code_1", TEXT),
        ("contr_f_vhc_1", "contributing_factor_vehicle_1", TEXT),
        ("vhc_2_code", "vehicle_type_code_2", TEXT),
        ("contr_f_vhc_2", "contributing_factor_vehicle_2", TEXT),
        ("vhc_3_code", "vehicle_type_code_3", TEXT),
        ("contr_f_vhc_3", "contributing_factor_vehicle_3", TEXT),
        ("vhc_4_code", "vehicle_type_code_4", TEXT),
        ("contr_f_vhc_4", "contributing_factor_vehicle_4", TEXT),
        ("latitude", "latitude", DOUBLE),
        ("longitude", "longitude", DOUBLE),
        ("on_street_name", "on_street_name", TEXT),
        ("cross_street_name", "cross_street_name", TEXT),
    ),
)

VEHICLES = FeedSpec(
    name="vehicles",
    code="V",
    raw_table="vehicle_reports",
    id_column="unique_id",
    columns=(
        ("unique_id", "unique_id", ID),
        ("collision_id", "collision_id", ID),
        ("crash_date", "crash_date", DATE),
        ("crash_time", "crash_time", TIME),
        ("vhc_type", "vehicle_type", TEXT),
        ("vhc_dmg", "vehicle_damage", TEXT),
        ("dr_sex", "driver_sex", TEXT),
        ("dr_lic_status", "driver_license_status", TEXT),
        ("vhc_year", "vehicle_year", INT),
        ("vhc_occupants", "vehicle_occupants", INT),
        ("state_reg", "state_registration", TEXT),
        ("contr_f", "contributing_factor_1", TEXT),
    ),
)

PERSONS = FeedSpec(
    name="persons",
    code="P",
    raw_table="person_reports",
    id_column="unique_id",
    columns=(
        ("unique_id", "unique_id", ID),
        ("collision_id", "collision_id", ID),
        ("crash_date", "crash_date", DATE),
        ("crash_time", "crash_time", TIME),
        ("ejection", "ejection", TEXT),
        ("body_inj", "bodily_injury", TEXT),
        ("person_inj", "person_injury", TEXT),
        ("pos_in_vhc", "position_in_vehicle", TEXT),
        ("safety_equip", "safety_equipment", TEXT),
        ("person_type", "person_type", TEXT),
        ("age", "person_age", INT),
        ("sex", "person_sex", TEXT),
        ("emot_status", "emotional_status", TEXT),
        ("contr_f", "contributing_factor_1", TEXT),
    ),
)

FEEDS = {spec.name: spec for spec in (CRASHES, VEHICLES, PERSONS)}
FEEDS_BY_CODE = {spec.code: spec for spec in (CRASHES, VEHICLES, PERSONS)}


def typed_expression(raw: str, kind: str, name: str) -> Column:
    c = F.col(raw)
    if kind == ID:
        return c.cast("bigint")
    if kind == DATE:
        return parse_date(c)
    if kind == TIME:
        return parse_time(c)
    if kind == INT:
        return parse_int(c, name)
    if kind == DOUBLE:
        return parse_double(c)
    return na_to_null(c)


def check_required_columns(raw: DataFrame, spec: FeedSpec) -> None:
    """Fail, before anything is written, when the raw feed lacks a column of the spec."""
    missing = [c for c in spec.raw_columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{spec.raw_table} lacks required columns: {', '.join(missing)}")


def normalize_years(years: Iterable[int] | None) -> list[int]:
    """Requested years, each once, in ascending order."""
    if years is None:
        return list(DEFAULT_YEARS)
    return sorted({int(y) for y in years})


def typed_feed(
    raw: DataFrame, spec: FeedSpec, years: Iterable[int] | None = DEFAULT_YEARS, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Typed rows of a raw feed whose crash date parses to a year in ``years``.

    Repeated rows and revisions are kept; undated rows are dropped; a bad
    time becomes NULL; junk integer text fails the job.  ``years=None``
    keeps every dated row.  ``extra`` adds columns computed from the raw row.
    """
    check_required_columns(raw, spec)
    year = F.year(parse_date(F.col("crash_date")))
    cols = [typed_expression(r, k, n).alias(n) for n, r, k in spec.columns]
    more = [c.alias(n) for n, c in (extra or {}).items()]
    out = raw.select(*cols, year.alias("year"), *more)
    if years is None:
        return out.where(F.col("year").isNotNull())
    return out.where(F.col("year").isin(normalize_years(years)))
