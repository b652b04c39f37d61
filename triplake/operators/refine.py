"""Row-local trip and lookup operators: `DataFrame -> DataFrame`.

None of these shuffles. Chained together they collapse into one projection
and one filter that Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import col_ci, guarded_ratio, minutes_between, part_at
from triplake.schemas import RULE_NAMES, UNUSED_TRIP_COLUMNS, VALIDITY_COLUMNS

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, matching old names case-insensitively.

    A name the input lacks is ignored, so the step is safe on any lookup.
    """
    resolved = {}
    for old, new in mapping.items():
        stored = col_ci(df, old)
        if stored is not None:
            resolved[stored] = new
    return df.withColumnsRenamed(resolved) if resolved else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by case-insensitive name, ignoring names that are absent."""
    present = [s for s in (col_ci(df, n) for n in names) if s is not None]
    return df.drop(*present) if present else df


def drop_unused_trip_columns(df: DataFrame) -> DataFrame:
    """Remove store_and_fwd_flag, airport_fee and ehail_fee where present."""
    return drop_columns(df, UNUSED_TRIP_COLUMNS)


def positive(column: str) -> Column:
    """`column > 0`; NULL is not positive, NaN is (Spark orders NaN above all)."""
    return F.col(column) > 0


def validity_condition(columns: Sequence[str] = VALIDITY_COLUMNS) -> Column:
    """True only when every column is present and above zero."""
    cond = positive(columns[0])
    for c in columns[1:]:
        cond = cond & positive(c)
    # A NULL operand makes the conjunction NULL, which `where` treats as false.
    return F.coalesce(cond, F.lit(False))


def keep_positive(df: DataFrame, columns: Sequence[str] = VALIDITY_COLUMNS) -> DataFrame:
    """Keep rows whose columns are all > 0; NULL, zero and negatives fail.

    Written as a plain conjunction so the comparisons, with inferred
    `IsNotNull`, reach the Parquet reader as pushed filters.
    """
    cond = positive(columns[0])
    for c in columns[1:]:
        cond = cond & positive(c)
    return df.where(cond)


def broken_rules(columns: Sequence[str] = VALIDITY_COLUMNS) -> Column:
    """Array of rule names a row breaks, in rule order (empty when valid)."""
    names = [
        F.when(~F.coalesce(positive(c), F.lit(False)), F.lit(RULE_NAMES.get(c, c)))
        for c in columns
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def rejected_rows(df: DataFrame, columns: Sequence[str] = VALIDITY_COLUMNS) -> DataFrame:
    """Rows the validity filter removes, with a `reasons` array of broken rules.

    The predicate is the exact complement of `keep_positive`, so the two
    outputs partition the input.
    """
    cond = positive(columns[0])
    for c in columns[1:]:
        cond = cond & positive(c)
    return df.where(~F.coalesce(cond, F.lit(False))).withColumn(
        "reasons", broken_rules(columns)
    )


def split_into(
    df: DataFrame, column: str, separator: str, names: Sequence[str]
) -> DataFrame:
    """Append one column per name holding that part of `column` split at `separator`."""
    source = col_ci(df, column) or column
    return df.withColumns({n: part_at(source, separator, i) for i, n in enumerate(names)})


def add_zone_parts(df: DataFrame) -> DataFrame:
    """zone1 and zone2: the first two '/'-separated parts of the zone name."""
    return split_into(df, "zone", "/", ["zone1", "zone2"])


def add_calendar(
    df: DataFrame,
    ts_column: str = PICKUP,
    date_name: str = "trip_pickup_date",
    month_name: str = "trip_month",
    year_name: str = "trip_year",
) -> DataFrame:
    """Calendar date, month and year of a timestamp, in the session time zone.

    Existing columns of the same names are replaced in place, so applying the
    operator twice leaves one set of columns.
    """
    ts = F.col(ts_column)
    return df.withColumns(
        {date_name: F.to_date(ts), month_name: F.month(ts), year_name: F.year(ts)}
    )


def add_duration(df: DataFrame, name: str = "trip_duration_mins") -> DataFrame:
    """Trip duration in minutes from whole-second pickup and drop-off times."""
    return df.withColumn(name, minutes_between(PICKUP, DROPOFF))


def add_cost_per_mile(df: DataFrame, name: str = "cost_per_mile") -> DataFrame:
    """total_amount / trip_distance, 0.0 unless the distance is positive."""
    return df.withColumn(name, guarded_ratio("total_amount", "trip_distance"))


def add_tip_percentage(df: DataFrame, name: str = "tip_percentage") -> DataFrame:
    """tip_amount / total_amount * 100, 0.0 unless the total is positive."""
    return df.withColumn(name, guarded_ratio("tip_amount", "total_amount", 100.0))


def refine_trips(df: DataFrame) -> DataFrame:
    """Raw trips to the 24-column silver layout.

    Drop the unused columns, keep valid trips, then append calendar fields,
    duration, cost per mile and tip share. Repeated rows stay: trips carry no
    key, so nothing may be deduplicated.
    """
    return (
        df.transform(drop_unused_trip_columns)
        .transform(keep_positive)
        .transform(add_calendar)
        .transform(add_duration)
        .transform(add_cost_per_mile)
        .transform(add_tip_percentage)
    )


def refine_trip_types(df: DataFrame) -> DataFrame:
    """Trip-type lookup with description renamed trip_description."""
    return rename_columns(df, {"description": "trip_description"})


def refine_zones(df: DataFrame) -> DataFrame:
    """Zone lookup with zone1 and zone2 appended."""
    return add_zone_parts(df)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to `n` rows; with sort keys (NULL first) the rows are fixed.

    Without keys this is Spark's early-stopping limit and any `n` rows may
    come back. With keys it is a distributed top-k, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
