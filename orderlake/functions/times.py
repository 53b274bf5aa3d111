"""UTC date and timestamp helpers, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})"


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_epoch_micros(moment: datetime) -> int:
    """Convert ``moment`` to microseconds since the Unix epoch."""
    return (as_utc(moment) - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Inverse of `to_epoch_micros`."""
    return EPOCH + timedelta(microseconds=micros)


def format_path_timestamp(moment: datetime) -> str:
    """Format ``moment`` as a sortable, path-safe UTC timestamp with second precision."""
    return f"{as_utc(moment):%Y%m%dT%H%M%SZ}"


def instant(moment: datetime | None) -> Column:
    """Return ``moment`` as a timestamp literal."""
    micros = None if moment is None else to_epoch_micros(moment)
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def try_timestamp_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    min_ms, max_ms = (
        to_epoch_micros(bound) // 1_000 for bound in (datetime.min, datetime.max)
    )
    return F.timestamp_millis(F.when(millis.between(min_ms, max_ms), millis))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time and UTC offset. Other formats return null.

    A plain cast would also accept a bare year, a bare time or a time zone name.
    """
    with_zone = (
        F.when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def to_utc_instant(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp, ``timestamp_ntz`` (assumed UTC) or string column to a timestamp."""
    column = F.col(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, TimestampNTZType):
        since_epoch = column - F.lit("1970-01-01").cast("timestamp_ntz")
        return F.timestamp_seconds(since_epoch.cast("decimal(19,6)"))
    return parse_instant(column.cast("string"))


def is_before(df: DataFrame, col_name: str, moment: datetime) -> Column:
    """Check whether a column is before ``moment``, in a form that allows predicate pushdown.

    Accepts any column supported by `to_utc_instant`.
    """
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        naive_utc = as_utc(moment).replace(tzinfo=None).isoformat()
        return F.col(col_name) < F.lit(naive_utc).cast("timestamp_ntz")
    return to_utc_instant(df, col_name) < instant(moment)


def is_within_days(
    df: DataFrame, col_name: str, start_date: date, end_date: date
) -> Column:
    """Like `is_before`, but match UTC dates from ``start_date`` to ``end_date``, inclusive."""
    start, end = (
        datetime.combine(day, time())
        for day in (start_date, end_date + timedelta(days=1))
    )
    return ~is_before(df, col_name, start) & is_before(df, col_name, end)


def to_utc_date(df: DataFrame, col_name: str) -> Column:
    """Return the UTC date of a column supported by `to_utc_instant`."""
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        return F.col(col_name).cast("date")
    epoch_days = F.floor(F.unix_seconds(to_utc_instant(df, col_name)) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def truncate_to_week(df: DataFrame, col_name: str) -> Column:
    """Truncate a column supported by `to_utc_instant` to the Monday that starts its UTC week."""
    return F.trunc(to_utc_date(df, col_name), "week")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(moment)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))
