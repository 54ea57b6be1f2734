"""Size and time unit conversions for reports. MB and GB are binary units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesounder.functions.columns import ColumnLike, as_column

MB = 2**20
GB = 2**30
MILLION = 10**6
MICROS_PER_MINUTE = 60 * 10**6
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_WIDE_INTEGER_TYPE = "decimal(20,0)"


def convert_units(
    amount: ColumnLike, unit: int, places: int, per: ColumnLike | None = None
) -> Column:
    """Return ``amount / unit / per`` rounded half up, or null if an input is null or ``per`` is 0.

    Uses integer arithmetic because floating-point error can round ties the wrong way.
    Amounts must not be negative.
    """
    count = F.lit(1) if per is None else F.nullif(as_column(per), F.lit(0))
    divisor = count.cast(_WIDE_INTEGER_TYPE) * unit
    scaled = as_column(amount).cast(_WIDE_INTEGER_TYPE) * 10**places
    return F.call_function("div", scaled * 2 + divisor, divisor * 2) / 10**places


def gigabytes(size_bytes: ColumnLike) -> Column:
    """Convert bytes to GB, rounded to 3 decimal places."""
    return convert_units(size_bytes, GB, 3)


def bytes_to_mb(size_bytes: ColumnLike) -> Column:
    """Convert bytes to MB, rounded to 2 decimal places."""
    return convert_units(size_bytes, MB, 2)


def average_file_mb(
    size_bytes: ColumnLike, file_count: ColumnLike, places: int = 2
) -> Column:
    """Return the mean file size in MB, or null if there are no files."""
    return convert_units(size_bytes, MB, places, per=file_count)


def millions(rows: ColumnLike) -> Column:
    """Convert a row count to millions, rounded to 2 decimal places."""
    return convert_units(rows, MILLION, 2)


def power_of_two(exponent: Column) -> Column:
    """Return 2 raised to the given power as an exact bigint."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent.cast("int"))


def power_of_two_floor(value: ColumnLike) -> Column:
    """Round down to a power of two, or return 0 for 0. Avoids the floating-point error of a logarithm."""
    return F.when(as_column(value) == 0, 0).otherwise(
        power_of_two(F.length(F.bin(value)) - 1)
    )


def integer_divide(value: ColumnLike, divisor: int) -> Column:
    """Divide and discard the remainder. Exact for any bigint."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the time between two timestamps in fractional 24-hour days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_DAY


def time_bucket(instant: ColumnLike, bucket_micros: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    micros = F.unix_micros(instant)
    return integer_divide(micros - F.pmod(micros, F.lit(bucket_micros)), bucket_micros)


def utc_date(instant: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))
