"""Date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.columns import ColumnOrName, as_column

_HOUR_MICROS = 3_600_000_000


def to_epoch_month(date: ColumnOrName) -> Column:
    """Return months since January 1970, so month differences can be computed by subtraction."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def epoch_month_to_date(epoch_month: ColumnOrName) -> Column:
    """Convert a `to_epoch_month` value to the first day of that month."""
    return F.add_months(F.date_from_unix_date(F.lit(0)), as_column(epoch_month))


def truncate_to_utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_MICROS)))


def more_than_hours_apart(start: ColumnOrName, end: ColumnOrName, hours: int) -> Column:
    return F.unix_micros(end) - F.unix_micros(start) > hours * _HOUR_MICROS
