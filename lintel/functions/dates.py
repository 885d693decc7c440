"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import month, trunc, when, year

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, or return null."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return year(date_col) * 12 + month(date_col)
