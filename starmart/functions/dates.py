"""Date expressions that are independent of the session time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit, weekday, year

# Month and day names in Brazilian Portuguese, starting with January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
DAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal; a plain `lit` would apply the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_name(month: Column) -> Column:
    """Return the month name for a 1-based month number."""
    return element_at(lit(list(MONTH_NAMES)), month)


def day_name(date_col: Column) -> Column:
    """Return the day-of-week name for a date."""
    return element_at(lit(list(DAY_NAMES)), weekday(date_col) + 1)


def is_weekend(date_col: Column) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5


def year_and_month(date_col: str = "order_date") -> list[Column]:
    """Return `year` and `month` columns for use as grouping keys."""
    return [year(date_col).alias("year"), F.month(date_col).alias("month")]
