"""Calendar attributes and month arithmetic. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, lit, month, sequence, year

_MONTH_NAMES = "January February March April May June July August September October November December"

# Date dimension columns, in order, as SQL expressions over `date_key`.
CALENDAR_ATTRIBUTES = {
    "date_key": "date_key",
    "date": "date_key",
    "annee": "bigint(year(date_key))",
    "trimestre": "bigint(quarter(date_key))",
    "mois": "bigint(month(date_key))",
    "nom_mois": f"element_at(split('{_MONTH_NAMES}', ' '), month(date_key))",
    "jour_du_mois": "bigint(day(date_key))",
    "jour_semaine": "bigint(dayofweek(date_key) - 1)",
    "est_week_end": "dayofweek(date_key) IN (1, 7)",
    "annee_mois": "year(date_key) * 100 + month(date_key)",
    "annee_trimestre": "concat(year(date_key), '-T', quarter(date_key))",
}


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / 86400)))"
    )


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def year_month(month_number_col: str) -> Column:
    """Convert a `month_number` to year * 100 + month."""
    return expr(
        f"int(`{month_number_col}` div 12 * 100 + `{month_number_col}` % 12 + 1)"
    )


def month_numbers_for_years(years: range) -> range:
    """Return the `month_number` of every month in `years`."""
    return range(years.start * 12, years.stop * 12)


def explode_periods(periods: range) -> Column:
    """Explode each row into one row per year or month number in `periods`."""
    if not periods:
        return explode(array().cast("array<int>"))
    return explode(sequence(lit(periods[0]), lit(periods[-1]), lit(periods.step)))
