"""Week helpers and calendar features. A week runs from Monday to Sunday and is identified by its start date."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing ``day``."""
    return day - timedelta(days=day.weekday())


def list_week_starts(first_week: date, num_weeks: int) -> list[date]:
    """Return the start dates of ``num_weeks`` consecutive weeks, beginning with ``first_week``."""
    return [first_week + timedelta(weeks=offset) for offset in range(num_weeks)]


def week_start(timestamp: str) -> Column:
    """Truncate a local timestamp to the Monday of its week. Casting to a date first avoids time zone conversion."""
    return F.expr(f"trunc(to_date({timestamp}), 'week')")


def weeks_between(start: str, end: str) -> Column:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return F.expr(f"int(datediff({end}, {start}) div 7)")


def in_time_range(timestamp: str, start: date, end: date) -> Column:
    """Check whether a date or timestamp is in ``[start, end)``, in a form that supports predicate pushdown."""
    return F.expr(f"{timestamp} >= DATE '{start}' AND {timestamp} < DATE '{end}'")


def in_weeks_before(week: str, first_week: date, num_weeks: int) -> Column:
    """Check whether a week is one of the ``num_weeks`` calendar weeks before ``first_week``."""
    return in_time_range(week, first_week - timedelta(weeks=num_weeks), first_week)


def holiday_flag(week: str, holidays: Iterable[date]) -> Column:
    """Flag weeks that contain a holiday."""
    holiday_weeks = sorted({f"DATE '{get_week_start(day)}'" for day in holidays})
    return (
        F.expr(f"{week} IN ({', '.join(holiday_weeks)})")
        if holiday_weeks
        else F.lit(False)
    )


def calendar_parts(week: str) -> dict[str, Column]:
    """Return day of month, ISO day of week (Monday is 1), ISO week and month, keyed by feature name."""
    return {
        "day_of_month": F.expr(f"dayofmonth({week})"),
        "day_of_week": F.expr(f"weekday({week}) + 1"),
        "week_of_year": F.expr(f"weekofyear({week})"),
        "month": F.expr(f"month({week})"),
    }
