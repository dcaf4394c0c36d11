"""Date and time expressions. Timestamps are local wall-clock times, so results don't depend on the session time zone."""

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    dayofweek,
    dayofyear,
    lit,
    month,
    sin,
    trunc,
    weekday,
    when,
    year,
)

from curbcast.settings import ANALYSIS_WINDOW, SNOW_SEASON_MONTHS, TEST_YEAR

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")


def day_of(time: str) -> Column:
    return col(time).cast("date")


def month_start(time: str) -> Column:
    return trunc(day_of(time), "month")


def year_month_key(time: Column | str) -> Column:
    """Return the month as a yyyyMM integer, e.g. 202403. Used as the partition key of stored tables."""
    return year(time) * 100 + month(time)


def sunday_first_weekday(time: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(time) - 1


def midnight(day: date | str) -> Column:
    return lit(str(day)).cast("timestamp_ntz")


def interval_to_hours(duration: Column) -> Column:
    """Convert the interval between two wall-clock timestamps to fractional hours.

    Subtracting timestamps ignores daylight saving, whereas `timestampdiff` would apply the session time zone.
    """
    return duration.cast("decimal(18, 6)").cast("double") / 3600


def in_snow_season(date_col: str) -> Column:
    return month(date_col).isin(*SNOW_SEASON_MONTHS)


def split_name_for_year(year_col: str, test_year: Column | int = TEST_YEAR) -> Column:
    """Return the year's chronological split (train, validation or test), or null after the test year."""
    years_before = test_year - col(year_col)
    return (
        when(years_before > 1, TRAIN)
        .when(years_before == 1, VALIDATION)
        .when(years_before == 0, TEST)
    )


def in_split(*names: str) -> Column:
    return col("split_name").isin(*names)


def calendar_features(date_col: str) -> dict[str, Column]:
    """Build calendar features for a date column. `day_of_week` runs from 0 (Monday) to 6 (Sunday)."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day_of_week": weekday(date_col),
        "day_of_year": dayofyear(date_col),
        "weekend": (weekday(date_col) >= 5).cast("int"),
        "snow_season": in_snow_season(date_col),
    }


def seasonal_features(date_col: str) -> dict[str, Column]:
    """Build cyclical sine/cosine encodings, which keep December adjacent to January, and a linear yearly trend."""
    month_angle = math.tau * month(date_col) / 12
    day_angle = math.tau * dayofyear(date_col) / 365.25
    return {
        "month_sin": sin(month_angle),
        "month_cos": cos(month_angle),
        "doy_sin": sin(day_angle),
        "doy_cos": cos(day_angle),
        "trend": year(date_col) - ANALYSIS_WINDOW.first.year,
    }
