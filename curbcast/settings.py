"""Date ranges and the random seed used by the studies."""

from datetime import date
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive range of calendar dates."""

    first: date
    last: date

    @property
    def years(self) -> range:
        return range(self.first.year, self.last.year + 1)

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1


ANALYSIS_WINDOW = DateRange(date(2018, 1, 1), date(2025, 12, 31))
CLOSURE_WINDOW = DateRange(date(2021, 1, 1), date(2025, 12, 31))
PROFILE_YEARS = range(2021, 2026)

# Chronological split: train on the early years, validate on the next year and test on the last.
TEST_YEAR = 2025
LAST_TRAINING_YEAR = TEST_YEAR - 2
TRAINING_WINDOW = DateRange(ANALYSIS_WINDOW.first, date(LAST_TRAINING_YEAR, 12, 31))
TEST_WINDOW = DateRange(date(TEST_YEAR, 1, 1), date(TEST_YEAR, 12, 31))

SNOW_SEASON_MONTHS = (1, 2, 3, 4, 10, 11, 12)

# A request counts as a quick closure if it is closed at most this many calendar days after creation.
QUICK_CLOSURE_DAYS = 7

SEED = 20260831
