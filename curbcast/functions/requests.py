"""Row-level business rules for service requests, shared by all jobs. String comparisons are always exact."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, when

from curbcast.functions.dates import day_of, midnight
from curbcast.settings import QUICK_CLOSURE_DAYS, DateRange

# Categorical attributes available at submission time, other than the request's date and location.
CATEGORY_COLUMNS = ("source", "service_name", "agency_responsible", "location_type")

MISSING = "MISSING"

# Statuses the source system uses to mark a request as invalid.
DUPLICATE_PREFIX = "Duplicate"
DELETED_STATUS = "TO BE DELETED"


def status_exclusion_reason() -> Column:
    """Return the exclusion reason ('no_status', 'duplicate' or 'deleted'), or null if the status is valid."""
    status = col("status_description")
    return (
        when(status.isNull(), "no_status")
        .when(status.startswith(DUPLICATE_PREFIX), "duplicate")
        .when(status == DELETED_STATUS, "deleted")
    )


def has_valid_status() -> Column:
    """Check that `status_exclusion_reason` is null, in a form that allows predicate pushdown to the file scan."""
    status = col("status_description")
    return (
        status.isNotNull()
        & ~status.startswith(DUPLICATE_PREFIX)
        & (status != DELETED_STATUS)
    )


def requested_within(window: DateRange) -> Column:
    """Check that the request was made between 00:00 on the window's first day and 00:00 on its last, inclusive."""
    return col("requested_date").between(midnight(window.first), midnight(window.last))


def requested_in_years(years: range) -> Column:
    requested_date = col("requested_date")
    return (requested_date >= midnight(f"{years.start}-01-01")) & (
        requested_date < midnight(f"{years.stop}-01-01")
    )


def is_closed_quickly() -> Column:
    """Check that the request closed within `QUICK_CLOSURE_DAYS` calendar days. Negative durations count as quick."""
    days_to_close = datediff(day_of("closed_date"), day_of("requested_date"))
    return col("closed_date").isNotNull() & (days_to_close <= QUICK_CLOSURE_DAYS)


def or_missing(category: str) -> Column:
    """Fill nulls in a categorical column with `MISSING`, keeping the column name."""
    return coalesce(category, lit(MISSING)).alias(category)
