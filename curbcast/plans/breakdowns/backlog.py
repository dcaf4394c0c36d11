"""Backlog size and survival analysis of open requests. Both jobs use requests with a valid status, of any date.

A request whose closing date precedes its request date is treated as closed on the request date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    desc,
    greatest,
    lit,
    posexplode,
    product,
    unix_date,
    when,
)

from curbcast.functions.dates import day_of
from curbcast.functions.numeric import sum_if
from curbcast.functions.requests import has_valid_status, or_missing
from curbcast.session import materialize
from curbcast.sources.tables import REQUEST_TIMESTAMP_COLUMNS


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Count requests `opened` and `closed`, and the end-of-day `backlog`, per agency and day with activity."""
    events = posexplode(array("request_day", "closing_day")).alias(
        "is_closing", "activity_day"
    )
    cumulative_window = Window.partitionBy("agency_responsible").orderBy("activity_day")
    return (
        _with_lifetime_columns(requests)
        .select(or_missing("agency_responsible"), events)
        .dropna()
        .groupBy("agency_responsible", "activity_day")
        .agg(
            F.sum(1 - col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def survival_curves(requests: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of requests still open, per service and age at closure.

    Using only closed requests underestimates closure times, because the slowest have not closed yet. Open
    requests are therefore right-censored: they stay `at_risk` through the latest date in the data.
    """
    is_open = col("closing_day").isNull()
    cohorts = materialize(
        _with_lifetime_columns(requests)
        .groupBy(
            or_missing("service_name"),
            datediff("closing_day", "request_day").alias("days_to_close"),
            when(is_open, col("request_day")).alias("open_since"),
        )
        .agg(
            count("*").alias("requests"),
            F.max(greatest(*map(day_of, REQUEST_TIMESTAMP_COLUMNS))).alias(
                "last_mention"
            ),
        )
    )
    censoring_date = date_from_unix_date(
        lit(cohorts.agg(unix_date(F.max("last_mention"))).first()[0])
    )
    age_days = coalesce("days_to_close", datediff(censoring_date, "open_since"))
    age_window = Window.partitionBy("service_name").orderBy("days_open")
    return (
        cohorts.groupBy("service_name", age_days.alias("days_open"))
        .agg(
            F.sum("requests").alias("leaving"),
            sum_if(col("open_since").isNull(), "requests").alias("closed"),
        )
        .withColumn(
            "at_risk", F.sum("leaving").over(age_window.orderBy(desc("days_open")))
        )
        .filter(col("closed") > 0)
        .withColumn(
            "open_share", product(1 - col("closed") / col("at_risk")).over(age_window)
        )
        .select("service_name", "days_open", "at_risk", "closed", "open_share")
    )


def _with_lifetime_columns(requests: DataFrame) -> DataFrame:
    request_day = day_of("requested_date")
    closed_day = day_of("closed_date")
    date_columns = {
        "request_day": request_day,
        "closing_day": when(closed_day.isNotNull(), greatest(request_day, closed_day)),
    }
    return requests.filter(has_valid_status()).withColumns(date_columns)
