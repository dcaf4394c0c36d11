"""Schemas and readers for the input tables at `<data_dir>/<name>.parquet`, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.sources.files import HadoopDirectory

REQUEST_TIMESTAMP_COLUMNS = ("requested_date", "updated_date", "closed_date")
REQUEST_STRING_COLUMNS = (
    "status_description",
    "source",
    "service_name",
    "agency_responsible",
    "location_type",
    "comm_code",
    "comm_name",
)
REQUEST_COLUMNS = ("request_id", *REQUEST_TIMESTAMP_COLUMNS, *REQUEST_STRING_COLUMNS)
REQUEST_SCHEMA = ", ".join(
    [
        "request_id bigint",
        *(f"{name} timestamp_ntz" for name in REQUEST_TIMESTAMP_COLUMNS),
        *(f"{name} string" for name in REQUEST_STRING_COLUMNS),
    ]
)

# Daily measures, named as in the weather archive.
CONTINUOUS_MEASURE_COLUMNS = (
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "apparent_temperature_min",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
)
MEASURE_COLUMNS = ("weather_code", *CONTINUOUS_MEASURE_COLUMNS)
MEASURE_SCHEMA = ", ".join(
    ["weather_code int", *(f"{name} double" for name in CONTINUOUS_MEASURE_COLUMNS)]
)

SCHEMAS = {
    "service_requests": REQUEST_SCHEMA,
    "request_updates": f"update_id bigint, {REQUEST_SCHEMA}",
    "request_pages": "page_id bigint, page_offset bigint, fetched_at timestamp_ntz, body string",
    "snow_services": "service_name string",
    "weather_daily": f"time date, {MEASURE_SCHEMA}",
    "weather_responses": "response_id bigint, site_id bigint, fetched_at timestamp_ntz, body string",
    "communities": "comm_code string, site_id bigint, label_a int, label_b int",
    "risk_scores": (
        "score_id bigint, question string, model_name string, split_name string, "
        "scored_at timestamp_ntz, y int, score double, weight double"
    ),
    "count_forecasts": (
        "forecast_id bigint, model_name string, area_id bigint, forecast_date date, y double, prediction double"
    ),
}

# By default a file stream skips files over a week older than the newest one, which would drop backfilled files.
UNLIMITED_FILE_AGE = "3650000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the table as a stream that picks up new files regardless of their modification time."""
    if not HadoopDirectory(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    # The file source rejects a plain path to a single file, but accepts a glob matching a file or a directory.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(pattern)
