"""Import pre-aggregated extracts for cities whose data portal provides counts but not individual requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from curbcast.plans.ingest.extracts import ExtractSpec
from curbcast.sources.published import STANDARD_CSV_OPTIONS, CorruptTableError

# Portals keep the source column name when they aggregate by day.
PORTAL_COLUMN_MAPPING = {"requested_date": "request_day"}
COUNT_COLUMNS = ("request_count", "n", "quick")


def import_extract(
    spark: SparkSession, csv_path: str, extract: ExtractSpec, extract_dir: str
) -> DataFrame:
    """Publish plain CSV files as the given extract and return the published data.

    Columns are matched by header name, empty values become null, and counts with the same group key are summed.
    A missing column or an unparseable value fails the import and leaves the existing extract unchanged.
    """
    raw_df = spark.read.options(
        **STANDARD_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(csv_path)
    raw_df = raw_df.withColumnsRenamed(PORTAL_COLUMN_MAPPING)
    schema = extract.table(spark, extract_dir).schema
    if missing_cols := [name for name in schema.names if name not in raw_df.columns]:
        raise CorruptTableError(
            f"{csv_path} lacks the columns {', '.join(missing_cols)}"
        )

    typed_cols = []
    for field in schema:
        raw_value = col(field.name)
        cast_value = col(field.name).try_cast(field.dataType)
        cast_error = raise_error(concat(lit(f"Unreadable {field.name}: "), raw_value))
        typed_cols.append(
            when(raw_value.isNotNull(), coalesce(cast_value, cast_error)).alias(
                field.name
            )
        )
    df = raw_df.select(typed_cols)
    if count_cols := [name for name in schema.names if name in COUNT_COLUMNS]:
        df = df.groupBy(df.drop(*count_cols).columns).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    extract.renew(df, extract_dir)
    return extract.read(spark, extract_dir)
