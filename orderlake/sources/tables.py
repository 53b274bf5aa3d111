"""Helpers to read, append to and overwrite plain tables, in full or by partition."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.errors import LocationError
from orderlake.functions.columns import nested_literal
from orderlake.session import cached, get_shuffle_partitions
from orderlake.sources import files


def read_table(
    spark: SparkSession,
    location: str,
    schema: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Read a table, raising an error if the location is missing or unreadable."""
    return spark.read.load(location, format=table_format, schema=schema)


def read_if_present(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    empty_df = create_small_dataframe(spark, [], schema)
    if not files.exists(spark, location):
        return empty_df
    return read_table(spark, location, schema).select(*empty_df.columns)


def read_landed_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of the export files."""
    return read_table(spark, location, schemas.LANDED_LINES)


def read_requests(spark: SparkSession, location: str) -> DataFrame:
    """Read the log of scoring requests."""
    return read_table(spark, location, schemas.SCORE_REQUESTS)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few summary rows, such as model coefficients."""
    literal = nested_literal(list(rows), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(literal)).limit(len(rows))


def replace_table(
    df: DataFrame, location: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite a table's data and schema, and return the table read back from storage."""
    if table_format != "delta":
        require_safe_overwrite(df.sparkSession, location)
    df.write.save(
        location, format=table_format, mode="overwrite", overwriteSchema="true"
    )
    # Table formats track their own schema. For Parquet, pass it to avoid reading a file footer.
    schema = df.schema.toDDL() if table_format == "parquet" else None
    return read_table(df.sparkSession, location, schema, table_format)


def replace_and_count(
    df: DataFrame, location: str, table_format: str = "parquet"
) -> int:
    """Like `replace_table`, but return the row count observed during the write."""
    observation = Observation()
    replace_table(
        df.observe(observation, F.count("*").alias("rows")), location, table_format
    )
    return observation.get["rows"]


def append_and_count(df: DataFrame, location: str) -> int:
    """Append rows to a Parquet table and return the row count observed during the write."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(
        location, mode="append"
    )
    return observation.get["rows"]


def append_idempotent(df: DataFrame, location: str, label: str) -> None:
    """Append rows to a Parquet table, unless a write with the same label has already completed."""
    partition_path = f"{location}/delivery={label}"
    if not files.exists(df.sparkSession, f"{partition_path}/_SUCCESS"):
        df.write.parquet(partition_path, mode="overwrite")


def overwrite_day_partitions(
    df: DataFrame,
    location: str,
    day_column: str,
    sort_by: str,
    days: Sequence[date | None] = (),
) -> DataFrame:
    """Write a table partitioned by ``day_column``, and return the full table read from storage.

    If ``days`` is given, only those partitions are overwritten; None selects the null partition.
    A listed day with no rows in ``df`` is emptied. Without ``days`` the whole table is overwritten.
    """
    spark = df.sparkSession
    require_safe_overwrite(spark, location, f"{day_column}=")

    def write_partitions(output_df: DataFrame, overwrite_mode: str) -> None:
        # Range partitioning yields few files per day while spreading large days over many tasks.
        partitioned_df = output_df.repartitionByRange(
            get_shuffle_partitions(spark), day_column, sort_by
        )
        writer = partitioned_df.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(location, mode="overwrite", partitionBy=day_column)

    if not days:
        write_partitions(df, "static")
    else:
        non_null_days = [day for day in days if day]
        is_selected = F.col(day_column).isin(non_null_days) | (
            F.col(day_column).isNull() & F.lit(None in days)
        )
        with cached(df.filter(is_selected)) as selected_df:
            write_partitions(selected_df, "dynamic")
            written_days = {
                row[day_column]
                for row in selected_df.select(day_column).distinct().collect()
            }
        for day in set(days) - written_days:
            partition_path = (
                f"{location}/{day_column}={day or '__HIVE_DEFAULT_PARTITION__'}"
            )
            df.drop(day_column).limit(0).write.parquet(partition_path, mode="overwrite")
    return read_table(spark, location, df.schema.toDDL()).select(*df.columns)


def require_safe_overwrite(
    spark: SparkSession, location: str, prefix: str = "part-"
) -> None:
    """Raise if ``location`` contains unrelated files, which Spark would delete on overwrite."""
    names = files.list_names(spark, location, "[!._]*")
    if files.is_file(spark, location) or not all(
        name.startswith(prefix) for name in names
    ):
        raise LocationError(
            f"{location} holds something other than the table to be replaced."
        )
