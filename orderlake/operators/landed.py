"""Parse and validate raw JSON order exports, with one row per line of a landed file."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json_values
from orderlake.functions.columns import evaluate_once, concat_matching_names
from orderlake.functions.json_values import (
    STRING,
    TEXT,
    try_parse_integer,
    try_parse_number,
)
from orderlake.functions.times import parse_instant
from orderlake.operators.keys import latest_per_key
from orderlake.operators.quality import build_order_checks
from orderlake.operators.skew import join_lookup
from orderlake.schemas import ORDER_COLUMNS, SILVER_ORDERS
from orderlake.session import materialize

LINE_KEY = ("file_name", "line_no")
ACCEPTED_SCHEMA = f"file_name string, line_no bigint, {SILVER_ORDERS}"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, order_id bigint, reasons string, json_line string"

# Numbers may be quoted or unquoted, so they are first read as text.
ORDER_FIELDS = {
    "order_id": TEXT,
    "customer_name": STRING,
    "product_name": STRING,
    "quantity": TEXT,
    "price": TEXT,
    "order_date": TEXT,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add the six order columns with silver types, in batch or streaming.

    A missing or unparseable field becomes null without affecting other fields. ``is_corrupt`` flags
    lines that are not JSON objects. ``has_order_date`` flags lines with a date, parseable or not.
    """
    fields = F.col("fields")
    parsed = json_values.with_json_object(
        lines, "fields", F.col("json_line"), ORDER_FIELDS
    )
    typed_cols = {"is_corrupt": fields.isNull(), **cast_order_fields(fields)}
    return parsed.withColumns(typed_cols).drop("fields")


def cast_order_fields(fields: Column | Mapping[str, Column]) -> dict[str, Column]:
    """Cast the raw `ORDER_FIELDS` to typed order columns and derive ``has_order_date``."""
    return {
        "order_id": try_parse_integer(fields["order_id"]),
        "customer_name": fields["customer_name"],
        "product_name": fields["product_name"],
        "quantity": try_parse_integer(fields["quantity"]).try_cast("int"),
        "price": try_parse_number(fields["price"]),
        "order_date": parse_instant(fields["order_date"]),
        "has_order_date": fields["order_date"].isNotNull(),
    }


def keep_raw_text_where(typed: DataFrame, condition: Column) -> DataFrame:
    """Set ``json_line`` to null unless ``condition`` holds, since raw text dominates row size."""
    return typed.withColumn("json_line", F.when(condition, F.col("json_line")))


def select_parsed_orders(typed: DataFrame) -> DataFrame:
    """Return non-corrupt lines as silver rows with their file name and line number."""
    return typed.filter(~F.col("is_corrupt")).select(*LINE_KEY, *ORDER_COLUMNS)


def last_lines(typed: DataFrame) -> DataFrame:
    """Return the latest landed line per order ID, breaking ties by file name and line number."""
    lines = typed.select(*ORDER_COLUMNS, *LINE_KEY, "landed_at")
    return latest_per_key(lines, ["order_id"], ["landed_at", *LINE_KEY])


def rule_violations() -> Column:
    """Return the order rules a parsed line violates, ``corrupt`` if corrupt, or null if valid."""
    violations = concat_matching_names(
        {name: rule.is_broken for name, rule in build_order_checks().items()}
    )
    return F.when(F.col("is_corrupt"), "corrupt").otherwise(violations)


def validate_lines(typed: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each line's rule violations, or null if it is valid.

    The raw text is kept only for invalid lines.
    """
    reasons = evaluate_once(rule_violations()).alias("reasons")
    validated = typed.select(*LINE_KEY, *ORDER_COLUMNS, reasons, "json_line")
    return keep_raw_text_where(validated, F.col("reasons").isNotNull())


def select_accepted_orders(validated: DataFrame) -> DataFrame:
    """Return the valid lines from `validate_lines`, in `ACCEPTED_SCHEMA`."""
    return validated.filter(F.col("reasons").isNull()).select(*LINE_KEY, *ORDER_COLUMNS)


def select_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the invalid lines from `validate_lines`, in `QUARANTINE_SCHEMA`."""
    invalid = validated.filter(F.col("reasons").isNotNull())
    return invalid.select(*LINE_KEY, "order_id", "reasons", "json_line")


def get_line_outcomes(accepted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Union accepted and quarantined lines, with an ``accepted`` flag and any rejection reasons."""
    id_cols = [*LINE_KEY, "order_id"]
    return accepted.select(*id_cols, F.lit(True).alias("accepted")).unionByName(
        quarantined.select(*id_cols, F.lit(False).alias("accepted"), "reasons"),
        allowMissingColumns=True,
    )


def count_outcomes_by_file(outcomes: DataFrame) -> DataFrame:
    """Count the accepted and quarantined lines from `get_line_outcomes` per file."""
    is_accepted = F.col("accepted")
    return outcomes.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_accepted).alias("accepted_lines"),
        F.count_if(~is_accepted).alias("quarantined_lines"),
        F.bool_and(is_accepted).alias("is_clean"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that are line-for-line duplicates of a previously landed file.

    A file's fingerprint combines 128-bit hashes of its lines, so files never need reassembling.
    The original is the file that landed first, with ties broken by the lowest file name.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "json_line")) for salt in (0, 1)
    ]
    files = materialize(
        lines.groupBy("file_name").agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("line_count"),
            F.concat_ws(" ", F.count("*"), *hashes).alias("fingerprint"),
        )
    )
    first_file = F.min(F.struct("landed_at", "file_name"))["file_name"].alias(
        "original_file_name"
    )
    fingerprint_groups = files.groupBy("fingerprint").agg(
        first_file, F.count("*").alias("files")
    )
    originals = materialize(fingerprint_groups.filter(F.col("files") > 1))
    return (
        join_lookup(files, originals, "fingerprint", "file_name")
        .filter(F.col("file_name") != F.col("original_file_name"))
        .select("file_name", "landed_at", "line_count", "original_file_name")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile each observed top-level key and JSON type, with counts and first/last seen times."""
    parsed = json_values.with_json_entries(lines, "fields", F.col("json_line"))
    entries = parsed.select("file_name", "landed_at", F.explode("fields"))
    profile = entries.groupBy(
        F.col("key").alias("field_name"),
        json_values.json_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return profile.withColumn("is_known", F.col("field_name").isin(*ORDER_COLUMNS))
