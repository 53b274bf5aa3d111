"""Data quality checks, evaluated together in a single table scan."""

import html
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.errors import QualityGateError
from orderlake.functions.columns import is_not_positive
from orderlake.functions.money import mean_price

PASS, FAIL = "PASS", "FAIL"
SCHEMA_CHECK = "Schema Check"
REPORT_SCHEMA = (
    "check_no int, check_name string, status string, violations bigint, details string, "
    "rows_checked bigint, rows_skipped bigint, gate_passed boolean"
)

# Required columns and valid mean price range that the gold table must meet before model training.
GOLD_REQUIRED_COLUMNS = ("product_name", "total_quantity", "avg_price")
GOLD_PRICE_RANGE = (0, 100000)

_REPORT_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<title>{title}</title>
<style>td, th {{ padding: .3em 1em }} tr.FAIL {{ background: mistyrose }}</style>
<h1>{title}</h1>
<p>{passed} of {total} checks passed.</p>
<table>
<tr><th>Check</th><th>Status</th><th>Violations</th><th>Details</th></tr>
{lines}
</table>
</html>
"""


@dataclass(frozen=True)
class Check:
    """A data quality expectation for a table.

    The violation count is the number of rows matching ``is_broken`` plus ``schema_violations``.
    ``passed`` and ``failed`` are the result messages; ``{count}`` in ``failed`` is replaced with
    the violation count. The check is skipped if any column in ``needs`` is missing.
    """

    name: str
    is_broken: Column
    needs: Sequence[str] = ()
    passed: str = "Met by every row."
    failed: str = "Rows that break it: {count}."
    schema_violations: int = 0


def find_missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Return the ``required`` columns that are missing from ``df``."""
    return [name for name in required if name not in df.columns]


def check_required_columns(df: DataFrame, required: Sequence[str]) -> Check:
    """Build a check that all ``required`` columns exist. Each missing column is one violation."""
    missing = find_missing_columns(df, required)
    return Check(
        SCHEMA_CHECK,
        F.lit(False),
        passed="All required columns are present.",
        failed=f"Missing columns: {missing}",
        schema_violations=len(missing),
    )


def check_not_null(column: str) -> Check:
    """Build a check that ``column`` is not null. NaN also fails in floating-point columns."""
    value = F.col(column)
    is_nan = F.typeof(value).isin("float", "double") & (value.cast("string") == "NaN")
    return Check(f"{column} is not null", value.isNull() | is_nan, [column])


def check_range(column: str, low: float, high: float) -> Check:
    """Build an inclusive range check on ``column``. Null, NaN and non-numeric values fail."""
    is_in_range = F.col(column).try_cast("double").between(low, high)
    return Check(
        f"{low} <= {column} <= {high}", ~is_in_range.eqNullSafe(True), [column]
    )


def check_positive(column: str) -> Check:
    """Build a check that ``column`` is greater than zero. Null and NaN values fail."""
    return Check(f"{column} > 0", is_not_positive(F.col(column)), [column])


def check_timestamp(parsed_col: str, presence_col: str) -> Check:
    """Build a check that ``parsed_col`` is non-null wherever ``presence_col`` flags a timestamp."""
    is_unparseable = F.col(presence_col) & F.col(parsed_col).isNull()
    return Check("timestamp format valid", is_unparseable, [parsed_col, presence_col])


def build_gold_checks(gold: DataFrame) -> list[Check]:
    """Build the three gold checks that gate model training, with their report messages."""
    return [
        check_required_columns(gold, GOLD_REQUIRED_COLUMNS),
        replace(
            check_not_null("total_quantity"),
            name="Null Check",
            passed="No empty values (NULL).",
            failed="NULL values detected in total_quantity column.",
        ),
        replace(
            check_range("avg_price", *GOLD_PRICE_RANGE),
            name="Price Range Check",
            passed="All prices in valid range.",
            failed="Found {count} invalid prices!",
        ),
    ]


def build_order_checks() -> dict[str, Check]:
    """Build the four row-level checks for parsed export lines, keyed by column name."""
    return {
        "price": check_positive("price"),
        "quantity": check_positive("quantity"),
        "order_id": check_not_null("order_id"),
        "order_date": check_timestamp("order_date", "has_order_date"),
    }


def status_from_violations(violations: Column) -> Column:
    """Return ``PASS`` if there are no violations, otherwise ``FAIL``."""
    return F.when(violations == 0, PASS).otherwise(FAIL)


def run_checks(
    df: DataFrame, checks: Sequence[Check], skip: Column | None = None
) -> DataFrame:
    """Run all applicable checks, even if some fail, and return one `REPORT_SCHEMA` row for each.

    Rows matching ``skip`` are counted but not checked.
    """
    applicable_checks = {
        check_no: check
        for check_no, check in enumerate(checks, start=1)
        if not find_missing_columns(df, check.needs)
    }
    if not applicable_checks:
        raise QualityGateError("The table lacks the columns for every check.")

    is_skipped = F.lit(skip).eqNullSafe(True)
    violation_counts = [
        F.count_if(check.is_broken & ~is_skipped) + check.schema_violations
        for check in applicable_checks.values()
    ]
    totals = df.agg(
        F.array(*violation_counts).alias("counts"),
        F.count_if(~is_skipped).alias("rows_checked"),
        F.count_if(is_skipped).alias("rows_skipped"),
    )
    results = [
        _build_check_result(check_no, check, F.col("counts")[index])
        for index, (check_no, check) in enumerate(applicable_checks.items())
    ]
    gate_passed = (F.array_max("counts") == 0).alias("gate_passed")
    return totals.select(
        F.inline(F.array(*results)), "rows_checked", "rows_skipped", gate_passed
    )


def _build_check_result(check_no: int, check: Check, violations: Column) -> Column:
    failure_message = F.replace(
        F.lit(check.failed), F.lit("{count}"), violations.cast("string")
    )
    return F.struct(
        F.lit(check_no).alias("check_no"),
        F.lit(check.name).alias("check_name"),
        status_from_violations(violations).alias("status"),
        violations.alias("violations"),
        F.when(violations == 0, check.passed)
        .otherwise(failure_message)
        .alias("details"),
    )


def run_applicable_gold_checks(gold: DataFrame) -> DataFrame:
    """Run the gold checks that still apply after schema drift and list any missing columns."""
    missing = ",".join(find_missing_columns(gold, GOLD_REQUIRED_COLUMNS)) or None
    missing_col = F.when(
        F.col("check_name") == SCHEMA_CHECK, F.lit(missing).cast("string")
    )
    results = run_checks(gold, build_gold_checks(gold))
    return results.select(
        "check_name", "status", "violations", missing_col.alias("missing_column")
    )


def render_report(title: str, results: Sequence[Row]) -> str:
    """Render the results of `run_checks` as an HTML page."""

    def render_row(result: Row) -> str:
        values = (result.check_name, result.status, result.violations, result.details)
        cells = "".join(f"<td>{html.escape(str(value))}</td>" for value in values)
        return f'<tr class="{result.status}">{cells}</tr>'

    return _REPORT_TEMPLATE.format(
        title=html.escape(title),
        passed=sum(result.status == PASS for result in results),
        total=len(results),
        lines="\n".join(map(render_row, results)),
    )


def enforce_quality_gate(results: Sequence[Row]) -> None:
    """Raise `QualityGateError` if any check failed, listing all failures."""
    failures = [
        f"{row.check_name}: {row.details}" for row in results if row.status == FAIL
    ]
    if failures:
        raise QualityGateError(" ".join(failures))


def compute_quality_gate_history(snapshots: DataFrame) -> DataFrame:
    """Count order quality issues per snapshot and report whether it would pass the gold gate."""
    order_counts = {
        "order_count": F.count("*"),
        "bad_prices": F.count_if(check_positive("price").is_broken),
        "bad_quantities": F.count_if(check_positive("quantity").is_broken),
        "missing_dates": F.count_if(F.col("order_date").isNull()),
    }
    products = snapshots.groupBy("snapshot_at", "product_name").agg(
        mean_price(F.col("price")).alias("avg_price"),
        *[count.alias(name) for name, count in order_counts.items()],
    )
    out_of_range_count = F.count_if(
        check_range("avg_price", *GOLD_PRICE_RANGE).is_broken
    )
    return products.groupBy("snapshot_at").agg(
        *[F.sum(name).alias(name) for name in order_counts],
        F.count("*").alias("product_count"),
        out_of_range_count.alias("products_out_of_range"),
        (out_of_range_count == 0).alias("gate_passed"),
    )
