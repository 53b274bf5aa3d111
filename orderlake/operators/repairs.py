"""Repair known exporter formatting issues. No other corrections are inferred."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import concat_matching_names
from orderlake.functions.json_values import TEXT, with_json_entries, with_json_object
from orderlake.functions.times import parse_instant
from orderlake.operators import landed
from orderlake.schemas import ORDER_COLUMNS

_DECIMAL_COMMA_PATTERN = r"\A\d+,\d{1,2}\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair, cast and revalidate raw lines. ``recovered`` flags lines that are now valid.

    ``repairs`` lists the fixes applied: ``renamed`` if ``unit_price`` replaced a missing ``price``,
    ``comma`` for a decimal comma in the price, and ``day_first`` for a UTC timestamp formatted as
    ``dd.MM.yyyy HH:mm``. ``reasons`` lists any remaining rule violations. The raw text is kept.
    """
    json_line = F.col("json_line")
    fields = F.col("fields")
    parsed = with_json_object(
        lines, "fields", json_line, {**landed.ORDER_FIELDS, "unit_price": TEXT}
    )
    parsed = with_json_entries(parsed, "entries", json_line)

    has_key = {
        key: F.map_contains_key("entries", key) for key in ("price", "unit_price")
    }
    is_renamed = ~has_key["price"] & has_key["unit_price"]
    price = F.when(is_renamed, fields["unit_price"]).otherwise(fields["price"])
    has_comma = price.rlike(_DECIMAL_COMMA_PATTERN)
    raw_date = fields["order_date"]
    iso_date = F.regexp_replace(raw_date, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1 $4:00")
    is_day_first = (
        raw_date.rlike(_DAY_FIRST_DATE_PATTERN) & parse_instant(iso_date).isNotNull()
    )

    repairs = concat_matching_names(
        {"renamed": is_renamed, "comma": has_comma, "day_first": is_day_first}
    )
    repaired = {name: fields[name] for name in landed.ORDER_FIELDS} | {
        "price": F.when(has_comma, F.translate(price, ",", ".")).otherwise(price),
        "order_date": F.when(is_day_first, iso_date).otherwise(raw_date),
    }
    typed = parsed.withColumns(
        {
            "is_corrupt": fields.isNull(),
            **landed.cast_order_fields(repaired),
            "repairs": repairs,
        }
    )
    validated = typed.withColumn("reasons", landed.rule_violations())
    recovered = F.col("reasons").isNull().alias("recovered")
    return validated.select(
        *landed.LINE_KEY, *ORDER_COLUMNS, "repairs", recovered, "reasons", json_line
    )
