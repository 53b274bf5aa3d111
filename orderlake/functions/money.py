"""Price decoding and aggregation without accumulated floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import PRICE_TYPE

_LONG_HEX_DIGITS = 16


def to_cents(price: Column) -> Column:
    """Convert ``price`` to cents, rounded to the nearest 64-bit integer."""
    return F.rint(price.cast("double") * 100).cast("bigint")


def mean_price(price: Column) -> Column:
    """Aggregate function: return the unweighted mean of the non-null prices.

    Integer cents sum exactly in a double, up to 2^53. The result is therefore independent of
    row order, and products with the same true mean get identical values.
    """
    price = price.cast("double")
    rounded_cents = F.rint(price * 100)
    cents = F.when(rounded_cents / 100 == price, rounded_cents).otherwise(price * 100)
    return F.try_divide(F.sum(cents), F.count(price) * 100)


def sum_revenue(quantity: Column, price: Column) -> Column:
    """Aggregate function: return the exact sum of quantity times price as ``decimal(38,2)``.

    Exports may contain any finite price. On overflow, the result is null rather than a partial sum.
    """
    amount = F.try_multiply(quantity, price.try_cast("decimal(38,2)"))
    is_complete = F.count(amount) == F.count_if(
        quantity.isNotNull() & price.isNotNull()
    )
    return F.when(is_complete, F.try_sum(amount))


def decode_price(encoded: Column) -> Column:
    """Decode a price from base64-encoded cents (a big-endian two's-complement integer).

    Returns null if the input is not valid base64 or the amount overflows the price type.
    """
    hex_digits = F.hex(F.try_to_binary(encoded, F.lit("base64")))
    sign_digit = F.when(hex_digits >= "8", "F").when(hex_digits != "", "0")
    significant_digits = F.ltrim(hex_digits, sign_digit)
    sign_extended = F.when(
        F.length(significant_digits) < _LONG_HEX_DIGITS,
        F.lpad(significant_digits, _LONG_HEX_DIGITS, sign_digit),
    )
    cents = F.conv(sign_extended, 16, -10).cast("bigint")
    return (cents * F.lit("0.01").cast("decimal(2,2)")).try_cast(PRICE_TYPE)
