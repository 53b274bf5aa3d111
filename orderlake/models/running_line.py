"""Fit the linear demand model incrementally from running sums, avoiding a full scan of gold."""

from fractions import Fraction
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fixed-point scale for mean prices. Keeping all sums as integers avoids floating-point drift.
PARTS_PER_CENT = 10**12


class LineSums(NamedTuple):
    """Sufficient statistics for regressing products' total quantity ``y`` on mean price ``x``."""

    n: int = 0
    x: int = 0
    y: int = 0
    xx: int = 0
    xy: int = 0
    yy: int = 0

    def moved(self, before: DataFrame, after: DataFrame) -> "LineSums":
        """Return the sums with the product totals in ``before`` replaced by those in ``after``."""
        retractions = before.withColumn("sign", F.lit(-1))
        signed_rows = after.withColumn("sign", F.lit(1)).unionByName(retractions)
        # Sum whole and fractional cents separately so multiplications fit in 38 decimal digits.
        terms = {
            "one": F.lit(1),
            "cents": F.expr("price_cents div total_orders"),
            "parts": F.expr(
                f"price_cents % total_orders * {PARTS_PER_CENT} div total_orders"
            ),
            "units": F.col("total_quantity"),
        }
        pairs = list(combinations_with_replacement(terms, 2))
        sign = F.col("sign").cast("decimal(38,0)")
        sum_exprs = [F.zeroifnull(F.sum(sign * terms[a] * terms[b])) for a, b in pairs]
        totals = signed_rows.filter(F.col("total_orders") > 0).agg(*sum_exprs).first()
        pair_deltas = {
            frozenset(pair): int(total) for pair, total in zip(pairs, totals)
        }

        def compute_delta(left: dict[str, int], right: dict[str, int]) -> int:
            return sum(
                left[a] * right[b] * pair_deltas[frozenset((a, b))]
                for a in left
                for b in right
            )

        factors = {"one": 1}, {"cents": PARTS_PER_CENT, "parts": 1}, {"units": 1}
        deltas = (
            compute_delta(*pair) for pair in combinations_with_replacement(factors, 2)
        )
        return LineSums(*map(sum, zip(self, deltas)))

    def fit(self) -> dict[str, float]:
        """Return ``product_count`` and the OLS ``slope``, ``intercept`` and ``mse``.

        With fewer than two products, only ``product_count`` is returned.
        """
        n, x, y, xx, xy, yy = self
        if n < 2:
            return {"product_count": n}
        scaled_variance = n * xx - x * x
        scaled_covariance = n * xy - x * y
        slope = (
            Fraction(scaled_covariance, scaled_variance)
            if scaled_variance
            else Fraction(0)
        )
        return {
            "product_count": n,
            "slope": float(slope * PARTS_PER_CENT * 100),
            "intercept": float((y - slope * x) / n),
            "mse": float((n * yy - y * y - slope * scaled_covariance) / n**2),
        }
