"""Linear demand model: OLS regression of each product's total quantity on its mean price."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlake.errors import SchemaError, TrainingError
from orderlake.functions.columns import is_finite
from orderlake.functions.regression import ols_intercept, ols_slope, variance

FEATURE = "avg_price"
LABEL = "total_quantity"
MODEL_TYPE = "LinearRegression"
SIGNATURE = {
    "inputs": [{"name": FEATURE, "type": "double"}],
    "outputs": [{"name": LABEL, "type": "double"}],
}


class LinearModel(NamedTuple):
    """A linear model whose coefficients are scalars, or columns if they vary by row."""

    slope: float | Column
    intercept: float | Column

    def at(self, price: Column) -> Column:
        """Predict demand at ``price``, without rounding or clipping at zero."""
        return price * self.slope + self.intercept


@dataclass(frozen=True)
class RegressionSummary:
    """Price and quantity statistics for a set of products, with their OLS coefficients."""

    products: int
    min_price: float
    max_price: float
    mean_price: float
    price_variance: float
    mean_quantity: float
    quantity_variance: float
    slope: float
    intercept: float

    @property
    def line(self) -> LinearModel:
        """The fitted model, which predicts the mean quantity if all prices are equal."""
        return LinearModel(self.slope, self.intercept)


def require_numeric(df: DataFrame, *columns: str) -> None:
    """Raise `SchemaError` if any of the columns is missing or non-numeric."""
    for name in columns:
        if name not in df.columns or not isinstance(
            df.schema[name].dataType, NumericType
        ):
            raise SchemaError(
                f"The table needs a numeric column {name}; it has {df.dtypes}."
            )


def select_training_data(gold: DataFrame) -> DataFrame:
    """Select the feature and label columns, cast to double."""
    require_numeric(gold, FEATURE, LABEL)
    return gold.select(F.col(FEATURE).cast("double"), F.col(LABEL).cast("double"))


def coefficient_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``slope`` and ``intercept`` of a group of products."""
    price, quantity = F.col(FEATURE), F.col(LABEL)
    return [
        ols_slope(price, quantity).alias("slope"),
        ols_intercept(price, quantity).alias("intercept"),
    ]


def summarize(
    gold: DataFrame, at_least: int = 0, leave_out: Column | bool = False
) -> RegressionSummary:
    """Compute regression statistics in one scan. Rows matching ``leave_out`` are only validated.

    Raises `TrainingError` if fewer than ``at_least`` products remain or any value is not finite.
    """
    require_numeric(gold, FEATURE, LABEL)
    is_included = ~F.lit(leave_out)
    price, quantity = (
        F.when(is_included, F.col(name).cast("double")) for name in (FEATURE, LABEL)
    )
    invalid_count, *stats = gold.agg(
        F.count_if(~is_finite(F.col(FEATURE)) | ~is_finite(F.col(LABEL))),
        F.count_if(is_included),
        F.min(price),
        F.max(price),
        F.avg(price),
        variance(price),
        F.avg(quantity),
        variance(quantity),
        ols_slope(price, quantity),
        ols_intercept(price, quantity),
    ).first()
    summary = RegressionSummary(*stats)
    if invalid_count:
        raise TrainingError(
            f"{invalid_count} products have no finite {FEATURE} or {LABEL}."
        )
    if summary.products < at_least:
        raise TrainingError(
            f"{summary.products} products are too few to fit; it takes {at_least}."
        )
    return summary
