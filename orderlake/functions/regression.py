"""Aggregate expressions for simple linear regression (OLS) and its evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _is_non_constant(value: Column) -> Column:
    # Merging partial aggregates can give a constant column a variance slightly above zero.
    return F.min(value) < F.max(value)


def variance(value: Column) -> Column:
    """Aggregate function: return the population variance, exactly 0 for constant values."""
    return F.when(_is_non_constant(value), F.var_pop(value)).otherwise(0.0)


def ols_slope(x: Column, y: Column) -> Column:
    """Aggregate function: return the OLS slope of ``y`` on ``x``, or 0 if either is constant."""
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    return F.when(_is_non_constant(x) & _is_non_constant(y), slope).otherwise(0.0)


def ols_intercept(x: Column, y: Column) -> Column:
    """Aggregate function: return the intercept corresponding to `ols_slope`."""
    return F.avg(y) - ols_slope(x, y) * F.avg(x)


def mean_squared_error(prediction: Column, label: Column) -> Column:
    """Aggregate function: return the mean squared error, ignoring null predictions."""
    error = label - prediction
    return F.avg(error * error)


def r_squared(mse: Column, label_variance: Column, row_count: Column) -> Column:
    """Return the coefficient of determination (R-squared).

    The result is null for no rows and 0 for one row. For constant labels, it is 1 if every
    prediction is exact and 0 otherwise.
    """
    return (
        F.when(row_count == 0, None)
        .when(row_count == 1, 0.0)
        .when(label_variance == 0, (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, label_variance))
    )
