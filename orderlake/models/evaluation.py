"""Evaluation of linear demand models: holdout, cross-validation and snapshot backtesting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import nested_literal
from orderlake.functions.regression import mean_squared_error, r_squared, variance
from orderlake.models.line import (
    FEATURE,
    LABEL,
    LinearModel,
    coefficient_aggregates,
    summarize,
    select_training_data,
)
from orderlake.operators.gold import product_stats
from orderlake.operators.sampling import (
    DEFAULT_SEED,
    TEST_FRACTION,
    assign_folds,
    train_test_split,
)
from orderlake.operators.snapshots import SnapshotCalendar
from orderlake.session import materialize


@dataclass(frozen=True)
class HoldoutFit:
    """A fitted model, its test metrics, and all products with their split and prediction."""

    line: LinearModel
    mse: float
    r2: float
    products: DataFrame


def compute_line_mse(gold: DataFrame, model: LinearModel) -> float:
    """Return the model's mean squared error over the products."""
    return gold.agg(mean_squared_error(model.at(F.col(FEATURE)), F.col(LABEL))).first()[
        0
    ]


def compute_regression_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``mse`` and ``r2`` of the ``prediction`` column against the label."""
    label = F.col(LABEL)
    mse = mean_squared_error(F.col("prediction"), label)
    r2 = r_squared(mse, variance(label), F.count("*"))
    return predictions.agg(mse.alias("mse"), r2.alias("r2"))


def fit_with_holdout(
    gold: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> HoldoutFit:
    """Fit on the training split of a persisted gold table and evaluate on the test split."""
    products = train_test_split(gold, "product_name", test_fraction, seed)
    is_test = F.col("split") == "test"
    model = summarize(products, at_least=1, leave_out=is_test).line
    products = products.withColumn("prediction", model.at(F.col(FEATURE)))
    mse, r2 = compute_regression_metrics(products.filter(is_test)).first()
    return HoldoutFit(model, mse, r2, products)


def cross_validate(
    gold: DataFrame, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold predictions with per-fold and overall MSE. One scan fits all models."""
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    gold = materialize(gold)
    summarize(gold, at_least=num_folds)
    products = assign_folds(gold, "product_name", num_folds, seed)
    fold = F.col("fold")

    other_folds = F.explode(
        F.array_remove(F.sequence(F.lit(1), F.lit(num_folds)), fold)
    )
    coefficients = (
        products.withColumn("fold", other_folds)
        .groupBy(fold)
        .agg(*coefficient_aggregates())
    )
    fold_model = _lookup_linear_model(
        [(row.slope, row.intercept) for row in sorted(coefficients.collect())], fold
    )
    products = products.withColumn("prediction", fold_model.at(F.col(FEATURE)))

    mse = mean_squared_error(F.col("prediction"), F.col(LABEL)).alias("mse")
    fold_metrics = sorted(
        products.groupBy(fold).agg(mse, F.count("*").alias("size")).collect()
    )
    cv_mse = sum(row.mse * row.size for row in fold_metrics) / sum(
        row.size for row in fold_metrics
    )
    fold_mse = F.get(
        nested_literal([row.mse for row in fold_metrics], "array<double>"), fold - 1
    )
    return products.withColumns({"fold_mse": fold_mse, "cv_mse": F.lit(cv_mse)})


def evaluate_model_versions(versions: DataFrame, gold: DataFrame) -> DataFrame:
    """Return each version's ``mse`` and ``r2`` on the full gold table, plus its ``logged_mse``.

    A linear model's MSE equals the OLS fit's MSE plus its mean squared distance from that fit.
    The gold table is therefore summarized once and never cross-joined with the versions.
    """
    training_data = materialize(select_training_data(gold))
    summary = summarize(training_data)
    mse = F.lit(None).cast("double")
    if summary.products:
        ols_mse = compute_line_mse(training_data, summary.line)
        model = LinearModel(F.col("slope"), F.col("intercept"))
        slope_diff = model.slope - summary.slope
        bias = model.at(F.lit(summary.mean_price)) - summary.mean_quantity
        mse = slope_diff * slope_diff * summary.price_variance + bias * bias + ols_mse
    product_count = F.lit(summary.products).cast("bigint")
    return versions.select(
        "model_name",
        "model_version",
        "stage",
        product_count.alias("product_count"),
        mse.alias("mse"),
        r_squared(mse, F.lit(summary.quantity_variance), product_count).alias("r2"),
        F.col("mse").alias("logged_mse"),
    )


def backtest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Fit a model per snapshot and report its MSE on that snapshot and on the next one."""
    gold = materialize(product_stats(snapshots, "snapshot_at").drop("product_name"))
    per_snapshot = gold.groupBy(F.unix_micros("snapshot_at").alias("micros"))
    fits = sorted(
        per_snapshot.agg(
            F.count("*").alias("size"), *coefficient_aggregates()
        ).collect()
    )
    calendar = SnapshotCalendar([fit.micros for fit in fits])
    coefficients = [
        (fit.slope, fit.intercept) if fit.size >= 2 else None for fit in fits
    ]

    # Score each product twice: with its own snapshot's model and with the previous snapshot's.
    lag = F.col("age")
    snapshot_number = F.col("number")
    model = _lookup_linear_model(coefficients, snapshot_number)
    evaluation_data = (
        gold.withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("number", calendar.number_of(F.col("snapshot_at")) - lag)
        .filter(snapshot_number > 0)
    )

    def mse_at_lag(target_lag: int) -> Column:
        return mean_squared_error(
            F.when(lag == target_lag, model.at(F.col(FEATURE))), F.col(LABEL)
        )

    metrics = evaluation_data.groupBy(snapshot_number).agg(
        calendar.time_of(snapshot_number).alias("snapshot_at"),
        F.count_if(lag == 0).alias("product_count"),
        model.slope.alias("slope"),
        model.intercept.alias("intercept"),
        mse_at_lag(0).alias("train_mse"),
        mse_at_lag(1).alias("next_mse"),
    )
    return metrics.drop("number")


def _lookup_linear_model(
    coefficients: list[tuple[float, float] | None], position: Column
) -> LinearModel:
    """Look up each row's model by 1-based ``position`` in a list of (slope, intercept) pairs."""
    selected = F.get(nested_literal(coefficients, "array<array<double>>"), position - 1)
    return LinearModel(selected[0], selected[1])
