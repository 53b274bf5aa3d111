"""Test models that have no exact SQL equivalent against brute-force results or held-out orders."""

import math
import random
from datetime import timedelta
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pytest import approx

from orderlake.errors import TrainingError
from orderlake.models import (
    anomalies,
    elasticity,
    evaluation,
    polynomial,
    quantity,
    robust,
)
from orderlake.models.forecast import forecast_weekly_demand
from orderlake.models.line import summarize
from orderlake.models.tiers import assign_price_tiers
from orderlake.plans import forecasting
from orderlake.queries import models as queries
from orderlake.queries.dataset import CUTOFF, Dataset
from tests.support import (
    assert_rows_equal,
    day,
    frame,
    make_gold_df,
    group_by_key,
    order,
    read_records,
    collect_sorted_rows,
)


def generate_noisy_points(seed: int, count: int, noise: float = 30) -> list[tuple]:
    rng = random.Random(seed)
    prices = [rng.randrange(500, 90_000) / 100 for _ in range(count)]
    return [
        (price, int(120 - price / 10 + noise * rng.paretovariate(1.2)))
        for price in prices
    ]


# Each dataset holds one (average price, total quantity) pair per product.
DATASETS = {
    "ordinary": generate_noisy_points(1, 30),
    "noisy": generate_noisy_points(2, 31, noise=1e6),
    "outsized price": [*generate_noisy_points(3, 25), (99_999_999.99, 3)],
    "two outsized prices": [
        *generate_noisy_points(4, 25),
        (99_999_999.99, 3),
        (2_500_000.0, 700),
    ],
    "outsized quantity": [*generate_noisy_points(5, 25), (20.0, 2**40)],
    "close prices": [(1e6 + i / 100, i * i % 17) for i in range(20)],
    "few prices": [(10.0 * (i % 3 + 1), i) for i in range(12)],
}
parametrize_datasets = pytest.mark.parametrize(
    "points", DATASETS.values(), ids=DATASETS
)


def huber_loss(residuals: np.ndarray) -> float:
    abs_errors = np.abs(residuals)
    return np.where(
        abs_errors <= 25, abs_errors**2 / 2, 25 * (abs_errors - 12.5)
    ).mean()


def find_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Minimize the Huber loss of a linear fit by nested ternary search, assuming only convexity."""

    def ternary_search(objective, low: float, high: float) -> float:
        for _ in range(110):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def min_loss_for_slope(slope: float) -> float:
        residuals = y - slope * (x - np.median(x))
        return ternary_search(
            lambda intercept: huber_loss(residuals - intercept),
            residuals.min(),
            residuals.max(),
        )

    max_slope = np.ptp(y) / np.diff(np.unique(x)).min()
    return ternary_search(min_loss_for_slope, -max_slope, max_slope)


@parametrize_datasets
def test_robust_fit_minimizes_huber_loss(spark, points):
    fit = robust.fit_robust_line(make_gold_df(spark, points))
    x, y = np.array(points, dtype=float).T
    assert fit.mean_loss == approx(huber_loss(y - fit.intercept - fit.slope * x))
    assert fit.mean_loss <= find_min_huber_loss(x, y) * (1 + 2e-5)


def test_robust_fit_minimizes_huber_loss_on_sample_shop(spark, sample_shop):
    products_pdf = Dataset(spark, sample_shop).products().toPandas()
    fit = queries.robust_demand_fit(spark, sample_shop).first()
    min_loss = find_min_huber_loss(
        products_pdf.avg_price.values, products_pdf.total_quantity.values
    )
    assert (fit.product_count, fit.mean_loss) == (
        len(products_pdf),
        approx(min_loss, rel=2e-5),
    )


def test_robust_fit_handles_constant_price_and_collinear_points(spark):
    constant_fit = robust.fit_robust_line(
        make_gold_df(spark, [(0.1, units) for units in (10, 20, 30, 9000)])
    )
    assert (constant_fit.slope, constant_fit.intercept) == (0, approx(85 / 3, rel=1e-3))
    exact_fit = robust.fit_robust_line(make_gold_df(spark, [(1.1, 700), (7.3, 80)]))
    assert (exact_fit.slope, exact_fit.mean_loss) == (approx(-100), approx(0))


@pytest.mark.parametrize(
    "points", [*DATASETS.values(), [(1, 0), (2, 5), (9, 0)], [(1, 10**9), (1.01, 1)]]
)
def test_demand_curve_solves_likelihood_equations(spark, points):
    invalid_points = [(0, 5), (-3, 5), (7, -1)]
    fitted_pdf = elasticity.forecast_with_demand_curve(
        make_gold_df(spark, points + invalid_points)
    ).toPandas()
    assert len(fitted_pdf) == len(points)
    expected = np.exp(
        fitted_pdf.intercept + fitted_pdf.elasticity * np.log(fitted_pdf.avg_price)
    )
    assert fitted_pdf.forecast.tolist() == approx(expected.tolist())
    for weight in (1, np.log(fitted_pdf.avg_price / fitted_pdf.avg_price.min())):
        assert (weight * fitted_pdf.forecast).sum() == approx(
            (weight * fitted_pdf.total_quantity).sum()
        )


def test_linear_and_poisson_fits_match_mllib(spark, sample_shop):
    gold_df = (
        Dataset(spark, sample_shop)
        .products()
        .where("avg_price > 0 AND total_quantity >= 0")
    )

    def fit_with_mllib(family: str, feature) -> tuple:
        train_df = gold_df.withColumn("features", array_to_vector(F.array(feature)))
        model = GeneralizedLinearRegression(
            family=family, labelCol="total_quantity"
        ).fit(train_df)
        return approx((model.intercept, model.coefficients[0]))

    assert summarize(gold_df).line[::-1] == fit_with_mllib("gaussian", "avg_price")
    assert elasticity.fit_demand_curve(gold_df) == fit_with_mllib(
        "poisson", F.log("avg_price")
    )


def test_constant_price_has_zero_elasticity(spark):
    curve = elasticity.fit_demand_curve(make_gold_df(spark, [(5, 0), (5, 8)]))
    assert curve == (approx(math.log(4)), 0)


@pytest.mark.parametrize(
    "points", [[(1, 1)], [(1, 0), (2, 0)], [(1, 4), (1, 0), (2, 0)], [(1, 0), (2, 4)]]
)
def test_demand_curve_raises_without_finite_mle(spark, points):
    with pytest.raises(TrainingError):
        elasticity.forecast_with_demand_curve(make_gold_df(spark, points))


def compute_exact_forecast(points: list[tuple], degree: int, price: float) -> Fraction:
    """Evaluate the least-squares polynomial at ``price``, solving the normal equations exactly."""
    pairs = [(Fraction(x), y) for x, y in points]
    terms = range(degree + 1)
    matrix = [
        [
            *(sum(x ** (i + j) for x, _ in pairs) for j in terms),
            sum(y * x**i for x, y in pairs),
        ]
        for i in terms
    ]
    for i in terms:
        matrix[i] = [value / matrix[i][i] for value in matrix[i]]
        for j in set(terms) - {i}:
            matrix[j] = [
                value - matrix[j][i] * pivot_value
                for value, pivot_value in zip(matrix[j], matrix[i])
            ]
    return sum(matrix[i][-1] * Fraction(price) ** i for i in terms)


@parametrize_datasets
def test_leave_one_out_errors_match_exact_refits(spark, points):
    for candidate in polynomial.compare_degrees(make_gold_df(spark, points)):
        if len({price for price, _ in points}) < candidate.degree + 2:
            assert candidate.loo_mse is None
            continue
        errors = [
            float(
                units
                - compute_exact_forecast(
                    points[:i] + points[i + 1 :], candidate.degree, price
                )
            )
            for i, (price, units) in enumerate(points)
        ]
        assert candidate.loo_mse == approx(np.mean(np.square(errors)), rel=1e-8)


@pytest.mark.parametrize("degree", [0, 1, 2])
def test_lowest_degree_with_exact_fit_is_selected_and_saved(spark, work, degree):
    make_gold_df(spark, [(n / 10, 7 + n**degree) for n in range(1, 9)]).write.parquet(
        work / "gold"
    )
    comparison_df = forecasting.select_polynomial(spark, work / "gold", work / "model")
    assert collect_sorted_rows(comparison_df, "degree", "is_best") == [
        (d, d == degree) for d in range(4)
    ]
    assert forecasting.load_polynomial(spark, work / "model").at(2.0) == approx(
        7 + 20**degree
    )


def test_no_polynomial_is_selected_for_empty_input(spark, empty_shop):
    expected = [(degree, 0, None, False) for degree in range(4)]
    assert (
        collect_sorted_rows(queries.demand_model_selection(spark, empty_shop))
        == expected
    )


def find_min_tier_error(prices: list[float], num_tiers: int) -> float:
    sorted_prices = np.sort(prices)

    @cache
    def segment_sse(start: int, end: int) -> float:
        return sorted_prices[start:end].var() * (end - start)

    @cache
    def min_sse(start: int, num_segments: int) -> float:
        if num_segments == 1:
            return segment_sse(start, len(sorted_prices))
        ends = range(start + 1, len(sorted_prices) - num_segments + 2)
        return min(
            segment_sse(start, end) + min_sse(end, num_segments - 1) for end in ends
        )

    return min_sse(0, num_tiers)


@pytest.mark.parametrize(
    "points",
    [
        *DATASETS.values(),
        generate_noisy_points(6, 250),
        [(2.0**-n, n) for n in range(40)],
        [(3.0, 1)],
    ],
)
def test_price_tiers_converge_to_near_optimal_clusters(spark, points):
    tiered_pdf = assign_price_tiers(make_gold_df(spark, points)).toPandas()
    num_tiers = min(5, tiered_pdf.avg_price.nunique())
    centroids = tiered_pdf.groupby("tier")[["avg_price", "total_quantity"]].mean()
    assert centroids.index.tolist() == list(range(1, num_tiers + 1))
    assert centroids.avg_price.is_monotonic_increasing
    assert tiered_pdf[["tier_price", "tier_demand"]].values == approx(
        centroids.loc[tiered_pdf.tier].values
    )

    assigned_distance = (tiered_pdf.avg_price - tiered_pdf.tier_price).abs()
    nearest_distance = np.abs(
        np.subtract.outer(tiered_pdf.avg_price.values, centroids.avg_price.values)
    ).min(axis=1)
    assert (assigned_distance <= nearest_distance + 1e-9).all()
    assert (assigned_distance**2).sum() <= 1.07 * find_min_tier_error(
        tiered_pdf.avg_price.tolist(), num_tiers
    ) + 1e-12


@parametrize_datasets
def test_cross_validation_uses_out_of_fold_predictions(spark, points):
    products_pdf = evaluation.cross_validate(make_gold_df(spark, points)).toPandas()
    squared_errors = (products_pdf.total_quantity - products_pdf.prediction) ** 2
    for fold, test_pdf in products_pdf.groupby("fold"):
        train_pdf = products_pdf[products_pdf.fold != fold]
        train_points = list(zip(train_pdf.avg_price, train_pdf.total_quantity))
        expected = [
            float(compute_exact_forecast(train_points, 1, price))
            for price in test_pdf.avg_price
        ]
        assert test_pdf.prediction.tolist() == approx(expected)
        assert test_pdf.fold_mse.tolist() == approx(
            [squared_errors[test_pdf.index].mean()] * len(test_pdf)
        )
    assert products_pdf.cv_mse.tolist() == approx([squared_errors.mean()] * len(points))


def test_cross_validation_raises_with_fewer_products_than_folds(spark):
    with pytest.raises(TrainingError):
        evaluation.cross_validate(make_gold_df(spark, generate_noisy_points(1, 4)))


def test_small_mse_keeps_precision_with_large_quantity(spark):
    orders = [
        order(1, "A", 2, 10),
        order(2, "A", 3, 10),
        order(3, "A", 2 * 10**9, 12),
        order(4),
    ]
    responses_df = quantity.price_responses(frame(spark, "source_orders", orders))
    assert_rows_equal(
        responses_df.select("product_name", "mse"), [("A", 1 / 6), ("Lamp", 0.0)], 1e-6
    )


def read_dated_orders(folder: str) -> list:
    """Return the source orders that have a date, adding their ``week`` offset from the cutoff."""
    orders = [row for row in read_records(folder, "source_orders") if row.order_date]
    for row in orders:
        row.week = (row.order_date - CUTOFF.replace(tzinfo=None)) // timedelta(weeks=1)
    return orders


def write_orders_with_altered_future(spark, folder: str, output_path: str) -> str:
    """Write a copy of the orders, replacing positive quantities on or after the cutoff."""
    quantity_expr = (
        "if(order_date >= timestamp_ntz '2025-06-09' AND quantity > 0, 77, quantity)"
    )
    Dataset(spark, folder).orders().withColumn(
        "quantity", F.expr(quantity_expr)
    ).write.parquet(output_path)
    return output_path


def test_quantity_model_beats_mean_baseline_without_data_leakage(
    spark, work, sample_shop
):
    result_df = queries.order_quantity_model(spark, sample_shop)
    test_pdf = result_df.toPandas()
    mae, baseline_mae = (
        (test_pdf.quantity - test_pdf[c]).abs().mean() for c in test_pdf.columns[2:]
    )
    assert mae < 0.9 * baseline_mae
    assert test_pdf.quantity.corr(test_pdf.prediction) > 0.4

    altered_path = write_orders_with_altered_future(spark, sample_shop, work / "orders")
    retrained_df = forecasting.train_quantity_model(
        spark, altered_path, work / "model", CUTOFF
    )
    assert_rows_equal(
        retrained_df.drop("quantity"), collect_sorted_rows(result_df.drop("quantity"))
    )
    saved_metrics = spark.read.parquet(work / "model/errors").first()
    assert saved_metrics.mae == approx((77 - test_pdf.prediction).mean())

    unseen_df = frame(
        spark, "source_orders", [order(1, "New", 1, 0.01), order(2, "", 1, 9e7)]
    )
    predictions_df = forecasting.load_quantity_model(spark, work / "model").predict(
        unseen_df
    )
    assert all(
        1 <= prediction < 20
        for (prediction,) in collect_sorted_rows(predictions_df, "prediction")
    )


def test_quantity_model_scores_every_holdout_order(spark, awkward, empty_shop):
    valid_orders = [
        row for row in read_dated_orders(awkward) if row.price > 0 and row.quantity > 0
    ]
    baseline = np.mean([row.quantity for row in valid_orders if row.week < 0]).item()
    expected = [
        (row.order_id, row.quantity, True, baseline)
        for row in valid_orders
        if row.week >= 0
    ]
    result_df = queries.order_quantity_model(spark, awkward)
    assert_rows_equal(
        result_df.withColumn("prediction", F.col("prediction").between(1, 2**31)),
        expected,
    )
    with pytest.raises(TrainingError):
        queries.order_quantity_model(spark, empty_shop)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, work, sample_shop):
    result_df = queries.weekly_demand_forecast(spark, sample_shop)
    weekly_pdf = result_df.toPandas()
    total_abs_error = (weekly_pdf.forecast - weekly_pdf.actual_quantity).abs().sum()
    assert (
        total_abs_error
        < 0.9 * (weekly_pdf.naive_forecast - weekly_pdf.actual_quantity).abs().sum()
    )
    assert weekly_pdf.forecast.sum() == approx(
        weekly_pdf.actual_quantity.sum(), rel=0.15
    )

    altered_df = spark.read.parquet(
        write_orders_with_altered_future(spark, sample_shop, work / "orders")
    )
    retrained_df = forecast_weekly_demand(altered_df, CUTOFF).drop("actual_quantity")
    assert_rows_equal(
        retrained_df, collect_sorted_rows(result_df.drop("actual_quantity"))
    )


@pytest.mark.parametrize("shop", ["awkward", "empty_shop"])
def test_forecast_covers_four_weeks_per_known_product(spark, request, shop):
    folder = request.getfixturevalue(shop)
    orders = read_dated_orders(folder)
    quantities = group_by_key(
        ((row.product_name, row.week), row.quantity) for row in orders
    )
    expected = [
        (product, (CUTOFF + timedelta(weeks=week)).date(), True)
        + (
            sum(quantities.get((product, -1), [])),
            sum(quantities.get((product, week), [])),
        )
        for product in {row.product_name for row in orders if row.week < 0}
        for week in range(4)
    ]
    result_df = queries.weekly_demand_forecast(spark, folder)
    assert_rows_equal(
        result_df.withColumn("forecast", F.col("forecast").between(0, 1e15)), expected
    )


def test_forecast_reproduces_constant_demand(spark):
    weekly_orders = [order(week, quantity=6, date=day(7 * week)) for week in range(3)]
    orders_df = frame(spark, "source_orders", weekly_orders)
    assert_rows_equal(
        forecast_weekly_demand(orders_df, day(21), weeks=1),
        [("Lamp", day(21).date(), 6.0, 6, 0)],
    )


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(8)
    orders = {}
    for order_id in range(3000):
        product = rng.randrange(1, 30)
        price = 20 * product * rng.uniform(0.85, 1.1)
        fields = {
            "quantity": rng.randint(1, 4),
            "price": price,
            "date": day(order_id / 100),
        }
        orders[order_id] = {"product": f"Part {product}", **fields}
    orders[100]["price"] *= 10
    orders[200]["price"] /= 10
    orders[300]["price"] = 0
    orders[400] |= {"product": "Only one", "price": 9e7}
    orders[500]["quantity"] = 40
    orders[600]["quantity"] = -1
    orders[700]["date"] -= timedelta(days=20)
    orders_df = frame(
        spark, "source_orders", [order(n, **fields) for n, fields in orders.items()]
    )
    flagged_df = anomalies.score_anomalies(orders_df).where("is_anomaly")
    reasons = ["price"] * 4 + ["quantity"] * 2 + ["time"]
    assert collect_sorted_rows(flagged_df, "order_id", "main_reason") == list(
        zip(range(100, 800, 100), reasons)
    )


@pytest.mark.parametrize("shop", ["sample_shop", "awkward", "empty_shop"])
def test_every_order_has_finite_anomaly_score(spark, request, shop):
    folder = request.getfixturevalue(shop)
    scores_df = queries.order_anomaly_scores(spark, folder)
    finite_df = scores_df.where(F.col("anomaly_score").between(0, 1e15))
    assert collect_sorted_rows(finite_df, "order_id") == collect_sorted_rows(
        Dataset(spark, folder).orders(), "order_id"
    )
