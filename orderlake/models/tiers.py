"""Price tiers from 1D k-means, with an error bound that random initialization cannot provide.

Spark aggregates prices into a histogram, and dynamic programming finds the optimal clustering of
whole bins. Bins too coarse to guarantee the bound are split, and the clustering is repeated.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import bucket_index, nested_literal
from orderlake.functions.regression import variance
from orderlake.models.line import FEATURE, LABEL, summarize
from orderlake.session import materialize

_NEW_BINS_PER_SCAN = 1_024
# If the within-bin squared error is at most this fraction of the error between bin means and tier
# centroids, the tiers' squared error is provably within 7% of the optimum.
_MAX_BINNING_ERROR = 1e-3

_BIN_DTYPE = np.dtype(
    [(name, float) for name in ("low", "high", "size", "mean", "error", "demand")]
)


def assign_price_tiers(gold: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Add each product's ``tier`` and that tier's mean price and demand.

    Tiers are numbered from 1 by ascending price. There are fewer than ``num_tiers`` if there are
    too few distinct prices. Every product is assigned to a tier with the nearest mean price.
    """
    if num_tiers < 1:
        raise ValueError("At least one tier is needed.")
    gold = materialize(gold)
    clusters = _refine_tier_bins(gold, num_tiers)
    tier = bucket_index(
        F.col(FEATURE), [float(bins["low"][0]) for bins in clusters], "double"
    )

    def tier_mean(field: str) -> Column:
        means = nested_literal(
            [_weighted_mean(bins, field) for bins in clusters], "array<double>"
        )
        return F.get(means, F.col("tier") - 1)

    return gold.withColumn("tier", tier).withColumns(
        {"tier_price": tier_mean("mean"), "tier_demand": tier_mean("demand")}
    )


def _refine_tier_bins(gold: DataFrame, num_tiers: int) -> list[np.ndarray]:
    """Refine the histogram iteratively and return the bins of each tier.

    This terminates because every scan narrows some bin, and a bin with a single price is exact.
    """
    summary = summarize(gold)
    clusters, edges = [], []
    intervals = [(summary.min_price, summary.max_price)] if summary.products else []
    while intervals:
        num_bins = max(_NEW_BINS_PER_SCAN // len(intervals), 2)
        new_edges = [
            edge
            for interval in intervals
            for edge in np.linspace(*interval, num_bins + 1).tolist()
        ]
        bins = _compute_histogram(gold, sorted({*edges, *new_edges}))
        clusters = np.split(bins, _find_optimal_breaks(bins, min(num_tiers, len(bins))))
        edges = bins["low"].tolist()
        intervals = bins[_needs_refinement(bins, clusters)][["low", "high"]].tolist()
    return clusters


def _compute_histogram(gold: DataFrame, edges: list[float]) -> np.ndarray:
    price = F.col(FEATURE).cast("double")
    bins = gold.groupBy(bucket_index(price, edges, "double").alias("bin")).agg(
        F.min(price),
        F.max(price),
        F.count("*"),
        F.least(F.greatest(F.avg(price), F.min(price)), F.max(price)),
        variance(price) * F.count("*"),
        F.avg(LABEL),
    )
    return np.array(sorted(map(tuple, bins.drop("bin").collect())), dtype=_BIN_DTYPE)


def _weighted_mean(bins: np.ndarray, field: str) -> float:
    return float(np.average(bins[field], weights=bins["size"]))


def _needs_refinement(bins: np.ndarray, clusters: list[np.ndarray]) -> np.ndarray:
    """Flag bins that have excessive within-bin error or cross the midpoint between two tiers."""
    centroids = np.array([_weighted_mean(cluster, "mean") for cluster in clusters])
    labels = np.repeat(np.arange(len(clusters)), [len(cluster) for cluster in clusters])
    boundaries = np.concatenate(
        [[-np.inf], (centroids[1:] + centroids[:-1]) / 2, [np.inf]]
    )
    is_coarse = (bins["low"] < boundaries[labels]) | (
        bins["high"] > boundaries[labels + 1]
    )

    clustering_error = (bins["size"] * (bins["mean"] - centroids[labels]) ** 2).sum()
    if bins["error"].sum() > _MAX_BINNING_ERROR * clustering_error:
        is_coarse |= bins["error"] >= bins["error"].max() / 100
    return is_coarse & (bins["low"] < bins["high"])


def _find_optimal_breaks(bins: np.ndarray, num_tiers: int) -> list[int]:
    """Return split indices for ``num_tiers`` contiguous segments with minimal squared error."""
    num_bins = len(bins)
    # min_cost[k, i] is the minimum error of splitting bins[i:] into k segments;
    # the first segment ends at segment_end[k, i] (exclusive).
    min_cost = np.full((num_tiers + 1, num_bins + 1), np.inf)
    min_cost[0, num_bins] = 0.0
    segment_end = np.zeros(min_cost.shape, dtype=int)
    for start in reversed(range(num_bins)):
        size = bins["size"][start:]
        offset = bins["mean"][start:] - bins["mean"][start]
        segment_cost = np.cumsum(size * offset**2) - np.cumsum(
            size * offset
        ) ** 2 / np.cumsum(size)
        candidate_costs = segment_cost + min_cost[:-1, start + 1 :]
        min_cost[1:, start] = candidate_costs.min(axis=1)
        segment_end[1:, start] = start + 1 + candidate_costs.argmin(axis=1)

    breaks = [0]
    for remaining in range(num_tiers, 1, -1):
        breaks.append(int(segment_end[remaining, breaks[-1]]))
    return breaks[1:]
