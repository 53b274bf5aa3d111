"""Reconcile row counts and quantities across layers to detect lost or spurious data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from orderlake.operators.gold import product_stats
from orderlake.operators.silver import conform, compute_layer_counts, layer_aggregates
from orderlake.sources.bronze import read_snapshots
from orderlake.sources.files import require_disjoint_paths
from orderlake.sources.layers import read_gold, read_orders
from orderlake.sources.tables import replace_table, create_small_dataframe


def count_layers(
    spark: SparkSession, bronze: Sequence[str], silver: str, gold: str
) -> DataFrame:
    """Return the current row count and total quantity of bronze, silver and gold."""
    layers = {
        "bronze": read_snapshots(spark, *bronze),
        "silver": read_orders(spark, silver),
        "gold": read_gold(spark, gold),
    }
    return compute_layer_counts(layers)


def rebuild_and_count(
    spark: SparkSession, bronze: Sequence[str], silver: str, gold: str
) -> DataFrame:
    """Rebuild silver and gold, collecting each layer's counts while building the next one."""
    require_disjoint_paths(spark, silver, gold, *bronze)
    require_disjoint_paths(spark, gold, *bronze)
    observations = {"bronze": Observation(), "silver": Observation()}

    def observe_layer(layer: str, df: DataFrame) -> DataFrame:
        return df.observe(observations[layer], *layer_aggregates(df))

    orders = replace_table(
        conform(observe_layer("bronze", read_snapshots(spark, *bronze))), silver
    )
    products = replace_table(product_stats(observe_layer("silver", orders)), gold)
    gold_metrics = products.agg(*layer_aggregates(products)).first().asDict()
    # Gold is empty only if silver is, and Spark then prunes the observation with the aggregate.
    silver_metrics = (
        observations["silver"].get if gold_metrics["row_count"] else gold_metrics
    )
    totals = {
        "bronze": observations["bronze"].get,
        "silver": silver_metrics,
        "gold": gold_metrics,
    }
    counts = [{"layer": layer, **metrics} for layer, metrics in totals.items()]
    return create_small_dataframe(
        spark, counts, "layer string, row_count bigint, total_quantity bigint"
    )
