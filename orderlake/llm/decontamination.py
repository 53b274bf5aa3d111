"""Detect and remove benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import KeyFilter, materialize
from orderlake.llm.positional_index import PositionalIndex, tokenize_words
from orderlake.session import new_scratch_folder

WINDOW_WORDS = 10


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find all matches of ``window`` consecutive words from a ``benchmark`` item (item_id, text).

    Shorter items form a single window; items with null text or no words never match. ``slop`` is
    the number of inserted words allowed. Returns ``item_id``, ``doc_no``, ``start`` and ``end``.
    """
    words = F.col("words")
    last_start = F.greatest(F.size(words) - window + 1, F.lit(1))
    windows = materialize(
        benchmark.select("item_id", tokenize_words(F.col("text")).alias("words"))
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice(words, F.col("first"), window).alias("terms"))
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id()),
        "benchmark-windows",
    )
    matches = index.search(windows, slop)
    return matches.join(windows, "phrase_id").select(
        "item_id", "doc_no", "start", "end"
    )


def summarize_contamination(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Aggregate `find_benchmark_matches` per indexed row, including duplicate and empty rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match) and sorted
    ``item_ids``. Items with a null ID count toward ``n_hit`` but are omitted from ``item_ids``.
    """
    doc_window = Window.partitionBy("doc_no").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    uncovered_start = F.greatest("start", F.max("end").over(preceding_rows))
    hits = (
        matches.withColumn(
            "added", F.greatest(F.col("end") - uncovered_start, F.lit(0))
        )
        .groupBy("doc_no")
        .agg(F.sum("added").alias("n_hit"), F.collect_set("item_id").alias("item_ids"))
    )
    return (
        index.documents()
        .join(hits, "doc_no", "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        )
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` whose text contains a benchmark match, preserving all columns.

    Filtering depends only on the text, even when IDs are null or duplicated. Rows with null or
    empty text are kept.
    """
    fingerprint = F.xxhash64(docs["doc_id"], docs["text"])
    index_path = new_scratch_folder(docs.sparkSession, "postings")
    index = PositionalIndex.build(
        docs.select(fingerprint.alias("doc_id"), "text"), index_path
    )
    matched_docs = (
        find_benchmark_matches(index, benchmark, window, slop)
        .select("doc_no")
        .distinct()
    )
    contaminated = (
        index.documents()
        .join(matched_docs, "doc_no")
        .select(F.col("doc_id").alias("identity"))
    )
    contaminated = materialize(contaminated, "contaminated")

    key_filter = KeyFilter.of(contaminated, "identity")
    is_contaminated = fingerprint == contaminated["identity"]
    false_positives = key_filter.possible(docs, fingerprint).join(
        contaminated, is_contaminated, "anti"
    )
    return key_filter.ruled_out(docs, fingerprint).union(false_positives)
