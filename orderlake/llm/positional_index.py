"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

The index is partitioned by document: each task writes the postings for its documents as one
segment. Building therefore needs no shuffle, and even the most frequent term's posting list is
spread across all segments. Searches fetch posting lists with a join, which does not need ordered
input, so postings are written unsorted and a task never has to buffer them for a sort.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.frames import KeyFilter, materialize, materialize_with_metrics

# Applied after lowercasing: matches digits, a-z, and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_BYTES = 64 << 20
LEADING_TERMS = 2

_ROW_BYTES = 64
_MATCH_KEYS = ["phrase_id", "doc_no", "start"]


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters. Null yields an empty array."""
    is_ascii = F.length(text) == F.octet_length(text)
    ascii_lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered)
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings with ``term``, ``doc_no`` and a zero-based word ``position``.

    Every indexed row gets a unique ``doc_no``, even if its ``doc_id`` is null or duplicated.
    A sentinel posting with a null term marks the end of each document and carries its ``doc_id``.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, location: str) -> "PositionalIndex":
        """Index every word in ``docs`` (doc_id, text) and write the postings to a new folder."""
        terms = F.concat(
            tokenize_words(F.col("text")), F.array(F.lit(None).cast("string"))
        )
        postings = (
            docs.select(
                "doc_id", F.monotonically_increasing_id().alias("doc_no"), "text"
            )
            .select("doc_id", "doc_no", F.posexplode(terms).alias("position", "term"))
            .withColumn("doc_id", F.when(F.col("term").isNull(), F.col("doc_id")))
        )
        postings.write.parquet(location, compression="zstd")
        return cls.open(docs.sparkSession, location)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PositionalIndex":
        """Open an existing index at ``location``."""
        return cls(spark.read.parquet(location))

    def documents(self) -> DataFrame:
        """Return ``doc_no``, ``doc_id`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(F.col("term").isNull())
        return sentinels.select(
            "doc_no", "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases`` (a unique phrase_id and a terms array).

        A phrase matches where its terms appear in order with at most ``slop`` other words between
        the first and the last. Returns ``phrase_id``, ``doc_no``, ``start`` and the exclusive
        ``end`` of the shortest match at each start. An empty phrase never matches.

        The posting lists of each phrase's rarest terms are shifted by the term's offset in the
        phrase and intersected. The longer lists of the other terms are probed only at the
        resulting candidate positions.
        """
        total_bytes = F.sum(F.octet_length("term") + _ROW_BYTES)
        terms, size_bytes = materialize_with_metrics(
            self._rank_by_rarity(phrases), "phrase-terms", total_bytes
        )
        is_leading = F.col("rarity") <= LEADING_TERMS
        rare_postings = self._postings_near(terms.filter(is_leading), "term")
        # Above the threshold both sides are shuffled, and Spark splits the skewed partitions
        # caused by frequent terms.
        if (size_bytes or 0) <= BROADCAST_BYTES:
            terms = F.broadcast(terms)

        leading_matches = rare_postings.join(terms.filter(is_leading), "term")
        candidates = materialize(
            leading_matches.withColumn("drift", _allowed_position_shifts(slop))
            .withColumn("start", F.col("position") - F.col("offset") - F.col("drift"))
            .groupBy(
                *_MATCH_KEYS, F.least("length", F.lit(LEADING_TERMS)).alias("needed")
            )
            .agg(F.bit_or(F.expr("shiftleft(1, rarity)")).alias("found"))
            .filter(F.bit_count("found") == F.col("needed"))
            .select(*_MATCH_KEYS),
            "phrase-candidates",
        )
        expected_postings = (
            candidates.join(terms, "phrase_id")
            .withColumn("drift", _allowed_position_shifts(slop))
            .withColumn("position", F.col("start") + F.col("offset") + F.col("drift"))
        )
        doc_postings = self._postings_near(candidates, "doc_no")
        return _filter_ordered_matches(
            expected_postings.join(doc_postings, ["doc_no", "position", "term"])
        )

    def _postings_near(self, df: DataFrame, key: str) -> DataFrame:
        """Prefilter postings to those that may join ``df`` on ``key``, so the rest are not shuffled."""
        return KeyFilter.of(df, key).possible(self.postings, F.col(key))

    def _rank_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending frequency, dropping phrases with an unindexed term."""
        terms = phrases.select(
            "phrase_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = materialize(
            self._postings_near(terms, "term").groupBy("term").count(), "term-counts"
        )
        phrase_window = Window.partitionBy("phrase_id")
        return (
            terms.join(term_counts, "term")
            .withColumn(
                "rarity", F.row_number().over(phrase_window.orderBy("count", "offset"))
            )
            .withColumn("known", F.count("*").over(phrase_window))
            .filter(F.col("known") == F.col("length"))
            .drop("count", "known")
        )


def _allowed_position_shifts(slop: int) -> Column:
    """Generate shifts 0 to ``slop`` for each term. The first term anchors the match, so it gets 0."""
    if not slop:
        return F.lit(0)
    return F.explode(
        F.sequence(F.lit(0), F.when(F.col("offset") > 0, slop).otherwise(0))
    )


def _filter_ordered_matches(term_matches: DataFrame) -> DataFrame:
    """Keep the start positions where all terms matched in order, with non-decreasing ``drift``."""

    def extend_match(acc: Column, term: Column) -> Column:
        is_next_term = (term.offset == acc.offset + 1) & (term.drift >= acc.drift)
        return F.when(is_next_term, term).otherwise(acc)

    terms = F.sort_array(F.collect_list(F.struct("offset", "drift")))
    initial = F.struct(F.lit(-1).alias("offset"), F.lit(0).alias("drift"))
    return (
        term_matches.groupBy(*_MATCH_KEYS, "length")
        .agg(F.aggregate(terms, initial, extend_match).alias("last"))
        .filter(F.col("last.offset") == F.col("length") - 1)
        .select(
            *_MATCH_KEYS,
            (F.col("start") + F.col("length") + F.col("last.drift")).alias("end")
        )
    )
