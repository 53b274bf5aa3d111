"""Queries that run the text operators on the tables in a data folder with default parameters."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import evaluate_once
from orderlake.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
)
from orderlake.llm.html_extraction import MainTextExtractor
from orderlake.llm.key_counts import TextBlocks
from orderlake.llm.language_models import ContextTreeModel, UnigramModel
from orderlake.llm.multi_index import MultiIndex
from orderlake.llm.near_duplicates import find_duplicate_groups
from orderlake.llm.positional_index import PositionalIndex
from orderlake.llm.sentence_pieces import SentencePieces, encode_documents
from orderlake.llm.sharding import shuffle_into_shards
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.toxicity import THRESHOLD, ToxicityModel
from orderlake.session import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the brute-force DuckDB reference for a query that can be expressed in SQL."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text("utf-8")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` documents as held out from training, by hashing ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels table, holding out a quarter of the documents."""
    labels = read(spark, sf_dir, "labels").filter(~is_held_out(4))
    return ToxicityModel.fit(read(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    score = evaluate_once(train_toxicity_model(spark, sf_dir).score(F.col("text")))
    return (
        read(spark, sf_dir, "documents")
        .select("doc_id", is_held_out(4).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    text = evaluate_once(MainTextExtractor.default().main_text(F.col("html")))
    pages = read(spark, sf_dir, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def sentence_piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = SentencePieces.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_documents(read(spark, sf_dir, "documents"), tokenizer)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    index = PositionalIndex.build(
        read(spark, sf_dir, "documents"), new_scratch_folder(spark, "postings")
    )
    matches = find_benchmark_matches(index, read(spark, sf_dir, "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return summarize_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = find_duplicate_groups(read(spark, sf_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def nearest_neighbours(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, sf_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    index = MultiIndex.build(vectors)
    return index.search(queries, k, index.candidates_for(queries, k))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context tree model and a unigram model.

    A seventh of the documents is held out when training both models.
    """
    docs = read(spark, sf_dir, "documents")
    train_docs = docs.filter(~is_held_out(7))
    unigram_model = UnigramModel.fit(train_docs)
    blocks = TextBlocks.of(docs)
    base_scores = unigram_model.score(blocks).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = ContextTreeModel.fit(train_docs).score(blocks).drop("doc_id")
    return base_scores.join(scores, "row_id").select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, balanced by row count."""
    text_bytes = F.coalesce("row.text", F.lit("")).cast("binary")
    return shuffle_into_shards(read(spark, sf_dir, "documents"), shards).select(
        "row.doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_checksums(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum."""
    folder = new_scratch_folder(spark, "token-files")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    write_token_files(read(spark, sf_dir, "documents"), folder, tokenizer_path, end_id)
    return read_token_files(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
