"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the previous stage's output, and the data directory that contains the
labels and the benchmark. Every stage except the last preserves the input schema.

Usage: ``python corpus_pipeline.py DATA_FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.decontamination import remove_contaminated
from orderlake.llm.frames import materialize
from orderlake.llm.near_duplicates import remove_near_duplicates
from orderlake.llm.queries import (
    PIECE_MODEL,
    read,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from orderlake.llm.sentence_pieces import SentencePieces, encode_documents
from orderlake.llm.toxicity import remove_toxic
from orderlake.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model. Null and empty texts are kept."""
    return remove_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate cluster.

    Rows with no words or a null ID are kept.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as SentencePiece IDs and decode them back. Null or empty text has no IDs."""
    return encode_documents(
        docs, SentencePieces.load(resolve_tokenizer_path(PIECE_MODEL))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and store the encoded documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
