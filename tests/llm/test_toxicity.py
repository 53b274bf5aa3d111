"""Test the toxicity model on held-out texts, using made-up words as insults."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.toxicity import THRESHOLD, ToxicityModel, remove_toxic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_sequential_ids,
    generate_words,
)
from tests.support import read_records, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grubnik", "sploat", "bakomifel", "wörzel", "snit"]


def generate_labeled_docs(seed: int, num_docs: int) -> tuple[list[tuple], list[tuple]]:
    rng, texts = random.Random(seed), []
    for doc_id in range(num_docs):
        words = generate_words(rng, rng.randint(5, 200)) + rng.sample(INSULTS, 3) * (
            doc_id % 5 == 0
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    return with_sequential_ids(texts), [
        (doc_id, int(doc_id % 5 == 0)) for doc_id in range(num_docs)
    ]


def fit(
    spark, docs: list[tuple], labels: list[tuple], **sample_limits
) -> ToxicityModel:
    return ToxicityModel.fit(
        create_docs_df(spark, docs),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        **sample_limits,
    )


def score_texts(spark, model: ToxicityModel, texts: list) -> list[float]:
    scored_df = create_docs_df(spark, with_sequential_ids(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs, labels = generate_labeled_docs(1, 300)
    near_duplicates = [(1000 + i, f"{docs[5][1]} {i}") for i in range(40)]
    docs += [(None, "x"), (900, None), docs[0], *near_duplicates]
    labels += [
        (None, 1),
        (900, 0),
        (1, None),
        (901, 1),
        *((1000 + i, 1) for i in range(40)),
    ]
    return fit(spark, docs, labels)


def test_classifies_unseen_texts(spark, model):
    docs, labels = generate_labeled_docs(2, 200)
    scores = score_texts(spark, model, [text for _, text in docs])
    assert [int(score >= THRESHOLD) for score in scores] == [
        label for _, label in labels
    ]


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 700_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 10**6,
        long_text,
        f"{long_text} SNIT, Grubnik! wörzel",
    ]
    *non_toxic_scores, toxic_score = score_texts(spark, model, texts)
    assert non_toxic_scores[:3] == [0, 0, 0]
    assert max(non_toxic_scores) < THRESHOLD <= toxic_score <= 1


def test_filtering_preserves_schema_and_duplicate_rows(spark, model):
    docs_df = create_docs_df(
        spark, [(1, "ba ko"), (1, "ba ko"), (1, "snit sploat grubnik"), (None, None)]
    )
    filtered_df = remove_toxic(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (1, "ba ko"),
        (1, "ba ko"),
        (None, None),
    ]


@pytest.mark.parametrize("bounds", [{"max_rows": 2}, {"max_bytes": 0}])
def test_model_with_insufficient_training_data_flags_nothing(spark, bounds):
    undertrained_model = fit(spark, *generate_labeled_docs(1, 300), **bounds)
    assert not undertrained_model.dictionaries.toxic.strip(b"\0")
    assert (
        max(score_texts(spark, undertrained_model, ["snit sploat grubnik", "ba"]))
        < THRESHOLD
    )


def test_held_out_precision_and_recall(spark, large_corpus):
    results_by_id = {
        doc_id: row
        for doc_id, *row in collect_sorted_rows(
            queries.toxicity_scores(spark, large_corpus)
        )
    }
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in results_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_records(large_corpus, "labels")
        if results_by_id[label.doc_id][0]
    ]
    toxic_ids = {label.doc_id for label in held_out_labels if label.toxic}
    flagged_ids = {
        label.doc_id for label in held_out_labels if results_by_id[label.doc_id][2]
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * max(len(toxic_ids), len(flagged_ids))
