"""Tests for the built-in queries and the corpus pipeline on sample data and empty tables."""

import zlib
from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlake.llm import queries
from tests.llm.corpus import create_docs_df
from tests.support import (
    assert_rows_equal,
    read_records,
    collect_sorted_rows,
    started_together,
)

EXPECTED_SCHEMAS = {
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.page_main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.sentence_piece_ids: (
        ENCODED := "doc_id bigint, token_ids array<int>, n_tokens bigint, round_trip boolean"
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    queries.near_duplicate_groups: (
        "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    ),
    queries.nearest_neighbours: "query_id bigint, rank int, vec_id bigint, score double",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, bits_per_byte double"
    ),
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.token_file_checksums: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    corpus_pipeline.run: ENCODED,
}


def run_duckdb_query(
    query_name: str, documents: pa.Table, data_dir: str
) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        connection.register("benchmark", pq.read_table(f"{data_dir}/benchmark.parquet"))
        return connection.execute(queries.get_reference_sql(query_name)).fetchall()


@pytest.fixture(scope="module")
def empty_runs(request, spark, sample_shop, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-texts")
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_shop}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")

    def run_query(query) -> tuple[str, list]:
        result_df = query(spark, str(data_dir))
        return ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    test_func = test_empty_tables_give_no_rows_in_the_usual_columns
    with started_together(
        request, test_func, lambda query: partial(run_query, query)
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_tables_give_no_rows_in_the_usual_columns(request, empty_runs, query):
    assert empty_runs[request.node.name].result() == (EXPECTED_SCHEMAS[query], [])


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_shop, query):
    documents = pq.read_table(f"{sample_shop}/documents.parquet")
    expected = run_duckdb_query(query.__name__, documents, sample_shop)
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(query(spark, sample_shop), expected)


def test_shard_sizes_and_checksums_match_source_text(spark, sample_shop):
    bytes_by_id = {
        row.doc_id: row.text.encode() for row in read_records(sample_shop, "documents")
    }
    actual_df = queries.document_shards(spark, sample_shop).select(
        "doc_id", "size", "text_crc32"
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, len(text) + 1, zlib.crc32(text))
            for doc_id, text in bytes_by_id.items()
        ],
    )


def test_pipeline_applies_filters_sequentially(spark, sample_shop):
    documents = pq.read_table(f"{sample_shop}/documents.parquet")

    def filter_by_ids(ids: set[int]) -> pa.Table:
        return documents.filter(
            [doc_id in ids for doc_id in documents["doc_id"].to_pylist()]
        )

    scores = collect_sorted_rows(queries.toxicity_scores(spark, sample_shop))
    non_toxic_ids = {doc_id for doc_id, *_, predicted in scores if not predicted}
    groups = run_duckdb_query(
        "near_duplicate_groups", filter_by_ids(non_toxic_ids), sample_shop
    )
    deduped_ids = {doc_id for doc_id, *_, kept in groups if kept}
    contamination_rows = run_duckdb_query(
        "benchmark_contamination", filter_by_ids(deduped_ids), sample_shop
    )
    clean_ids = {
        doc_id for doc_id, *_, contaminated in contamination_rows if not contaminated
    }
    assert (
        len(documents)
        > len(non_toxic_ids)
        > len(deduped_ids)
        > len(clean_ids)
        > len(documents) / 2
    )
    encoded_df = corpus_pipeline.run(spark, sample_shop)
    assert collect_sorted_rows(encoded_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in sorted(clean_ids)
    ]


def test_all_stages_handle_edge_case_rows(spark, sample_shop):
    benchmark_text = read_records(sample_shop, "benchmark")[0].text
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "TWICE"),
    ]
    docs_df = input_df = create_docs_df(
        spark, [*rows, (5, benchmark_text), (6, " ".join(map(str, range(100_000))))]
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(spark, docs_df, sample_shop).checkpoint()
    assert collect_sorted_rows(docs_df, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in (1, 2, 3, 6, None)
    ]
