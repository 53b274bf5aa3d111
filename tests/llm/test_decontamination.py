"""Test phrase search and contamination detection against a brute-force scan."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from orderlake.llm import positional_index
from orderlake.llm.decontamination import (
    find_benchmark_matches,
    summarize_contamination,
    remove_contaminated,
)
from orderlake.llm.positional_index import PositionalIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    with_sequential_ids,
    generate_words,
)
from tests.support import (
    assert_rows_equal,
    frame,
    group_by_key,
    get_physical_plan,
    collect_sorted_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + n] for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words) - n + 1):
            if words[start : start + n] in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [positional_index.BROADCAST_BYTES, 0])
def test_contamination_matches_brute_force(spark, work, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(positional_index, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    passages = [generate_words(rng, size) for size in (30, 25, 10, 9, 3)]
    items = with_sequential_ids(
        [*map(" ".join, passages), "ba " * 12, "Çode", "two, WORDS", "...", None]
    )
    items += [items[0], (20, items[1][1]), (None, "one")]
    texts = [
        *EDGE_CASE_TEXTS,
        "ba " * 15,
        " ".join(generate_words(rng, 30_000) + passages[2]),
    ]
    for _ in range(60):
        excerpts = [
            rng.choice(passages)[rng.choice([0, 0, 4]) :][: rng.randint(8, 20)]
            for _ in "ab"
        ]
        texts.append(
            rng.choice([" ", "_", ",\n"])
            .join([*excerpts[0], "x", *excerpts[1]])
            .title()
        )
    rows = [
        *with_sequential_ids(texts),
        (None, texts[20]),
        (3, texts[3]),
        (3, texts[21]),
    ]

    index = PositionalIndex.build(create_docs_df(spark, rows), work / "index")
    report_df = summarize_contamination(
        index, find_benchmark_matches(index, create_docs_df(spark, items, ITEMS_SCHEMA))
    )
    assert_rows_equal(
        report_df,
        [(doc_id, *reference_contamination(text, items)) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


def test_writes_all_postings_without_shuffle_or_aggregation(spark, work, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = [
        *with_sequential_ids(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        (3, "one"),
        (3, "one two one"),
    ]
    index = PositionalIndex.build(create_docs_df(spark, rows), work / "index")
    assert plans and not re.search("Sort|Exchange|Aggregate|Window", "".join(plans))

    postings = collect_sorted_rows(
        index.postings.filter("term IS NOT NULL"), "doc_no", "position", "term"
    )
    postings_by_doc = group_by_key(
        (doc_no, (position, term.encode())) for doc_no, position, term in postings
    )
    actual = [
        (doc_id, n_words, *postings_by_doc.get(doc_no, []))
        for doc_no, doc_id, n_words in collect_sorted_rows(index.documents())
    ]
    expected = [
        (doc_id, len(split_words(text)), *enumerate(split_words(text)))
        for doc_id, text in rows
    ]
    assert Counter(actual) == Counter(expected)


def test_proximity_search_respects_term_order_and_slop(spark, work):
    rng, slop = random.Random(2), 2
    texts = [rng.choices("abcd", k=40) for _ in range(5)]
    phrases = with_sequential_ids(
        [*(rng.choices("abcd", k=size) for size in (1, 2, 3, 4, 5)), [*"aaa"], []]
    )
    expected = []
    for phrase_id, terms in phrases[:-1]:
        pattern = re.compile(".*?".join(terms))
        for doc_id, text in with_sequential_ids(map("".join, texts)):
            matches = (
                pattern.match(text, start, start + len(terms) + slop)
                for start in range(len(text))
            )
            expected += [
                (phrase_id, doc_id, *match.span()) for match in matches if match
            ]

    PositionalIndex.build(
        create_docs_df(spark, with_sequential_ids(map(" ".join, texts))), work / "index"
    )
    index = PositionalIndex.open(spark, work / "index")
    matches_df = index.search(
        frame(spark, "phrase_id long, terms array<string>", phrases), slop
    )
    matches_df = matches_df.join(index.documents(), "doc_no")
    assert_rows_equal(
        matches_df.select("phrase_id", "doc_id", "start", "end"), expected
    )


def test_removes_contaminated_rows_by_text_regardless_of_id(spark):
    clean_rows = [(1, "a known"), (1, "a known"), (2, None), (None, "")]
    docs_df = create_docs_df(
        spark, [*clean_rows, (1, "A known answer."), (None, "not a known answer")]
    )
    clean_df = remove_contaminated(
        docs_df, frame(spark, ITEMS_SCHEMA, [(1, "a known answer")])
    )
    assert clean_df.schema == docs_df.schema
    assert collect_sorted_rows(clean_df, "doc_id", "text") == clean_rows
