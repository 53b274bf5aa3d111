"""Tests for chat format round trips and turn spans in arbitrary templates, using synthetic turns."""

import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.chat import format_conversations
from orderlake.llm.chat_digests import digest_conversations
from orderlake.llm.chat_templates import InstructTemplate, Rendering, Turn, render
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df
from tests.support import (
    assert_rows_equal,
    group_by_key,
    get_physical_plan,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = InstructTemplate()
FRAGMENTS = [
    *"[]<>/\\s \n{}",
    "INST]",
    "[INST]",
    "</s>",
    "[ROLE]",
    "[TEXT]",
    "[ANSWER]",
    "probe",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
SAMPLE_CHAT = list(map(Turn, ["user", "assistant"] * 2, ["user", "hm|a", "", "so|b"]))


def extract_span_contents(rendering: Rendering) -> list[str]:
    text = rendering.text
    assert "".join(text[span.start : span.end] for span in rendering.spans) == text
    return [text[span.content_start : span.content_end] for span in rendering.spans]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.builds(
            Turn, st.sampled_from([*TEMPLATE.MARKERS]) | TEXT_STRATEGY, TEXT_STRATEGY
        ),
        min_size=1,
    )
)
def test_turns_round_trip_through_text_and_spans(turns):
    rendering = render(TEMPLATE, turns)
    assert TEMPLATE.parse(rendering.text) == turns and not rendering.rewrites_history
    assert list(map(TEMPLATE.unescape, extract_span_contents(rendering))) == [
        turn.text for turn in turns
    ]
    parsed_spans = [
        TEMPLATE.parse(rendering.text[span.start : span.end])
        for span in rendering.spans
    ]
    assert parsed_spans == [[turn] for turn in turns]


def test_spans_distinguish_content_from_identical_role_marker():
    rendering = render(
        lambda turns: "".join(f"{role}: {text}\n" for role, text in turns), SAMPLE_CHAT
    )
    assert rendering.spans[:2] == [
        ("user", 0, 6, 10, 11),
        ("assistant", 11, 22, 26, 27),
    ]


def test_render_detects_history_rewrites_and_locates_spans():
    def render_with_end_marker(turns) -> str:
        return "".join(f"<{role}>{text}" for role, text in turns) + "<end>"

    def render_without_prior_reasoning(turns) -> str:
        visible_turns = [
            *(Turn(role, text.rpartition("|")[2]) for role, text in turns[:-1]),
            turns[-1],
        ]
        return "".join(f"<{role}>{text}\n" for role, text in visible_turns)

    def render_last_two_turns(turns) -> str:
        return render_with_end_marker(turns[-2:])

    expected = {
        render_with_end_marker: ["user", "hm|a", "", "so|b"],
        render_without_prior_reasoning: ["user", "a", "", "so|b"],
        render_last_two_turns: ["", "", "", "so|b"],
    }
    for template, texts in expected.items():
        rendering = render(template, SAMPLE_CHAT)
        assert rendering.rewrites_history and extract_span_contents(rendering) == texts


def test_formats_edge_case_rows_and_skewed_conversations(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", "tool", None]
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"]
    turn_counts = {1: 1, 2: 6, 3: 7, 4: 12, None: 3, 5: 400}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(n_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in turn_counts.items()
        for _ in range(n_turns)
    ]
    rows += [(6, 0, "assistant", "long " * 200_000)] * 2
    formatted_df = format_conversations(
        create_docs_df(spark, rows, TURNS_SCHEMA), TEMPLATE, segment_turns=6
    )

    sorted_rows = sorted(
        (t is None, t or 0, r or "", x or "", c or 0) for c, t, r, x in rows
    )
    chats = group_by_key(
        (conv_id or None, Turn(role, text)) for *_, role, text, conv_id in sorted_rows
    )
    segments = group_by_key(
        (c, text)
        for c, _, text in collect_sorted_rows(
            formatted_df, "conv_id", "segment", "text"
        )
    )
    assert ["".join(segments[conv_id]) for conv_id in chats] == list(
        map(TEMPLATE, chats.values())
    )
    assert [len(segments[conv_id]) for conv_id in turn_counts] == [1, 1, 2, 2, 1, 67]

    expected = []
    for conv_id, turns in chats.items():
        turns_hash = sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = turns_hash, len(loss_text), sha256(loss_text.encode()).hexdigest()
        expected.append((conv_id, len(turns), *digests, len(TEMPLATE(turns)), False))
    assert_rows_equal(digest_conversations(formatted_df, TEMPLATE), expected)


def test_short_and_empty_inputs_are_digested_with_at_most_one_shuffle(spark):
    for rows in ([(1, 0, "user", "hello")], []):
        formatted_df = format_conversations(
            create_docs_df(spark, rows, TURNS_SCHEMA), TEMPLATE
        )
        digests_df = digest_conversations(formatted_df, TEMPLATE)
        assert (
            get_physical_plan(digests_df).count("Exchange hashpartitioning(conv_id")
            <= 1
        )
        assert len(collect_sorted_rows(digests_df)) == len(rows)
