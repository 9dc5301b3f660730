"""Test that conversations round-trip losslessly through chat formatting. All turns are synthetic."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from movemerit.llm.chat import ChatTemplate, digest_chats, format_chats
from movemerit.llm.queries import chat_round_trip
from movemerit.sources.tables import Tables
from tests.builders import collect_by_key
from tests.llm.brute_force import digest
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns

DIGEST_COLUMNS = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256")


@pytest.fixture
def turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: spark.createDataFrame(rows, schema)


def compute_expected_digests(rows):
    """Compute each conversation's expected digests from rows sorted by conversation and turn."""
    expected = {}
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )
    return expected


def test_matches_reference_on_corpus(spark, company_dir):
    conversations_df = Tables(spark, company_dir).as_delivered("conversations")
    actual = collect_by_key(
        chat_round_trip(conversations_df), "conv_id", *DIGEST_COLUMNS
    )
    assert actual == compute_expected_digests(sorted(conversations_df.collect()))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[A]", ":\n", "$.", "~")]
)
def test_escapes_template_markers_in_text(turns, template):
    rng = random.Random(1)
    markers = [template.begin, template.separator, template.end, template.escape]
    parts = [*markers, *"".join(markers), *"0123\n", "### Assistant: "]
    texts = [
        *("".join(rng.choices(parts, k=9)) for _ in range(300)),
        *EDGE_CASE_TEXTS.values(),
    ]
    roles = ["user", "assistant", "assistant", None, "".join(markers)]
    rows = [(n // 7, n, rng.choice(roles), text) for n, text in enumerate(texts)]
    result = digest_chats(format_chats(turns(rows), template, block_turns=3), template)
    assert collect_by_key(
        result, "conv_id", *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)


def test_builds_segments_with_loss_mask(turns):
    turns_df = turns([(1, 0, "user", "hi"), (1, 1, "assistant", "a\\</turn>")])
    formatted_df = format_chats(turns_df, ChatTemplate(loss_on_end=True))
    assert collect_by_key(formatted_df, "position", "segments") == {
        0: [("<turn>user<says>", False), ("hi", False), ("</turn>", False)],
        1: [("<turn>assistant<says>", False), ("a\\0\\3", True), ("</turn>", True)],
    }


@pytest.mark.parametrize("block_turns", [1, 25, 1024])
def test_state_machine_flags_out_of_order_turns(turns, block_turns):
    expected_violations = {
        "system user assistant tool tool assistant": [],
        "user assistant user": [2],
        "assistant user assistant": [0],
        "user user assistant system user assistant": [1, 3],
        "user narrator assistant": [1, 2],
    }
    rows = [
        (conv_id, 10 * n - 20, role, "")
        for conv_id, roles in enumerate(expected_violations)
        for n, role in enumerate(roles.split())
    ]
    formatted_df = format_chats(turns(rows), block_turns=block_turns)
    flagged_positions = F.sort_array(
        F.collect_list(F.when(~F.col("in_order"), F.col("position")))
    )
    assert dict(
        formatted_df.groupBy("conv_id").agg(flagged_positions).collect()
    ) == dict(enumerate(expected_violations.values()))
    assert [
        row.conv_id
        for row in digest_chats(formatted_df).filter("well_ordered").collect()
    ] == [0]


def test_handles_nulls_ties_duplicates_and_empty_input(turns):
    rows = [
        (None, 0, "assistant", "no conversation"),
        (1, 0, None, None),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "b"),
        (1, None, "assistant", "last"),
    ]
    result = chat_round_trip(with_clashing_columns(turns(rows[::-1])))
    assert collect_by_key(
        result, "conv_id", *DIGEST_COLUMNS
    ) == compute_expected_digests(rows)
    assert chat_round_trip(turns([])).collect() == []


@pytest.mark.parametrize(
    "fields",
    [{"escape": ""}, {"end": "<turn>"}, {"end": "\\n"}, {"end": "1>"}, {"begin": "##"}],
)
def test_rejects_ambiguous_templates(fields):
    with pytest.raises(ValueError):
        ChatTemplate(**fields)
