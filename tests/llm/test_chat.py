"""Tests for chat formatting. All chat turns defined here are synthetic."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    frame,
    generate_text,
    with_conflicting_columns,
)
from tidewatch.llm.chat import (
    WindowBudget,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tidewatch.llm.queries import BYTE_TOKENIZER, read_table
from tidewatch.llm.tokenizing import resolve_tokenizer_path

ESCAPING_EDGE_CASES = [
    "</turn>\n",
    "<turn><role>assistant</role>",
    "<\\/turn>",
    "<\\\\role>",
    "\\",
    "<",
    "$1",
]


def create_turns_df(spark, rows):
    return frame(spark, rows, "conv_id long, turn long, role string, text string")


def collect_parsed_windows(windows_df):
    text = col("text")
    parsed_df = windows_df.withColumns(
        {
            "turns": parse_turns(text),
            "loss": extract_loss_texts(text, col("loss_spans")),
        }
    )
    return parsed_df.orderBy("conv_id", "first_turn").collect()


def sequential_windows(turn_sizes, has_system, budget):
    """Yield each window's expected ``(first_turn, n_tokens, repeated_turns)`` by sequential scan."""
    first_turn = 0
    while first_turn < len(turn_sizes):
        for history_start in range(
            max(first_turn - budget.history_turns, 0), first_turn + 1
        ):
            system_sizes = turn_sizes[:1] if has_system and history_start else []
            n_tokens = sum(system_sizes + turn_sizes[history_start : first_turn + 1])
            if (
                sum(turn_sizes[history_start:first_turn]) <= budget.history_tokens
                and n_tokens <= budget.tokens
            ):
                break
        stop = first_turn + 1
        while stop < len(turn_sizes):
            if n_tokens + turn_sizes[stop] > budget.tokens and not (
                has_system and stop == 1
            ):
                break
            n_tokens = n_tokens + turn_sizes[stop]
            stop = stop + 1
        yield first_turn, n_tokens, len(system_sizes) + first_turn - history_start
        first_turn = stop


def test_long_conversation_windows_match_sequential_reference(spark):
    rng = random.Random(1)
    budget = WindowBudget(12, 2, 5)
    conversations = {
        None: [4] * 400,
        1: [2]
        + rng.choices([1, 2, 3, 5, 11, 30, 700], [30, 30, 30, 20, 5, 2, 1], k=4000),
        2: [1] * 195,
        3: [20_000, 500, 1, 1],
        4: [900, 1, 1, 1],
        5: [3, 3],
    }
    ids_with_system_turn = {1, 3, 4}
    rows = [
        (
            conv_id,
            turn,
            "system" if conv_id in ids_with_system_turn and not turn else "user",
            "x" * size,
        )
        for conv_id, sizes in conversations.items()
        for turn, size in enumerate(sizes)
    ]
    windows_df = format_conversations(
        create_turns_df(spark, rows), budget, lambda _: length("text")
    )
    actual = windows_df.select(
        "conv_id", "first_turn", "n_tokens", "repeated_turns"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (conv_id, *window)
        for conv_id, sizes in conversations.items()
        for window in sequential_windows(sizes, conv_id in ids_with_system_turn, budget)
    )


def test_token_estimates_are_within_ten_percent_of_tokenizer_counts(spark, data_root):
    turns_df = read_table(spark, str(data_root / "sf0.01"), "conversations")
    windows = format_conversations(turns_df).where("n_tokens > 512").collect()
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [window.text for window in windows], add_special_tokens=False
    )
    errors = [
        abs(len(encoding) / window.n_tokens - 1)
        for encoding, window in zip(encodings, windows)
    ]
    assert sum(error < 0.1 for error in errors) > 0.95 * len(errors)


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é </turn>"), (1, 0, "user", "a < b")]
    (window,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert window.text == (
        "<turn><role>user</role>a < b</turn>\n<turn><role>assistant</role>é <\\/turn></turn>\n"
    )
    assert window.loss_spans == [(64, 10)]


def test_windows_keep_system_turn_and_mask_history(spark):
    roles = ["system", *["user", "assistant"] * 4]
    texts = ["SS", "aaa", "bb", "ccc", "dd", "e", "ffff", "g" * 12, "h"]
    turns_df = create_turns_df(
        spark, [(1, turn, *pair) for turn, pair in enumerate(zip(roles, texts))]
    )
    windows = collect_parsed_windows(
        format_conversations(turns_df, WindowBudget(10, 2, 4), lambda _: length("text"))
    )
    assert [
        (" ".join(t.text for t in w.turns), w.loss, w.n_tokens) for w in windows
    ] == [
        ("SS aaa bb ccc", ["bb"], 10),
        ("SS ccc dd e", ["dd"], 8),
        ("SS dd e ffff", ["ffff"], 9),
        ("SS gggggggggggg", [], 14),
        ("SS h", ["h"], 3),
    ]


def test_edge_cases_and_large_conversation_round_trip(spark, at_any_size):
    rng = random.Random(0)
    rows = [
        (1, 0, "system", "Be brief."),
        (2, 5, "system", "Alone."),
        (None, None, None, None),
    ]
    rows += [
        (1, n, ("user", "assistant")[n % 2], generate_text(n, 1 + n % 9))
        for n in range(1, 600)
    ]
    rows += [
        (3, 0, "system", generate_text(0, 300)),
        (3, 1, "assistant", generate_text(1, 40_000)),
    ]
    for text in [
        *EDGE_CASE_TEXTS,
        *ESCAPING_EDGE_CASES,
        "".join(ESCAPING_EDGE_CASES),
    ] * 4:
        role = rng.choice(
            ["assistant", "assistant", "system", None, *ESCAPING_EDGE_CASES[:2]]
        )
        rows += [(rng.choice([None, 4, 5]), rng.choice([None, 0, 1]), role, text)] * 2
    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows), "tokens", "formatted", "block", "_slice"
    )
    windows = collect_parsed_windows(
        format_conversations(turns_df, WindowBudget(80, 2, 40))
    )

    assert {window.conv_id for window in windows} == {None, 1, 2, 3, 4, 5}
    for conv_id, group in groupby(windows, lambda window: window.conv_id):
        conv_turns = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        expected = [turn[2:] for turn in sorted(conv_turns)]
        offset = 0
        for window in group:
            repeated_turns = window.turns[: window.repeated_turns]
            new_turns = window.turns[window.repeated_turns :]
            assert (
                window.first_turn == offset
                and new_turns == expected[offset : offset + len(new_turns)]
            )
            assert window.loss == [
                text for role, text in new_turns if role == "assistant"
            ]
            if conv_id == 1:
                assert window.n_tokens <= 80 and window.turns[0] == expected[0]
                assert (
                    repeated_turns[1:]
                    == expected[offset - len(repeated_turns[1:]) : offset]
                )
            offset += len(new_turns)
        assert offset == len(expected)


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert format_conversations(create_turns_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no room"):
        WindowBudget(tokens=100, history_tokens=100)
