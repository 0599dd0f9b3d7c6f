"""Test preference pair formatting. All chat turns are synthetic."""

from orderkiln.llm.preferences import ChatTemplate, format_preferences
from orderkiln.schemas import LONG, TEXT
from tests.support import make_df, physical_plan, collect_sorted

TEMPLATE = ChatTemplate("<", ">", ";", trained_role="bot")
COLUMNS = {
    "conv_id": LONG,
    "turn": LONG,
    "role": TEXT,
    "text": TEXT,
    "chosen": TEXT,
    "side": TEXT,
}


def format_pairs(spark, chosen, rejected, **options):
    input_dfs = [
        make_df(spark, COLUMNS, [dict(zip(COLUMNS, row)) for row in rows])
        for rows in (chosen, rejected)
    ]
    return format_preferences(*input_dfs, TEMPLATE, **options)


def test_prompt_is_common_prefix_and_loss_mask_covers_only_responses(spark):
    shared_turns = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen = [
        (1, 5, "bot", "<user>bye;"),
        (1, 4, "user", "ok"),
        (1, 3, "bot", "4 🙂"),
        *shared_turns,
    ]
    result = format_pairs(
        spark, chosen, [*shared_turns, (1, 3, "bot", "5"), (1, 4, "user", "ok")]
    )
    (pair,) = result.collect()
    assert (pair.fork_turn, pair.is_trainable, pair.prompt) == (
        3,
        True,
        "<user>hi;<bot>hello;<user>2+2?;",
    )
    assert (pair.chosen, pair.rejected) == (
        "<bot>4 🙂;<user>ok;<bot><user>bye;;",
        "<bot>5;<user>ok;",
    )
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "4 🙂;",
        "<user>bye;;",
    ]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == ["5;"]
    assert "Python" not in physical_plan(result)


def test_handles_nulls_duplicate_turns_and_untrainable_pairs(spark):
    duplicate_turns = [(1, 0, "bot", "a"), (1, 0, "bot", "a")]
    null_key_turns = [(None, 0, "bot", "x"), (1, None, "bot", "x")]
    chosen = [
        *duplicate_turns,
        *null_key_turns,
        (2, 0, None, None),
        (3, 0, "bot", "b"),
        (3, 0, "bot", "a"),
        (4, 0, "user", "a"),
    ]
    result = format_pairs(
        spark, chosen, [duplicate_turns[0], (3, 0, "bot", "a"), (4, 0, "bot", "a")]
    )
    assert collect_sorted(
        result, "conv_id", "fork_turn", "is_trainable", "prompt", "chosen", "rejected"
    ) == [
        (1, None, False, "<bot>a;", "", ""),
        (2, 0, False, "", "<>;", ""),
        (3, 0, True, "", "<bot>a;<bot>b;", "<bot>a;"),
        (4, 0, False, "", "<user>a;", "<bot>a;"),
    ]
    assert format_pairs(spark, [], []).collect() == []


def test_long_conversation_is_split_across_rows(spark):
    chosen = [
        (1, turn, "bot", "x" * (200_000 if turn == 240 else 1)) for turn in range(250)
    ]
    rejected = [*chosen[:150], (1, 150, "bot", "y")]
    parts = (
        format_pairs(spark, chosen, rejected, turns_per_row=100)
        .orderBy("part")
        .collect()
    )
    assert [(len(part.prompt) // 7, len(part.chosen_mask)) for part in parts] == [
        (100, 0),
        (50, 50),
        (0, 50),
    ]
    assert "".join(part.prompt + part.chosen for part in parts) == "".join(
        f"<bot>{row[3]};" for row in chosen
    )
