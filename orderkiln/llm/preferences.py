"""Format chosen and rejected conversations for preference training using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderkiln.llm.tables import materialise
from orderkiln.operators.lookup import join_lookup

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a conversation turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of turns (`conv_id`, `turn`, `role`, `text`), matched on `conv_id`.

    `fork_turn` is the first turn where the conversations diverge. Earlier turns are rendered once as
    `prompt`, and the remaining turns form the `chosen` and `rejected` completions. Each completion's
    loss mask lists the spans covering the text and end-of-turn marker of every turn by the trained
    role, in code points with an exclusive end. A pair `is_trainable` if both completions have such a turn.

    Turns numbered from 0 up to `turns_per_row` (exclusive) go in `part` 0. Longer conversations are
    split across more rows, so no task has to collect a very large conversation. Identical conversations
    have only a prompt and a null `fork_turn`; a missing side is empty. A null role or text is treated
    as empty. Rows are deduplicated, and distinct rows with the same turn number are ordered by role
    and text. Rows with a null `conv_id` or `turn` are dropped. Other columns are ignored.
    """

    def prepare_turns(turns: DataFrame, side: str) -> DataFrame:
        filled_columns = [
            F.coalesce(column, F.lit("")).alias(column) for column in ("role", "text")
        ]
        return turns.select(
            "conv_id", "turn", *filled_columns, F.lit(side).alias("side")
        ).dropna()

    turns = materialise(
        prepare_turns(chosen, "chosen")
        .union(prepare_turns(rejected, "rejected"))
        .groupBy("conv_id", "turn", "role", "text")
        .agg(*[F.bool_or(F.col("side") == side).alias(side) for side in _SIDES])
    )
    turn = F.col("turn")
    is_trained_role = F.col("role") == template.trained_role
    fork_turn = F.min(F.when(F.col("chosen") != F.col("rejected"), turn))
    has_trained_turn = [
        F.max(F.when(F.col(side) & is_trained_role, turn)) >= fork_turn
        for side in _SIDES
    ]
    divergence_points = turns.groupBy("conv_id").agg(
        fork_turn.alias("fork_turn"),
        F.coalesce(has_trained_turn[0] & has_trained_turn[1], F.lit(False)).alias(
            "is_trainable"
        ),
    )

    in_prompt = F.coalesce(turn < F.col("fork_turn"), F.lit(True)).alias("in_prompt")
    grouped_turns = (
        join_lookup(turns, divergence_points, ["conv_id"])
        .groupBy(
            "conv_id",
            F.floor(turn / turns_per_row).alias("part"),
            "fork_turn",
            "is_trainable",
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("turn", "role", "text", *_SIDES, in_prompt))
            ).alias("turns")
        )
    )

    def get_completion_turns(side: str) -> Column:
        return F.filter("turns", lambda x: x[side] & ~x["in_prompt"])

    prompt_turns = F.filter("turns", lambda x: x["in_prompt"])
    return grouped_turns.select(
        "conv_id",
        "part",
        "fork_turn",
        "is_trainable",
        _render_turns(prompt_turns, template).alias("prompt"),
        *[
            _render_turns(get_completion_turns(side), template).alias(side)
            for side in _SIDES
        ],
        *[
            _build_loss_mask(get_completion_turns(side), template).alias(f"{side}_mask")
            for side in _SIDES
        ],
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_body(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(turn["text"], F.lit(template.end_of_turn))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(
            turns,
            lambda turn: F.concat(
                _render_header(turn, template), _render_body(turn, template)
            ),
        ),
        "",
    )


def _build_loss_mask(turns: Column, template: ChatTemplate) -> Column:
    """Compute loss mask spans from lengths rather than by searching, so template markers in a text cannot shift them."""

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_header(turn, template))
        end = start + F.length(_render_body(turn, template))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start long, end long>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).cast("long").alias("end"), empty_spans.alias("spans")),
        accumulate_turn,
    )["spans"]
