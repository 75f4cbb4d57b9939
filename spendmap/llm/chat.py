"""Conversations as training windows of a bounded number of tokens, in SQL functions only.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
Prefix sums of the turns' tokens cut a conversation between turns, each window taking as many new
turns as fit. Every window opens with the system turn and repeats the latest earlier turns that fit
its history allowance. The loss mask covers an assistant's text only where it is new.

A conversation of any length is safe: its prefix sums are taken in blocks, and it is cut in
segments of a few dozen windows that are worked on apart. Where turn numbers make poor blocks,
being missing, repeated or far apart, the sums are taken in even slices of the sorted turns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmap.llm.expressions import let
from spendmap.operators.joins import Dimension
from spendmap.operators.ranking import with_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# A turn's two markers and two line breaks.
MARKER_TOKENS = 4

# The most turns of a block, and blocks of a conversation, that one task sums.
MAX_ROWS_PER_TASK = 65_536

_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TokenBudget:
    """The tokens of a window, those of them that may be history, and the windows of a segment."""

    tokens: int = 1024
    history: int = 256
    segment_windows: int = 32

    def __post_init__(self) -> None:
        if not 0 <= self.history < self.tokens or self.segment_windows < 1:
            raise ValueError(
                "The history must be shorter than a window, and a segment not empty."
            )


def estimate_tokens(text: Column) -> Column:
    """A count that needs no vocabulary: one token per four letters, three digits or other sign."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ \p{L}\p{N}]"))


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no text can spell a marker."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """One row per window for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The columns are ``conv_id``, ``first_turn`` (the place of its first new turn, from 0),
    ``n_repeated`` (the turns before that one), ``n_tokens``, ``over_budget``, ``text`` and
    ``loss_spans`` (``start`` from 0 and ``length`` in code points). A turn is never cut: one that
    does not fit beside the system turn gets a window that is over budget. The system turn is a
    first turn of that role within half the budget; a longer one is an ordinary turn.

    Turns go by ``turn`` with nulls last, and ties by role and text. Repeated rows are all kept. A
    null role or text is empty, rows with a null ``conv_id`` are one conversation, and other columns
    are ignored. ``task_rows`` changes how the work is spread, never the result.
    """
    segments = format_segments(turns, budget, count_tokens, task_rows)
    return segments.select("conv_id", F.inline("windows"))


def format_segments(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """The same ``windows`` in one array per segment, and whether that ``is_whole`` conversation.

    A conversation within one block is complete where its prefix sums are taken. Only the turns of
    longer ones are shuffled a second time.
    """
    turns = _render_turns(turns, count_tokens)
    unwieldy = _find_skewed_conversations(turns, task_rows)
    if unwieldy.isEmpty():
        rows = _segment_by_blocks(turns, budget)
    else:
        turns = turns.withColumn("conversation", F.struct("part.conv_id"))
        turns = Dimension.of(unwieldy, "conversation").attach(turns)
        rows = _segment_by_blocks(turns.filter(F.col("load").isNull()), budget)
        rows = rows.union(
            _segment_by_slices(turns.filter(F.col("load").isNotNull()), budget)
        )
    windows = let(
        F.col("turns"), lambda turns: _windows(turns, F.col("origin"), budget)
    )
    formatted = F.transform(windows, lambda window: _format_window(window, budget))
    return rows.select("conv_id", "is_whole", formatted.alias("windows"))


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted window, as they were given."""

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(
            F.replace(parts[0], F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
        )
        return F.struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    turns = F.split(text, rf"\Q{TURN_END}\E")
    return F.transform(F.filter(turns, lambda turn: turn != ""), parse)


def extract_loss_texts(text: Column, spans: Column) -> Column:
    """The texts under a window's loss mask, as they were given."""
    return F.transform(
        spans, lambda span: unescape(F.substr(text, span["start"] + 1, span["length"]))
    )


def _render_turns(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    role = F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25"))
    block = F.floor(F.col("turn") / _TURNS_PER_BLOCK).alias("block")
    rows = turns.select(
        F.struct("conv_id", block).alias("part"),
        "turn",
        escape(F.replace(role, F.lit("\n"), F.lit("%0A"))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    tokens = count_tokens(F.col("role")) + count_tokens(F.col("text")) + MARKER_TOKENS
    return rows.withColumn("tokens", tokens.cast("bigint"))


def _find_skewed_conversations(turns: DataFrame, task_rows: int) -> DataFrame:
    """Each ``conversation`` whose blocks would put too large a ``load`` of rows on one task."""
    blocks = turns.groupBy("part").count()
    conversations = blocks.groupBy(F.struct("part.conv_id").alias("conversation"))
    loads = conversations.agg(F.greatest(F.max("count"), F.count("*")).alias("load"))
    return loads.filter(F.col("load") > task_rows)


def _segment_by_blocks(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    blocks = _compute_block_offsets(turns)
    short = _with_prefix_sums(turns, blocks.filter("is_only"))
    long = _with_prefix_sums(turns, blocks.filter(~F.col("is_only")))
    return _build_segments(short, "part", budget).union(
        _build_segments(long, "part.conv_id", budget)
    )


def _segment_by_slices(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    summed = with_running_totals(
        turns, ["conversation"], _turn_sort_order(), turns=F.lit(1), tokens="tokens"
    )
    sums = {
        "place": F.col("running_turns") - 1,
        "start": F.col("running_tokens") - F.col("tokens"),
        "whole": F.col("total_tokens"),
    }
    return _build_segments(summed.withColumns(sums), "part.conv_id", budget)


def _turn_sort_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _compute_block_offsets(turns: DataFrame) -> DataFrame:
    """``place`` and ``start``, the turns and tokens before each block, and the ``whole`` tokens."""
    conversation = Window.partitionBy("part.conv_id")
    blocks_so_far = conversation.orderBy(F.asc_nulls_last("part.block"))
    blocks = turns.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("tokens").alias("tokens")
    )
    return blocks.select(
        "part",
        (F.sum("n").over(blocks_so_far) - F.col("n")).alias("place"),
        (F.sum("tokens").over(blocks_so_far) - F.col("tokens")).alias("start"),
        F.sum("tokens").over(conversation).alias("whole"),
        (F.count("*").over(conversation) == 1).alias("is_only"),
    )


def _with_prefix_sums(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """The turns of some blocks, with ``place`` and ``start`` carried on to each turn."""
    so_far = Window.partitionBy("part").orderBy(*_turn_sort_order())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return turns.join(blocks.hint("merge"), "part").withColumns(
        {
            "place": F.col("place") + F.row_number().over(so_far) - 1,
            "start": F.col("start") + F.sum("tokens").over(so_far) - F.col("tokens"),
        }
    )


def _build_segments(
    turns: DataFrame, gathered_by: str, budget: TokenBudget
) -> DataFrame:
    """The ``turns`` that start from token ``origin`` on, after those that they may repeat."""
    span = budget.tokens * budget.segment_windows
    start = F.col("start")
    is_system = (
        (start == 0)
        & (F.col("role") == "system")
        & (2 * F.col("tokens") <= budget.tokens)
    )
    needed_until = F.least(
        F.when(~is_system, start + budget.history), F.col("whole") - 1
    )
    origins = F.sequence(start - start % span, needed_until, F.lit(span).cast("bigint"))
    turn = F.struct(
        "start", "place", "tokens", is_system.alias("is_system"), "role", "text"
    )
    return (
        turns.select(
            "part", "whole", F.explode(origins).alias("origin"), turn.alias("turn")
        )
        .groupBy(F.col(gathered_by).alias("gathered"), "origin")
        .agg(
            F.first("part.conv_id").alias("conv_id"),
            (F.first("whole") <= span).alias("is_whole"),
            F.sort_array(F.collect_list("turn")).alias("turns"),
        )
        .drop("gathered")
    )


def _windows(turns: Column, origin: Column, budget: TokenBudget) -> Column:
    """A segment's windows, each as its turns with ``is_new``."""
    system = F.when(turns[0]["is_system"], turns[0]["tokens"]).otherwise(0)

    def cut_before(cuts: Column, turn: Column) -> Column:
        """A cut has the token at which its ``new`` turns start, and its ``history`` before them."""
        latest = F.try_element_at(cuts, F.lit(-1))
        filled = system + turn["start"] + turn["tokens"] - latest["history"]
        spare = F.least(F.lit(budget.history), budget.tokens - system - turn["tokens"])
        earliest = turn["start"] - F.greatest(spare, F.lit(0))
        history = F.array_min(F.filter(turns["start"], lambda start: start >= earliest))
        cut = F.struct(
            turn["start"].alias("new"), F.greatest(history, system).alias("history")
        )
        return F.when(filled <= budget.tokens, cuts).otherwise(
            F.array_append(cuts, cut)
        )

    def between(cut: Column, following: Column) -> Column:
        def belongs(turn: Column) -> Column:
            in_time = following.isNull() | (turn["start"] < following["new"])
            return turn["is_system"] | ((turn["start"] >= cut["history"]) & in_time)

        return F.transform(
            F.filter(turns, belongs),
            lambda turn: turn.withField("is_new", turn["start"] >= cut["new"]),
        )

    own = F.filter(turns, lambda turn: turn["start"] >= origin)
    no_cuts = F.array().cast("array<struct<new:bigint,history:bigint>>")
    return let(
        F.aggregate(own, no_cuts, cut_before),
        lambda cuts: F.transform(cuts, lambda cut, n: between(cut, F.get(cuts, n + 1))),
    )


def _format_window(turns: Column, budget: TokenBudget) -> Column:
    n_tokens = F.aggregate(
        turns["tokens"], F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    return F.struct(
        F.filter(turns, lambda turn: turn["is_new"])[0]["place"].alias("first_turn"),
        F.size(F.filter(turns, lambda turn: ~turn["is_new"])).alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        F.array_join(F.transform(turns, _format_turn), "").alias("text"),
        _compute_loss_spans(turns).alias("loss_spans"),
    )


def _format_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END)
    )


def _compute_loss_spans(turns: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["chars"] + len(TURN_START) + F.length(turn["role"]) + 1
        length = F.length(turn["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        grown = F.array_append(state["spans"], span)
        is_target = turn["is_new"] & (turn["role"] == "assistant")
        return F.struct(
            (start + length + len(TURN_END)).alias("chars"),
            F.when(is_target, grown).otherwise(state["spans"]).alias("spans"),
        )

    no_spans = F.array().cast("array<struct<start:int,length:int>>")
    nothing = F.struct(F.lit(0).alias("chars"), no_spans.alias("spans"))
    return F.aggregate(turns, nothing, advance, lambda state: state["spans"])
