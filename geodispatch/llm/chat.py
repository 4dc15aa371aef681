"""Format conversations as training examples within a token budget, using only Spark SQL.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Conversations that exceed the budget are split
into windows at turn boundaries. Each window starts with the system turn and some recent history. The loss mask
covers only the assistant turns that are new to the window, so every response is trained on exactly once.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions.scalars import let, literal
from geodispatch.llm.documents import TEXT
from geodispatch.llm.prefix_sums import MAX_ROWS_PER_TASK, prefix_sums_per_key

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# Markers from this and other common chat templates, which a tokenizer might interpret as control tokens.
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)
# Approximates a tokenizer: one token per punctuation mark or symbol, and one per six letters or digits of a word.
ESTIMATED_TOKENS = rf"regexp_count({TEXT}, r'[\p{{L}}\p{{N}}]{{1,6}}|\S')"

_SPECIAL_TOKENS_PER_TURN = 4
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role")


@dataclass(frozen=True)
class TokenBudget:
    """Token limits for a window and for the history it repeats. The system turn does not count as history."""

    tokens: int = 1024
    history_tokens: int = 256
    # Segment length in multiples of ``tokens``. Windows also end at segment boundaries, which bounds the row size.
    segment_windows: int = 32
    # Conversations with more turns than this have their prefix sums computed across multiple tasks.
    task_turns: int = MAX_ROWS_PER_TASK

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.segment_windows < 1:
            raise ValueError(
                "The history must be shorter than the budget, and a segment must hold a window."
            )


def format_conversations(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count_expr: str = ESTIMATED_TOKENS,
) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``) as one row per window.

    ``token_count_expr`` is a SQL expression that counts the tokens in a turn's text.

    Returns ``conv_id``; ``position``, the token offset of the window's first new turn in the conversation; ``text``;
    ``n_tokens``; ``n_repeated``, the number of leading turns repeated from earlier windows; and ``loss_spans``, each
    with a zero-based ``start`` and a ``length`` in characters.

    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its own window, flagged
    ``over_budget``. The first turn is the system turn if its role is ``system``. A null role or text is treated as
    empty. Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept. Rows with
    a null ``conv_id`` form one conversation. Other columns are read only by ``token_count_expr``.
    """
    normalised = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "coalesce(string(role), '') AS role",
        f"{TEXT} AS text",
        f"greatest(bigint({token_count_expr}), 0) + {_SPECIAL_TOKENS_PER_TURN} AS n_tokens",
    )
    prefix_sum_dfs = prefix_sums_per_key(
        normalised,
        "n_tokens",
        _TURN_SORT_COLUMNS,
        "conv_id",
        ["text"],
        budget.task_turns,
    )
    return reduce(
        DataFrame.unionByName, (_build_windows(df, budget) for df in prefix_sum_dfs)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding ``turns`` (role and text of each new turn) and ``targets`` (loss span texts)."""
    fields = (
        f"split(substring(written, {len(START) + 1}), {literal(re.escape(SEPARATOR))})"
    )
    turn = let(
        "f",
        fields,
        f"named_struct('role', {unescape_control_strings('f[0]')}, 'text', {unescape_control_strings('f[1]')})",
    )
    new_turns = f"filter(split(text, {literal(re.escape(END))}), (written, i) -> i >= n_repeated AND written != '')"
    target = unescape_control_strings("substring(text, span.start + 1, span.length)")
    return windows.withColumns(
        {
            "turns": F.expr(f"transform({new_turns}, written -> {turn})"),
            "targets": F.expr(f"transform(loss_spans, span -> {target})"),
        }
    )


def escape_control_strings(text: str) -> str:
    """Build a SQL expression that inserts a backslash after the first character of each control string in ``text``.

    Control strings that are already escaped get an additional backslash, so escaping is reversible.
    """
    pattern = "|".join(
        rf"{re.escape(control[0])}(?=\\*{re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return _replace_pattern(text, pattern, r"$0\\")


def unescape_control_strings(text: str) -> str:
    """Build a SQL expression that reverses :func:`escape_control_strings`."""
    pattern = "|".join(
        rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL_STRINGS
    )
    return _replace_pattern(text, pattern, "")


def _replace_pattern(text: str, pattern: str, replacement: str) -> str:
    may_match = " OR ".join(
        f"contains({text}, {literal(first_char)})"
        for first_char in sorted({c[0] for c in CONTROL_STRINGS})
    )
    return f"if({may_match}, regexp_replace({text}, {literal(pattern)}, {literal(replacement)}), {text})"


def _build_windows(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    return _render_windows(
        _split_into_windows(_split_into_segments(turns, budget), budget), budget
    )


def _split_into_segments(turns: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per conversation segment, with its sorted turns preceded by the earlier turns it may repeat."""
    segment_tokens = budget.tokens * budget.segment_windows
    is_system = "before = 0 AND role = 'system'"
    max_repeat_offset = f"if({is_system}, total - 1, least(before + {budget.history_tokens}, total - 1))"
    turn = (
        f"named_struct('start', before, 'stop', before + n_tokens, 'system', {is_system}, 'target', role = 'assistant',"
        f" 'head', concat({literal(START)}, {escape_control_strings('role')}, {literal(SEPARATOR)}), 'body', {escape_control_strings('text')})"
    )
    segment_ids = f"explode(sequence(before DIV {segment_tokens}, {max_repeat_offset} DIV {segment_tokens})) AS segment"
    grouped = turns.selectExpr("conv_id", f"{turn} AS turn", segment_ids).groupBy(
        "conv_id", "segment"
    )
    return grouped.agg(
        F.expr("sort_array(collect_list(turn)) AS turns"),
        F.expr(f"{budget.tokens} - max(if(turn.system, turn.stop, 0)) AS room"),
        F.expr(f"segment * {segment_tokens} AS origin"),
    )


def _split_into_windows(segments: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window with its turns, starting a new window whenever a turn would overflow the current one.

    A window repeats earlier turns from offset ``since``, limited by the history budget and by the space left after
    its first new turn.
    """
    min_history_start = (
        f"least(t.start, greatest(t.start - {budget.history_tokens}, t.stop - room))"
    )
    history_start = f"if(t.system, t.stop, array_min(filter(starts, start -> start >= {min_history_start})))"
    fits_window = "size(opened) > 0 AND t.stop - element_at(opened, -1).since <= room"
    append_window = f"array_append(opened, named_struct('position', t.start, 'since', {history_start}))"
    window_starts = (
        "aggregate(filter(turns, t -> t.start >= origin),"
        " CAST(array() AS array<struct<position: bigint, since: bigint>>),"
        f" (opened, t) -> if({fits_window}, opened, {append_window}))"
    )
    in_window = "t.system OR t.start >= span.since AND coalesce(t.start < get(spans, i + 1).position, true)"
    window = f"named_struct('position', span.position, 'turns', filter(turns, t -> {in_window}))"
    spans = let("starts", "filter(turns, t -> NOT t.system).start", window_starts)
    return segments.selectExpr(
        "conv_id",
        f"inline({let('spans', spans, f'transform(spans, (span, i) -> {window})')})",
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    span = (
        "named_struct('start', seen.chars + length(t.head), 'length', length(t.body))"
    )
    loss_spans = (
        "aggregate(turns, named_struct('chars', 0, 'spans', CAST(array() AS array<struct<start: int, length: int>>)),"
        f" (seen, t) -> named_struct('chars', seen.chars + length(t.head) + length(t.body) + {len(END)},"
        f" 'spans', if(t.target AND t.start >= position, array_append(seen.spans, {span}), seen.spans))).spans"
    )
    return windows.selectExpr(
        "conv_id",
        "position",
        f"array_join(transform(turns, t -> concat(t.head, t.body, {literal(END)})), '') AS text",
        "aggregate(turns, 0L, (n, t) -> n + t.stop - t.start) AS n_tokens",
        "size(filter(turns, t -> t.start < position)) AS n_repeated",
        f"{loss_spans} AS loss_spans",
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)
