"""Format conversations as training windows that fit a token budget, with a loss mask."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from voltspan.functions.columns import derive, aliased_columns
from voltspan.functions.scans import (
    lead_value,
    lag_value,
    running_count,
    running_sum,
    next_non_null,
)
from voltspan.llm.expressions import let, quoted, prefix_sums
from voltspan.operators.joins import lookup_join
from voltspan.operators.timeline import BLOCK_COLUMN, Timeline

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Vocabulary-free estimate: a token is up to four letters, up to three digits, or one other non-space character.
ESTIMATED_TOKENS = f"regexp_count(text, {quoted(r'\p{L}{1,4}|\p{N}{1,3}|[^\x20]')})"

# Chat template overhead per turn: two markers, the role and two newlines.
TEMPLATE_TOKENS = 5


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window: at most ``tokens`` tokens in total, including at most ``history_tokens``
    tokens from up to ``history_turns`` turns repeated from the previous window."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: str = ESTIMATED_TOKENS,
) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into training windows of whole turns.

    Returns ``(conv_id, first_turn, n_context_turns, n_tokens, over_budget, text, loss_spans)``. Every turn
    is new in exactly one window, and ``first_turn`` is the 1-based index of a window's first new turn. It is
    preceded by ``n_context_turns`` repeated turns: any initial system turn, then as much history as fits.
    ``loss_spans`` are the code-point ranges of the new assistant texts, so no target is trained on twice.
    Turns are never split or truncated: an oversized turn gets its own window, flagged ``over_budget``.

    ``text_tokens`` is a SQL expression for a turn's token count, such as a column produced by a real tokenizer.
    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped; other columns are ignored.
    """
    members = _build_window_members(
        _assign_turns_to_windows(turns, budget, text_tokens), budget
    )
    windows = members.groupBy("conv_id", "window").agg(
        *aliased_columns(
            first_turn="min(IF(is_new, turn_no, NULL))",
            n_context_turns="count_if(NOT is_new)",
            n_tokens="sum(tokens)",
            turns=f"sort_array(collect_list({_RENDERED_TURN}))",
        )
    )
    text_expr = f"array_join(transform(turns, turn -> turn.head || turn.body || {quoted(TURN_END)}), '')"
    output_columns = aliased_columns(
        over_budget=f"n_tokens > {budget.tokens}",
        text=text_expr,
        loss_spans=_loss_spans(),
    )
    return windows.select(
        "conv_id", "first_turn", "n_context_turns", "n_tokens", *output_columns
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, adding the new ``turns`` as ``(role, text)`` and the loss span texts as ``targets``."""
    segments = f"split(text, {quoted(rf'\Q{TURN_END}\E')})"
    new_segments = let(
        "pieces",
        segments,
        "slice(pieces, n_context_turns + 1, size(pieces) - 1 - n_context_turns)",
    )
    role = f"url_decode(substr(parts[0], {len(TURN_START) + 1}))"
    turn = let(
        "parts",
        r"split(piece, '\n', 2)",
        f"struct({role} AS role, {unescape('parts[1]')} AS text)",
    )
    target = unescape("substr(text, span.start + 1, span.end - span.start)")
    return derive(
        windows,
        turns=f"transform({new_segments}, piece -> {turn})",
        targets=f"transform(loss_spans, span -> {target})",
    )


def escape(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` so that text cannot be parsed as a special token."""
    return f"regexp_replace({text}, {quoted(r'<(?=\\*+\|)')}, {quoted(r'<\\')})"


def unescape(text: str) -> str:
    return f"regexp_replace({text}, {quoted(r'<\\(?=\\*+\|)')}, '<')"


_TURN = "struct(turn_no, role, text, tokens)"
_RENDERED_TURN = rf"""struct(
    turn_no,
    {quoted(TURN_START)} || url_encode(role) || '\n' AS head,
    {escape("text")} AS body,
    is_new AND role = 'assistant' AS is_target)"""


def _assign_turns_to_windows(
    turns: DataFrame, budget: WindowBudget, text_tokens: str
) -> Timeline:
    """Assign each turn to a window based on its token range, measured from the end of the system turn.

    ``room`` is the budget minus the system turn. Turns that start in the same ``stride`` share a window, and the
    remaining room holds the last turn's overflow. A turn that overflows further gets its own window.
    """
    cleaned = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        *aliased_columns(
            tokens=f"bigint(greatest({text_tokens}, 0)) + {TEMPLATE_TOKENS}",
            unnumbered="turn IS NULL",
            role="coalesce(role, '')",
            text="coalesce(text, '')",
        ),
    )
    needs_own_window = "start % stride > 0 AND end - (start - start % stride) > room"
    return (
        Timeline.of(
            cleaned,
            order=("unnumbered", "turn", "role", "text", "tokens"),
            keys=("conv_id",),
        )
        .scan(turn_no=running_count(), through=running_sum("tokens"))
        .derive(is_system="turn_no = 1 AND role = 'system'")
        .scan(system_tokens=running_sum("IF(is_system, tokens, 0)"))
        .derive(
            start="greatest(through - tokens - system_tokens, 0)",
            end="through - system_tokens",
            room=f"{budget.tokens} - system_tokens",
        )
        .derive(stride=f"greatest(room - {budget.history_tokens}, room DIV 2, 1)")
        .derive(window=f"2 * (start DIV stride) + IF({needs_own_window}, 1, 0)")
    )


def _build_window_members(assigned_turns: Timeline, budget: WindowBudget) -> DataFrame:
    """Emit each turn in its own window and, if it fits, as history in the next. Repeat the system turn per window."""
    is_window_start = "NOT (window <=> window_before)"
    window_end = "IF(window <=> window_after, NULL, end)"
    window_bounds = (
        f"struct(window, turn_no, start, coalesce({window_end}, later_end) AS end)"
    )
    enriched_turns = (
        assigned_turns.scan(
            window_before=lag_value("window"), window_after=lead_value("window")
        )
        .scan(later_end=next_non_null(window_end))
        .scan(
            next_window=next_non_null(f"IF({is_window_start}, {window_bounds}, NULL)")
        )
        .transform_blocks(_join_system_turn)
    )
    is_history = f"""NOT is_system AND next_window.turn_no - turn_no <= {budget.history_turns}
        AND next_window.start - start <= {budget.history_tokens} AND next_window.end - start <= room"""
    members_expr = f"""stack(3,
        window, true, {_TURN},
        next_window.window, false, IF({is_history}, {_TURN}, NULL),
        window, false, IF({is_window_start} AND turn_no > 1, system_turn, NULL)) AS (window, is_new, member)"""
    members = enriched_turns.rows.selectExpr("conv_id", members_expr).where(
        "member IS NOT NULL"
    )
    return members.select("conv_id", "window", "is_new", "member.*")


def _join_system_turn(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Add ``system_turn``. Text size is unbounded, so skewed conversations use a join, not a carry across blocks."""
    if BLOCK_COLUMN in partition_columns:
        system_turns = df.where("is_system").select(
            "conv_id", *aliased_columns(system_turn=_TURN)
        )
        return lookup_join(df, system_turns, "conv_id", ["turn_no"], "left")
    return derive(
        df, system_turn=f"max(IF(is_system, {_TURN}, NULL)) OVER (PARTITION BY conv_id)"
    )


def _loss_spans() -> str:
    ends = prefix_sums(
        f"transform(turns, turn -> length(turn.head) + length(turn.body) + {len(TURN_END)})"
    )
    end = f"ends[i] - {len(TURN_END)}"
    span = f"IF(turn.is_target, named_struct('start', {end} - length(turn.body), 'end', {end}), NULL)"
    return let(
        "ends",
        ends,
        f"filter(transform(turns, (turn, i) -> {span}), span -> span IS NOT NULL)",
    )
