"""Format canonical turns as ChatML training text with a loss mask, and parse that text back into turns.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every control token starts with ``<|``,
so message text is escaped with a backslash between those two characters to prevent token injection.
If there are backslashes there already, one more is added, so escaping is reversible. Roles are URL-encoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from spokehouse.llm.corpus import null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_EMPTY_SPANS_SQL = "CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)"


def escape(text: Column | str) -> Column:
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column | str) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def format_chat(
    turns: Column | str, *, trained_role: str = "assistant", train_on_end: bool = False
) -> Column:
    """Format an array of turns (``role``, ``text``) as a struct of ChatML ``text`` and its ``loss_spans``.

    Spans are zero-based code point ranges ``[start, end)``. One span covers the text of each
    ``trained_role`` turn, including the end marker if ``train_on_end`` is set. Turns are never
    reordered, truncated or deduplicated. A null role or text is treated as an empty string, an empty
    array produces empty text, and a null array returns null.
    """

    def render_turn(turn: Column) -> Column:
        return struct(
            concat(
                lit(TURN_START), url_encode(null_to_empty(turn.role)), lit("\n")
            ).alias("header"),
            concat(escape(null_to_empty(turn.text)), lit(f"{TURN_END}\n")).alias(
                "body"
            ),
            (turn.role == trained_role).alias("is_trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + length(turn.header)
        position = start + length(turn.body)
        end = position - len("\n" if train_on_end else f"{TURN_END}\n")
        span = array(struct(start.alias("start"), end.alias("end")))
        spans = when(turn.is_trained, concat(acc.spans, span)).otherwise(acc.spans)
        return struct(position.alias("position"), spans.alias("spans"))

    def build_result(rendered: Column) -> Column:
        initial_state = struct(
            lit(0).alias("position"), expr(_EMPTY_SPANS_SQL).alias("spans")
        )
        text = array_join(
            transform(rendered, lambda turn: concat(turn.header, turn.body)), ""
        )
        spans = aggregate(rendered, initial_state, accumulate_spans).spans
        return when(
            rendered.isNotNull(), struct(text.alias("text"), spans.alias("loss_spans"))
        )

    return transform(array(transform(turns, render_turn)), build_result)[0]


def parse_chat(text: Column | str) -> Column:
    """Parse text produced by :func:`format_chat` back into an array of turns."""

    def parse_turn(raw_turn: Column) -> Column:
        role, body = (split(raw_turn, "\n", 2)[index] for index in (0, 1))
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(text, lit(pattern)), parse_turn)


def extract_loss_texts(formatted: Column) -> Column:
    """Return the unescaped text of each loss span in a :func:`format_chat` result."""
    return transform(
        formatted.loss_spans,
        lambda span: unescape(
            substring(formatted.text, span.start + 1, span.end - span.start)
        ),
    )
