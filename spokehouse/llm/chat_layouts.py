"""Normalise JSON records in various prompt, instruction and message layouts to canonical turns.

A record's schema fingerprint is a hash of its field paths, such as ``messages[].role``. Each
fingerprint is matched against the declared layouts once, and the cached match is used to convert its
records. Layouts are declarative, so adding one requires no new parsing code.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from spokehouse.llm.tasks import map_columns

MAX_CACHED_SCHEMAS = 10_000

_RESULT_SCHEMA = "schema_fingerprint STRING, layout STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>"
_ARROW_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_ARROW_RESULT_TYPE = pa.struct(
    {
        "schema_fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": _ARROW_TURNS_TYPE,
    }
)


@dataclass(frozen=True)
class TurnSpec:
    """Extracts a single turn with a fixed role.

    The text is read from ``path``, and any text at ``extra`` is appended after a blank line.
    An ``optional`` turn is omitted if it has no text.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        texts = [
            _get_text_at_path(record, path) for path in (self.path, self.extra) if path
        ]
        if any(texts) or not self.optional:
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageListSpec:
    """Extracts one turn per element of the list at ``path``.

    ``role`` and ``text`` are paths relative to an element. ``aliases`` maps layout-specific role
    names to canonical roles.
    """

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        for message in _get_values_at_path(record, f"{self.path}[]"):
            role = _get_text_at_path(message, self.role)
            yield self.aliases.get(role, role), _get_text_at_path(message, self.text)


@dataclass(frozen=True)
class ChatLayout:
    """Describes where a record format stores its turns. Matches records that have all required paths."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]

    def fits(self, paths: set[str]) -> bool:
        return all(part.required_paths() <= paths for part in self.parts)


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)

# Order matters: the first matching layout is used.
LAYOUTS = (
    ChatLayout(
        "message_parts",
        (_SYSTEM_TURN, MessageListSpec("messages", "role", "content[].text")),
    ),
    ChatLayout(
        "messages", (_SYSTEM_TURN, MessageListSpec("messages", "role", "content"))
    ),
    ChatLayout(
        "from_value",
        (
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    ChatLayout(
        "contents",
        (MessageListSpec("contents", "role", "parts[].text", {"model": "assistant"}),),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "instruction", "input"),
            TurnSpec("assistant", "output"),
        ),
    ),
    ChatLayout(
        "instruction_context",
        (TurnSpec("user", "instruction", "context"), TurnSpec("assistant", "response")),
    ),
    ChatLayout(
        "prompt_completion",
        (_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")),
    ),
    ChatLayout(
        "prompt_response",
        (_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "response")),
    ),
    ChatLayout(
        "question_answer",
        (
            _SYSTEM_TURN,
            TurnSpec("user", "question", "context"),
            TurnSpec("assistant", "answer"),
        ),
    ),
)


def normalize_turns(
    record: Column | str, layouts: Sequence[ChatLayout] = LAYOUTS
) -> Column:
    """Parse a JSON record into a struct of ``schema_fingerprint``, ``layout`` and ``turns`` (role, text).

    Text is never truncated. A null or missing role or text becomes an empty string, and non-string
    values are serialised as JSON. If no layout matches, ``layout`` and ``turns`` are null. If the record
    is null or not a JSON object, the fingerprint is also null. Records are converted independently, so
    duplicate rows produce identical results and other columns are ignored.
    """
    layout_cache: dict[str, ChatLayout | None] = {}

    def convert_record(text: str | None) -> tuple:
        try:
            record = json.loads(text or "null")
            paths = field_paths(record)
        except (ValueError, RecursionError):
            record = None
        if not isinstance(record, dict):
            return None, None, None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) >= MAX_CACHED_SCHEMAS:
                layout_cache.clear()
            layout_cache[fingerprint] = next(
                (layout for layout in layouts if layout.fits(paths)), None
            )
        if not (layout := layout_cache[fingerprint]):
            return fingerprint, None, None
        return (
            fingerprint,
            layout.name,
            [turn for part in layout.parts for turn in part.read(record)],
        )

    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(convert_record, texts.to_pylist()), _ARROW_RESULT_TYPE)

    return map_columns(convert_batch, _RESULT_SCHEMA, record)


def count_records_by_schema(
    records: DataFrame, record: Column | str, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per ``schema_fingerprint`` and ``layout``, to identify unsupported schemas."""
    converted = records.select(
        normalize_turns(record, layouts).alias("converted")
    ).select("converted.*")
    return converted.groupBy("schema_fingerprint", "layout").agg(
        count("*").alias("records")
    )


def field_paths(value: Any, prefix: str = "") -> set[str]:
    """Return the paths of all fields in a JSON value, recursively. ``[]`` denotes any list element."""
    paths = set()
    if isinstance(value, dict):
        for key, child in value.items():
            path = f"{prefix}.{key}" if prefix else key
            paths |= {path, *field_paths(child, path)}
    elif isinstance(value, list):
        for element in value:
            paths |= field_paths(element, f"{prefix}[]")
    return paths


def _get_values_at_path(value: Any, path: str) -> list:
    """Return all values at ``path``. Plain text found where a list is expected is returned as the only value."""
    segment, _, rest = path.partition(".")
    child = value.get(segment.removesuffix("[]")) if isinstance(value, dict) else None
    if segment.endswith("[]") and not isinstance(child, list):
        return [child]
    elements = child if segment.endswith("[]") else [child]
    return (
        [leaf for element in elements for leaf in _get_values_at_path(element, rest)]
        if rest
        else elements
    )


def _get_text_at_path(value: Any, path: str) -> str:
    parts = (part for part in _get_values_at_path(value, path) if part is not None)
    text = "".join(
        part if isinstance(part, str) else json.dumps(part, ensure_ascii=False)
        for part in parts
    )
    # Replace lone surrogates, which JSON allows but UTF-8 cannot encode.
    return text.encode(errors="replace").decode()
