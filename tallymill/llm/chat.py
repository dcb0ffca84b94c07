"""Format conversations for training and parse the formatted output.

A template defines a finite-state machine whose state is the previous turn's role. Each turn is a
transition: it is validated against the roles allowed to precede it, and emits the role's markers
and the escaped text as segments, each with a loss mask flag.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.batches import sanitize_text
from tallymill.llm.chat_digests import PARSED_TURN_SCHEMA, digest_conversations
from tallymill.operators.ordered import with_lag_and_lead

# The state before the first turn.
START_STATE = None
_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """A role's markers, the states it may follow, and whether a conversation may end with it."""

    opening: str
    closing: str
    after: tuple[str | None, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template with roles keyed by name. Unknown roles use the three ``stranger`` markers.

    Text is escaped by doubling its backslashes and inserting one after the first character of each
    embedded marker. Markers must not overlap, so the output parses unambiguously.
    """

    roles: Mapping[str, Role]
    stranger: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        openings = [role.opening for role in self.roles.values()] + [self.stranger[0]]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for a, b in product(self.markers, repeat=2):
            if len(a) < 2 or _ESCAPE in a:
                raise ValueError(f"marker {a!r} is too short or holds a backslash")
            if (a != b and a in b) or any(
                b.startswith(a[i:]) for i in range(1, len(a))
            ):
                raise ValueError(f"markers {a!r} and {b!r} can overlap")

    @property
    def markers(self) -> list[str]:
        role_markers = (
            m for role in self.roles.values() for m in (role.opening, role.closing)
        )
        return sorted({*role_markers, *self.stranger, *self.reserved})

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in self.markers)
        return F.regexp_replace(
            text, "|".join([re.escape(_ESCAPE), *patterns]), r"$0\\"
        )

    def unescape(self, escaped: str) -> str:
        first_chars = "".join(
            sorted({_ESCAPE, *(marker[0] for marker in self.markers)})
        )
        suffixes = "|".join(re.escape(marker[1:]) for marker in self.markers)
        pattern = rf"(\\)\\|([{re.escape(first_chars)}])\\(?={suffixes})"
        return re.sub(pattern, r"\1\2", escaped)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted string into one ``(role, text)`` pair per turn."""
        return list(_TurnParser(self).turns(formatted))


INSTRUCTION_TEMPLATE = Template(
    {
        "system": Role("<<SYS>>", "<</SYS>>", after=(START_STATE,)),
        "user": Role("[INST]", "[/INST]", after=(START_STATE, "system", "assistant")),
        "assistant": Role(
            "[REPLY]", "</s>", after=("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", after=("assistant", "tool")),
    },
    reserved=("<s>",),
)


def format_turns(
    turns: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format each row of ``turns (conv_id, turn, role, text)``; other columns are ignored.

    The result has ``conv_id``, a 1-based ``position``, ``segments`` of ``(text, loss)``, and
    ``in_order``: whether the role transition is valid and, for the last turn, whether its role may
    end a conversation. Concatenating segments by position gives the full conversation. The output
    keeps one row per turn, since a conversation may be too large for a single task.

    Out-of-order turns are still formatted. A null text or role is treated as empty. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are kept as
    separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    transitions = with_lag_and_lead(
        sanitized, "conv_id", [F.asc_nulls_last("turn"), "role", "text"], "role"
    )
    state = F.col("previous_role")
    text = template.escape(F.col("text"))

    opening, separator, closing = map(F.lit, template.stranger)
    header = F.concat(opening, template.escape(F.col("role")), separator)
    segments = _build_segments((header, False), (text, False), (closing, False))
    in_order = F.lit(False)
    for name, role in template.roles.items():
        role_segments = _build_segments(
            (F.lit(role.opening), False),
            (text, role.loss_on_text),
            (F.lit(role.closing), role.loss_on_closing),
        )
        valid_transition = F.when(state.isNull(), START_STATE in role.after).otherwise(
            state.isin([prev for prev in role.after if prev is not START_STATE])
        )
        is_valid = valid_transition & (F.isnotnull("next_role") | F.lit(role.may_end))
        segments = F.when(F.col("role") == name, role_segments).otherwise(segments)
        in_order = F.when(F.col("role") == name, is_valid).otherwise(in_order)
    return transitions.select(
        "conv_id", "position", segments.alias("segments"), in_order.alias("in_order")
    )


def parse_and_digest_turns(
    formatted: DataFrame, template: Template = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted turns and compute per-conversation digests for round-trip validation.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped segments included in the loss. Turns are
    parsed before the shuffle, so parsing stays parallel even for a very long conversation.
    """
    schema = StructType.fromDDL(PARSED_TURN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _TurnParser(template)
        for batch in batches:
            yield pa.array(
                [parser.reading(segments.as_py()) for segments in batch], arrow_type
            )

    parsed = formatted.withColumn(
        "reading", F.arrow_udf(parse_batches, schema)("segments")
    )
    return digest_conversations(
        parsed.select("conv_id", "position", "in_order", "reading.*")
    )


class _TurnParser:
    def __init__(self, template: Template):
        self._template = template
        self._names = {role.opening: name for name, role in template.roles.items()}
        self._marker = re.compile(f"({'|'.join(map(re.escape, template.markers))})")

    def plain(self, escaped: str) -> str:
        return self._template.unescape(escaped) if _ESCAPE in escaped else escaped

    def reading(self, segments: list[dict]) -> tuple:
        """Parse one row's segments into a tuple matching ``PARSED_TURN_SCHEMA``."""
        formatted = "".join(segment["text"] for segment in segments)
        turns = [f"{role}\n{text}\n" for role, text in self.turns(formatted)]
        loss_text = "".join(
            self.plain(segment["text"]) for segment in segments if segment["loss"]
        )
        return "".join(turns), loss_text, len(turns), len(loss_text), len(formatted)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        outside_text, *parts = self._marker.split(formatted)
        tokens = zip(parts[0::2], parts[1::2])

        def expect(marker: str) -> str:
            found, text = next(tokens, (None, ""))
            if found != marker:
                raise ValueError(f"expected {marker!r} but found {found!r}")
            return text

        for marker, text in tokens:
            if marker in self._names:
                name = self._names[marker]
                closing = self._template.roles[name].closing
            elif marker == self._template.stranger[0]:
                _, separator, closing = self._template.stranger
                name, text = self.plain(text), expect(separator)
            else:
                raise ValueError(f"{marker!r} opens no turn")
            outside_text += expect(closing)
            yield name, self.plain(text)
        if outside_text:
            raise ValueError(f"text outside any turn: {outside_text[:40]!r}")


def _build_segments(*parts: tuple[Column, bool]) -> Column:
    return F.array(
        *(F.struct(t.alias("text"), F.lit(loss).alias("loss")) for t, loss in parts)
    )
