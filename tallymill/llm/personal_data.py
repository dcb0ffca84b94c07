"""Detection and masking of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds candidate anchors: at-signs, URL schemes, digits and keywords such
as "IBAN". A small parser for each PII kind then expands the anchor to the value's boundaries and
validates it. The rest of the text is not scanned again.

Each kind scans left to right and advances past a candidate even if it fails validation, so spans of
one kind never overlap and runtime is linear in text length. Spans of different kinds may overlap.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import named
from tallymill.llm.batches import annotate, temp_column_name

Span = tuple[str, int, int]
Extent = tuple[int, int] | None
# Takes the text, the anchor's start and end, and the first unconsumed offset.
Expander = Callable[[str, int, int, int], Extent]

# Parsers receive the text with ASCII letters lowercased.
_DIGITS = string.digits
_WORD_CHARS = string.ascii_lowercase + _DIGITS
_EMAIL_LOCAL_CHARS = _WORD_CHARS + "._%+-"
_KEYWORD_SUFFIX = r" ?(?:number|no\.?|#)?(?: is)?[ :=]{0,3}"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"


class Kind(NamedTuple):
    """The anchors, span expander and validator for one kind of PII."""

    anchors: tuple[str, ...]
    expand: Expander
    is_valid: Callable[[str], bool] = bool


def _make_infix_expander(
    left_chars: str, right_pattern: str, needs_left: bool = True
) -> Expander:
    """Build an expander for an anchor inside the value.

    It extends left over ``left_chars`` and matches ``right_pattern`` starting at the anchor.
    """
    pattern = re.compile(right_pattern)

    def expand(text: str, anchor: int, _end: int, floor: int) -> Extent:
        start = anchor
        while start > floor and text[start - 1] in left_chars:
            start -= 1
        match = (start < anchor or not needs_left) and pattern.match(text, anchor)
        return (start, match.end()) if match else None

    return expand


def _make_prefix_expander(value: str) -> Expander:
    """Build an expander for an anchor at the start of the value."""
    return _make_infix_expander("", value, needs_left=False)


def _make_keyword_expander(separator: str, value: str) -> Expander:
    """Build an expander for a keyword that precedes the value and starts at a word boundary."""
    pattern = re.compile(f"{separator}({value})")

    def expand(text: str, anchor: int, end: int, _floor: int) -> Extent:
        within_word = (
            anchor and text[anchor] in _WORD_CHARS and text[anchor - 1] in _WORD_CHARS
        )
        match = not within_word and pattern.match(text, end)
        return match.span(1) if match else None

    return expand


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    """Check for an IPv6 address with at least three groups.

    Shorter forms are usually scoped names in source code.
    """
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return len(value.replace(":", " ").split()) >= 3


def _is_card(value: str) -> bool:
    digits = _digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10 == 0


def _is_phone(value: str) -> bool:
    return 8 <= len(_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(value: str) -> bool:
    digits = _digits(value)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_expand_iban_candidate = _make_keyword_expander(
    _KEYWORD_SUFFIX, r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30}"
)


def _expand_iban(text: str, anchor: int, end: int, floor: int) -> Extent:
    """Match an IBAN, dropping trailing groups until the checksum is valid.

    Words that follow an IBAN can otherwise be mistaken for additional groups.
    """
    start, end = _expand_iban_candidate(text, anchor, end, floor) or (0, 0)
    while end > start and not _is_iban(text[start:end]):
        end = text.rfind(" ", start, end)
    return (start, end) if end > start else None


def _digit_suffixed_anchors(prefix: str) -> tuple[str, ...]:
    return tuple(prefix + digit for digit in _DIGITS)


PII_KINDS = {
    "email": Kind(
        ("@",),
        _make_infix_expander(_EMAIL_LOCAL_CHARS, r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+"),
    ),
    "ip": Kind(
        _digit_suffixed_anchors("."),
        _make_infix_expander(_DIGITS, r"(?:\.[0-9]+){3}"),
        _is_ipv4,
    ),
    "card": Kind(
        tuple(_DIGITS), _make_prefix_expander(r"[0-9]+(?:[ -][0-9]+)*"), _is_card
    ),
    "phone": Kind(
        _digit_suffixed_anchors("+"),
        _make_prefix_expander(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
    ),
    # Catches a card number next to other numbers, where the combined sequence fails validation.
    "adjoined_card": Kind(tuple(_DIGITS), _make_prefix_expander(r"[0-9]+"), _is_card),
    "disguised_email": Kind(
        (" [at]", " (at)", "[at]", "(at)"),
        _make_infix_expander(
            _EMAIL_LOCAL_CHARS, rf" ?.at. ?[a-z0-9-]+(?:{_OBFUSCATED_DOT}[a-z0-9-]+)+"
        ),
    ),
    "ipv6": Kind(
        (":",), _make_infix_expander(_WORD_CHARS, r"[a-z0-9:]*[a-z0-9]|:+"), _is_ipv6
    ),
    "login": Kind(
        ("://",), _make_keyword_expander("", r"[^\s/@?#\"<>]+(?=@[a-z0-9\[])")
    ),
    "local_phone": Kind(
        ("tel:", "tel.", "sms:", "fax", "phone", "telephone", "mobile"),
        _make_keyword_expander(_KEYWORD_SUFFIX, r"\(?[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
    ),
    "iban": Kind(("iban",), _expand_iban),
    "ssn": Kind(
        ("ssn", "social security"),
        _make_keyword_expander(
            _KEYWORD_SUFFIX, r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
        ),
        _is_ssn,
    ),
    "account": Kind(
        ("account", "acct", "konto", "kontonummer", "compte", "cuenta"),
        _make_keyword_expander(_KEYWORD_SUFFIX, r"[0-9]+(?:[ -][0-9]+)*"),
        lambda value: 7 <= len(_digits(value)) <= 20,
    ),
}


class PiiScanner:
    """Scans text with one Aho-Corasick automaton built from the anchors of all PII kinds."""

    def __init__(self):
        kinds_by_anchor = defaultdict(list)
        for name, kind in PII_KINDS.items():
            for anchor in kind.anchors:
                kinds_by_anchor[anchor].append((name, kind))
        self._automaton = ahocorasick.Automaton()
        for anchor, kinds in kinds_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), kinds))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in the text, ordered by kind and then start offset.

        A span matched by several kinds is assigned to the first of them in ``PII_KINDS``.
        """
        text = text.encode().lower().decode()
        cursors = defaultdict(int)
        matches = defaultdict(list)
        for last_index, (length, kinds) in self._automaton.iter(text):
            anchor = last_index + 1 - length
            for name, kind in kinds:
                floor = cursors[name]
                if anchor >= floor and (
                    extent := kind.expand(text, anchor, last_index + 1, floor)
                ):
                    cursors[name] = extent[1]
                    if kind.is_valid(text[slice(*extent)]):
                        matches[name].append(extent)
        kind_by_extent = {}
        for name in PII_KINDS:
            for extent in matches.get(name, ()):
                kind_by_extent.setdefault(extent, name)
        return [(name, *extent) for extent, name in kind_by_extent.items()]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``, the ``(kind, start, end)`` of each match, ordered by ``PII_KINDS``, then start.

    Null or empty texts have no spans. Every row, including duplicates, is scanned independently
    and in full. An existing ``spans`` column is replaced.
    """

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        scanner = PiiScanner()
        for texts in batches:
            yield [(scanner.spans(doc_text),) for doc_text in texts.to_pylist()]

    return annotate(
        docs,
        text,
        "spans array<struct<kind: string, start: int, end: int>>",
        scan_batches,
    )


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping matches share one placeholder. Texts without
    matches, including nulls, are unchanged.
    """
    masked_col = temp_column_name()

    def mask_batches(batches: Iterator[pa.Array]) -> Iterator[list[tuple]]:
        scanner = PiiScanner()
        for texts in batches:
            yield [
                (_mask_text(doc_text, scanner.spans(doc_text)),)
                for doc_text in texts.to_pylist()
            ]

    scanned = annotate(docs, text, f"{masked_col} string", mask_batches)
    return scanned.withColumn(text, F.coalesce(masked_col, named(text))).drop(
        masked_col
    )


def _mask_text(text: str, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
