"""Detect and redact secrets using three regex patterns and a randomness model.

A span has a `kind`, a `start` and an exclusive `end`, measured in code points. Spans are sorted by
start, then by kind in `SECRET_KINDS` order. Spans of different kinds may overlap.

Each row's text is scanned in full and independently, so ids, duplicate rows, other columns and
empty tables pass through unchanged. A null text has no spans and remains null after redaction.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstdue.llm.frames import apply_text_updates
from firstdue.llm.randomness import RandomnessModel
from firstdue.llm.words import map_texts

RANDOM_KIND = "random"
SECRET_KINDS = ("assign", "access", "hex", RANDOM_KIND)

# Patterns for credential assignments, cloud access key ids and long hexadecimal strings.
_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")
_KEY_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """The kind and location of a potential secret in a text."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects pattern matches and strings that `model` classifies as random.

    The model runs independently of the patterns, so a random span overlapping a pattern match
    distinguishes a likely key from a placeholder.

    Attributes:
        min_length: Minimum length of a run of key characters for the model to score it.
        min_bits, min_bits_per_character: Log-likelihood ratio thresholds that the run must meet.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 10.0
    min_bits_per_character: float = 0.5

    def spans(self, column: Column | str) -> Column:
        """Return an array column of the spans detected in each text."""

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.find(text) for text in texts.to_pylist()], _SPANS_TYPE
            )

        return map_texts(
            column, scan_batch, "array<struct<kind: string, start: long, end: long>>"
        )

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each span in the `text` column with `mask`, merging overlapping spans."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._redacted(text, mask) for text in texts.to_pylist()], pa.string()
            )

        updates = docs.select(F.struct("*"), map_texts("text", redact_batch, "string"))
        return apply_text_updates(updates.toDF("row", "text"))

    def find(self, text: str) -> list[Span]:
        """Return the sorted spans detected in a single text."""
        spans = [*_find_pattern_spans(text), *self._random_spans(text)]
        return sorted(
            spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )

    def _random_spans(self, text: str) -> Iterator[Span]:
        matches = list(
            re.finditer(f"{_KEY_CHAR_PATTERN}{{{self.min_length},}}={{0,2}}", text)
        )
        scores = (
            self.model.evidence([match[0].rstrip("=") for match in matches])
            if matches
            else []
        )
        for match, bits in zip(matches, scores):
            if bits >= max(self.min_bits, self.min_bits_per_character * len(match[0])):
                yield Span(RANDOM_KIND, *match.span())

    def _redacted(self, text: str, mask: str) -> str | None:
        """Return the redacted text, or None if it contains no secrets."""
        parts, offset = [], 0
        for span in self.find(text):
            if span.start >= offset:
                parts += [text[offset : span.start], mask]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]]) if parts else None


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
