"""Secret detection using regex patterns and constant propagation to credential-like variable names."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termbook.llm.scanning.assignments import Assignment, Operand, parse_assignments
from termbook.llm.support.executors import arrow_function
from termbook.llm.support.frames import sanitize_text, with_struct_fields

# Maps each kind to (regex, minimum length of the 'secret' capture group).
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<secret>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<secret>[0-9a-f]{24,})", 24),
}
# A 'literal' is assigned directly to a sensitive name; a 'constant' reaches it through other variables.
KINDS = (*PATTERNS, "literal", "constant")

# Weights for how strongly a word or bigram in an identifier suggests a credential.
SENSITIVITY = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "pwd",
            "passphrase",
            "secret",
            "credential",
            "credentials",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "apikey",
            "accesskey",
            "privatekey",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        1.0,
    ),
    **dict.fromkeys(["token", "pass", "auth", "authorization", "bearer"], 0.8),
    **dict.fromkeys(["key", "salt", "cookie", "session"], 0.55),
}
# Identifier suffixes that indicate credential metadata rather than the credential itself.
DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error field file format header hint id label len length message method mode name path "
    "pattern policy prefix prompt size timeout ttl type uri url".split()
)
MIN_LENGTH = 6

_COMPILED_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in PATTERNS.items()
}
# Every pattern match and assignment contains one of these, so other texts can be skipped.
_PREFILTER_PATTERN = r"[:=>]|#define|AKIA|[0-9a-f]{24}"
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?is)[<\[{].*[>\]}]|%\(?\w*\)?s|[x*.#_-]+|(?:change|replace)[ _-]?me|(?:your|example|dummy|sample)[ _-].*"
    r"|example|placeholder|redacted|password"
)
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda character: not character.isalnum(),
)


class Span(NamedTuple):
    """The location of a secret as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int
    score: float
    target: str | None


_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, score: double, target: string>>"
_SPAN_TYPE = pa.struct(
    zip(Span._fields, [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.string()])
)


def scan_secrets(
    docs: DataFrame,
    min_score: float = 0.5,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each text in full and add a ``spans`` column of secrets as (kind, start, end, score, target).

    Matches of ``PATTERNS`` score 1, and different kinds may overlap. Assigned literals are scored as the
    target name's sensitivity times the value's plausibility as a credential. They are included if they
    score at least ``min_score`` and no pattern found the same span. Spans are sorted by start offset,
    then by ``KINDS`` order. Null or empty texts have no spans. Duplicate rows get identical results, and
    empty input gives empty output. An existing ``spans`` column is replaced; other columns are preserved.

    By default a span covers only the secret. With ``whole_matches``, pattern spans cover the full regex
    match, so an 'assign' span starts at its keyword.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_per_text = _scan_batch(texts, min_score, whole_matches)
        return pa.StructArray.from_arrays(
            [pa.array(spans_per_text, pa.list_(_SPAN_TYPE))], ["spans"]
        )

    return with_struct_fields(
        docs,
        arrow_function(docs.sparkSession, scan, _SPANS_SCHEMA)(sanitize_text(text)),
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Replace each contiguous range that ``scan_secrets`` flags with a single ``mask``.

    All rows and columns are preserved, and null texts stay null.
    """
    redact_udf = arrow_function(
        docs.sparkSession,
        partial(_redact_batch, mask=mask, min_score=min_score),
        "string",
    )
    return docs.withColumn(
        text, when(col(text).isNotNull(), redact_udf(sanitize_text(text)))
    )


def find_secrets(
    text: str, min_score: float = 0.5, whole_matches: bool = False
) -> list[Span]:
    """Return the sorted secret spans in a single text."""
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["secret"]) >= min_length
    ]
    pattern_spans = [
        Span(kind, *match.span(0 if whole_matches else "secret"), 1.0, None)
        for kind, match in matches
    ]
    seen = {match.span("secret") for _, match in matches}
    assigned_spans = [
        span
        for span in _find_assigned_secrets(text, min_score)
        if (span.start, span.end) not in seen
    ]
    return sorted(
        pattern_spans + assigned_spans,
        key=lambda span: (span.start, KINDS.index(span.kind), span.end),
    )


def _scan_batch(
    texts: pa.Array, min_score: float, whole_matches: bool = False
) -> list[list[Span]]:
    prefilter_hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py(), min_score, whole_matches) if hit else []
        for text, hit in zip(texts, prefilter_hits)
    ]


def _redact_batch(texts: pa.Array, mask: str, min_score: float) -> pa.Array:
    spans_per_text = _scan_batch(texts, min_score)
    masked = [
        _mask_spans(texts[row].as_py(), spans, mask) if spans else None
        for row, spans in enumerate(spans_per_text)
    ]
    return pc.coalesce(pa.array(masked, texts.type), texts)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start > position or not parts:
            parts += text[position : span.start], mask
        position = max(position, span.end)
    return "".join(parts) + text[position:]


@dataclass(eq=False)
class _Constant:
    """A constant-folded value. Stores only what scoring needs, to limit memory use on chained concatenations."""

    literals: list[Operand] = field(default_factory=list)
    sources: list[_Constant] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)
    quoted: bool = False

    def extend(self, length: int, characters: set[str], quoted: bool) -> None:
        self.length = min(self.length + length, MIN_LENGTH)
        self.characters |= characters
        self.quoted |= quoted

    def plausibility(self) -> float:
        """Return 0 for a likely word, variable or sentence, otherwise 0.5 to 1 based on character diversity."""
        has_digit = any(map(str.isdigit, self.characters))
        if self.length < MIN_LENGTH or not (
            has_digit or self.quoted and " " not in self.characters
        ):
            return 0.0
        num_classes = sum(
            any(map(predicate, self.characters)) for predicate in _CHARACTER_CLASSES
        )
        return 0.5 + 0.5 * min(num_classes / 3, 1) * min(len(self.characters) / 12, 1)


def _fold_constants(
    text: str, assignment: Assignment, constants: dict[str, _Constant]
) -> _Constant:
    value = _Constant()
    if assignment.appends and assignment.target in constants:
        value.sources.append(constants[assignment.target])
    for operand in assignment.operands:
        content = text[operand.start : operand.end]
        if operand.form != "quoted" and content in constants:
            value.sources.append(constants[content])
        elif operand.form != "name" and not _PLACEHOLDER.fullmatch(content):
            value.literals.append(operand)
            value.extend(len(content), set(content), operand.form == "quoted")
    for source in value.sources:
        value.extend(source.length, source.characters, source.quoted)
    return value


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Span]:
    """Propagate constants through the assignments, then trace sensitive targets back to their literals.

    A name resolves to its most recent assignment. Forward references resolve to its first assignment.
    """
    assignments = list(parse_assignments(text))
    constants = {
        assignment.target: _fold_constants(text, assignment, {})
        for assignment in reversed(assignments)
    }
    candidates = []
    for assignment in assignments:
        value = constants[assignment.target] = _fold_constants(
            text, assignment, constants
        )
        weight = score_name_sensitivity(assignment.target)
        if weight and (score := weight * value.plausibility()) >= min_score:
            candidates.append((score, assignment.target, value))

    visited, reported = set(), set()
    for score, target, value in sorted(candidates, key=lambda candidate: -candidate[0]):
        stack = [value]
        while stack:
            if (current := stack.pop()) in visited:
                continue
            visited.add(current)
            stack += current.sources
            for literal in set(current.literals) - reported:
                yield Span(
                    "literal" if current is value else "constant",
                    literal.start,
                    literal.end,
                    score,
                    target,
                )
            reported.update(current.literals)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly an identifier, in any casing style, suggests a credential."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    return max(
        SENSITIVITY.get(term, 0.0)
        for term in [*words, *map("".join, zip(words, words[1:]))]
    )
