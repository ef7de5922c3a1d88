"""A language-agnostic lexer for assignments in source code and configuration files.

Supports ``name = value`` and its variants (``:``, ``:=``, ``=>``, ``+=``) with quoted, indexed or typed names, as
well as ``#define NAME value`` and ``<name>value</name>``. Values are literals and names joined by ``+`` or ``.``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_MAX_TARGET_LENGTH = 120
# Maximum recursion depth for assignments nested in strings, such as a connection string inside JSON.
_MAX_NESTING = 2

_BINDING = re.compile(
    r""" := | => | (?P<append>\+=) | (?<![=!<>])=(?!=) | (?<!:):(?!:|//)
       | \#define[ \t]+(?P<macro>\w+)
       | <(?P<tag>[\w.-]+)> """,
    re.VERBOSE,
)
_TARGET = re.compile(
    r""" (?<![\w.-]) -{0,2} (?P<name>[^\W\d][\w.-]*)
         (?: \\?["']\]? | \[\d*\] | (?:[ \t]*:[ \t]*&?|[ \t]+) (?:str|[Ss]tring|bytes|Final(?:\[str\])?) )?
         [ \t]*\Z """,
    re.VERBOSE,
)
_OPERAND = re.compile(
    r""" [rbfu@]{0,2} (?P<quote> \"\"\" | ''' | ["'`] )
       | \$\{(?P<braced>[\w.-]+)\} | \$(?P<variable>[^\W\d]\w*)
       | (?P<bare>[^\s"'`,;&()<>{}\[\]=:\\]+ (?:=+(?![\w"'$]))? ) (?P<call>[(\[])? """,
    re.VERBOSE,
)
_VALUE_PREFIX = re.compile(r"[ \t]*(?:\(\s*|\\\r?\n\s*)?")
_CONCAT_OPERATOR = re.compile(r"""\s*\+\s*|[ \t]+\.[ \t]+|\.(?=["'$])|(?=\$)""")
_INTERPOLATED = re.compile(r"\$?\{([\w.-]+)\}|\$([A-Z_][A-Z0-9_]*)\b")
_STRING_STOP = {
    quote: re.compile(rf"\\.|{quote}" + (r"|\n" if quote in "\"'" else ""), re.DOTALL)
    for quote in ('"""', "'''", '"', "'", "`")
}


class Operand(NamedTuple):
    """A text span containing a 'quoted' literal, a 'name', or a 'bare' word that may be either."""

    form: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A parsed assignment. Empty ``operands`` means the value is computed and therefore unknown."""

    target: str
    operands: list[Operand]
    appends: bool


def parse_assignments(
    text: str, start: int = 0, end: int | None = None, depth: int = 0
) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order of appearance."""
    end = len(text) if end is None else end
    position = start
    while binding := _BINDING.search(text, position, end):
        position = binding.end()
        target = binding["macro"] or binding["tag"]
        if not target:
            target_match = _TARGET.search(
                text, max(start, binding.start() - _MAX_TARGET_LENGTH), binding.start()
            )
            if not target_match:
                continue
            target = target_match["name"]
        operands, position = _parse_value(text, position, end)
        yield Assignment(target, operands, bool(binding["append"]))
        for operand in operands:
            if operand.form == "quoted" and depth < _MAX_NESTING:
                yield from parse_assignments(
                    text, operand.start, operand.end, depth + 1
                )


def _parse_value(text: str, position: int, end: int) -> tuple[list[Operand], int]:
    """Parse the value at ``position`` and return its operands and end offset."""
    operands = []
    separator = _VALUE_PREFIX.match(text, position, end)
    while separator and (token := _OPERAND.match(text, separator.end(), end)):
        position = token.end()
        if token["call"]:
            return [], position
        if quote := token["quote"]:
            terminators = (
                match
                for match in _STRING_STOP[quote].finditer(text, position, end)
                if match[0][0] != "\\"
            )
            terminator = next(terminators, None)
            if not terminator or terminator[0] != quote:
                break
            operands += _split_interpolated_string(text, position, terminator.start())
            position = terminator.end()
        else:
            operands.append(
                Operand(
                    "bare" if token["bare"] else "name", *token.span(token.lastgroup)
                )
            )
        separator = _CONCAT_OPERATOR.match(text, position, end)
    return operands, position


def _split_interpolated_string(text: str, start: int, end: int) -> Iterator[Operand]:
    """Split a string into literal spans and interpolated variable names."""
    for placeholder in _INTERPOLATED.finditer(text, start, end):
        if start < placeholder.start():
            yield Operand("quoted", start, placeholder.start())
        yield Operand("name", *placeholder.span(placeholder.lastindex))
        start = placeholder.end()
    if start < end:
        yield Operand("quoted", start, end)
