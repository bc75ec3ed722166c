"""Transducers that deobfuscate identifiers while tracking offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import itemgetter

DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухѕіјАВЕКМНОРСТХЅІЈ", "aeopcyxsijABEKMHOPCTXSIJ", strict=True)),
    **dict(zip("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX", strict=True)),
    **dict.fromkeys("‐‑‒–−", "-"),
    "。": ".",
}


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that replaces each match of ``pattern`` with ``output(matched_text)``."""

    pattern: re.Pattern
    output: Callable[[str], str]


def _fold_char_to_ascii(char: str) -> str:
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    normalized = HOMOGLYPHS.get(char) or unicodedata.normalize("NFKC", char)
    return normalized if normalized.isascii() and len(normalized) == 1 else char


def _fold_to_ascii(run: str) -> str:
    return "".join(map(_fold_char_to_ascii, run))


def _bracketed_pattern(word: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?i:{word}) ?[\])}}>] {{0,3}}"


_DIGIT = f"(?:{'|'.join(DIGIT_NAMES)})"
_DOT = rf"(?:{_bracketed_pattern(r'dot|[.]')}| (?i:dot) |_dot_)"
_LABEL = r"[A-Za-z0-9-]{1,63}+"
# "at" is a common word, so a bare "at" only matches before a domain that is also obfuscated.
_BARE_AT = rf" (?i:at) (?=(?:{_LABEL}\.){{0,4}}{_LABEL}{_DOT})"
_AT = rf"{_bracketed_pattern('at|@')}|_at_| @ | AT (?={_LABEL}\.\w)|{_BARE_AT}"

# The leading lookaheads are only an optimization to skip non-matching characters quickly.
TRANSDUCERS = (
    Transducer(re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+"), lambda _: ""),
    Transducer(re.compile("[\u00a0\u0370-\U0010ffff]+"), _fold_to_ascii),
    Transducer(
        re.compile(rf"(?ai)\b(?=[zotfsen]){_DIGIT}\b(?:[ -](?={_DIGIT}\b))?"),
        lambda name: str(DIGIT_NAMES.index(name.lower().rstrip(" -"))),
    ),
    Transducer(re.compile(r"(?i)\bplus ?(?=[0-9])"), lambda _: "+"),
    Transducer(re.compile(rf"(?=[ _\[({{<])(?:{_AT})"), lambda _: "@"),
    Transducer(re.compile(rf"(?=[ _\[({{<]){_DOT}"), lambda _: "."),
)


class NormalizedText:
    """The ``text`` produced by applying a sequence of transducers to a source string."""

    def __init__(self, source: str, transducers: Sequence[Transducer] = TRANSDUCERS):
        self.text = source
        self._edits: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the normalized text back to source offsets."""
        for edits in reversed(self._edits):
            start = _get_original_span(edits, start)[0]
            end = _get_original_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        """Apply a transducer and record the new and old span of each length-changing edit."""
        edits = [(0, 0, 0, 0)]

        def replace_match(match: re.Match) -> str:
            replacement = transducer.output(match[0])
            if len(replacement) != len(match[0]):
                _, new_end, _, old_end = edits[-1]
                start = match.start() + new_end - old_end
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = transducer.pattern.sub(replace_match, self.text)
        self._edits.append(edits)


def _get_original_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Return the span that the character at ``position`` occupied before the edits."""
    _, new_end, old_start, old_end = edits[
        bisect_right(edits, position, key=itemgetter(0)) - 1
    ]
    if position < new_end:
        return old_start, old_end
    old_position = position + old_end - new_end
    return old_position, old_position + 1
