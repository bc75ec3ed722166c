"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text and again on its deobfuscated form, whose spans are mapped
back to source offsets. Each document is processed independently, in linear time and without a
shuffle.
"""

import re
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.deobfuscation import NormalizedText
from bidlens.llm.frames import select_keyed_texts
from bidlens.llm.tasks import Rows, map_rows

KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per document with its PII ``spans``, sorted by start, then `KINDS` order.

    Offsets are in code points of the source text, with an exclusive end. A span is ``disguised`` if
    it is detected only after deobfuscation. Spans may overlap, and null or empty texts have none.
    """

    def scan_rows(rows: Rows) -> Rows:
        return ((doc_id, find_identifier_spans(text)) for doc_id, text in rows)

    return map_rows(
        select_keyed_texts(docs).select("doc_id", "text"),
        scan_rows,
        f"doc_id long, {_SPANS_SCHEMA}",
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with each PII span replaced by a tag such as ``<email>``.

    Overlapping spans are merged and use the first span's tag. Null text becomes an empty string.
    """

    def mask_rows(rows: Rows) -> Rows:
        for doc_id, text in rows:
            parts, masked_end = [], 0
            for kind, start, end, _ in find_identifier_spans(text):
                if start >= masked_end:
                    parts += text[masked_end:start], f"<{kind}>"
                masked_end = max(masked_end, end)
            yield doc_id, "".join(parts) + text[masked_end:]

    return map_rows(
        select_keyed_texts(docs).select("doc_id", "text"),
        mask_rows,
        "doc_id long, text string",
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def find_identifier_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return (kind, start, end, disguised) for each identifier in ``text``."""
    obfuscated_by_span = dict.fromkeys(_detect_identifiers(text), False)
    normalized = NormalizedText(text)
    if normalized.text != text:
        for kind, start, end in _detect_identifiers(normalized.text):
            obfuscated_by_span.setdefault(
                (kind, *normalized.source_span(start, end)), True
            )
    sorted_spans = sorted(
        obfuscated_by_span, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
    )
    return [(*span, obfuscated_by_span[span]) for span in sorted_spans]


def _detect_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind that pass its validator."""
    yield from _find_emails(text)
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Match each domain, then scan backwards for the local part to avoid rescanning long words."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether ``match`` has 12 to 19 digits and passes the Luhn check."""
    digits = _NOT_DIGITS.sub("", match)
    if not 12 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
