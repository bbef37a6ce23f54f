"""Find and redact credentials, even inside nested URL, Unicode, Base64 and compression layers."""

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from wakeline.llm.columns import apply_per_document, text_bytes
from wakeline.llm.encodings import SpanMapper, iter_decoded_parts

# Secret patterns by kind. An assignment counts only if its value (group 2) meets MIN_VALUE_LENGTH.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
MIN_VALUE_LENGTH = 6
# The kind reported for encoded content that could not be scanned within the decode budget.
OPAQUE = "opaque"
SECRET_KINDS = (*PATTERNS, OPAQUE)
DECODE_BUDGET = 32 << 20

_SPANS_SCHEMA = "array<struct<kind: string, start: int, stop: int, depth: int>>"


def find_secret_spans(
    text: Column | str = "text", decode_budget: int = DECODE_BUDGET
) -> Column:
    """Return the secrets in ``text`` as ``(kind, start, stop, depth)``, sorted by start, then kind.

    Offsets are code points in the original text, with ``stop`` exclusive. ``depth`` is the number
    of layers decoded; at depth 0, each kind yields its leftmost non-overlapping matches. Null text
    has no matches, and long text is never truncated.

    Decoded output is limited to ``decode_budget`` characters plus 64 times the text length. Content
    over the limit, such as a decompression bomb, is reported in full as ``opaque`` rather than
    treated as clean. Each such part halves the remaining budget, so any number of bombs costs at
    most as much as two.
    """

    def scan(content: bytes) -> list[tuple[str, int, int, int]]:
        return scan_text(content.decode(errors="replace"), decode_budget)

    return apply_per_document(scan, text_bytes(text), result=_SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", decode_budget: int = DECODE_BUDGET
) -> DataFrame:
    """Replace each contiguous span of secrets in ``text`` with ``mask``.

    All rows and other columns are preserved. Null text and text without secrets are unchanged.
    """

    def redact(content: bytes) -> str | None:
        text = content.decode(errors="replace")
        parts = []
        cursor = 0
        for _, start, stop, _ in scan_text(text, decode_budget):
            if start > cursor or not parts:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, stop)
        return "".join(parts) + text[cursor:] if parts else None

    redacted = apply_per_document(redact, text_bytes(), result="string")
    return docs.withColumn("text", coalesce(redacted, "text"))


class _Origin(NamedTuple):
    """Maps spans in a decoded layer back to its parent layer."""

    locate: SpanMapper
    outer: "_Origin | None"


def scan_text(document: str, decode_budget: int) -> list[tuple[str, int, int, int]]:
    """Scan encoding layers for secrets breadth-first until decoding yields no new content."""
    decode_budget += 64 * len(document)

    def get_remaining_budget() -> int:
        return decode_budget

    queue = deque([(document, None, 0)])
    depth_by_span = {}
    # Identical content from the same span means a cycle, or the same decodings in another order.
    seen = {(document, 0, len(document))}
    while queue:
        layer, origin, depth = queue.popleft()
        for kind, start, stop in _iter_matches(layer):
            depth_by_span.setdefault(
                (kind, *_to_document_span(origin, start, stop)), depth
            )
        for decoded, span_mapper in iter_decoded_parts(layer, get_remaining_budget):
            child_origin = _Origin(span_mapper, origin)
            doc_span = _to_document_span(child_origin, 0, len(decoded))
            if len(decoded) > decode_budget:
                depth_by_span.setdefault((OPAQUE, *doc_span), depth + 1)
                decode_budget //= 2
            elif decoded and (decoded, *doc_span) not in seen:
                seen.add((decoded, *doc_span))
                queue.append((decoded, child_origin, depth + 1))
                decode_budget -= len(decoded)
    spans = [(*span, depth) for span, depth in depth_by_span.items()]
    return sorted(
        spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0]), span[2])
    )


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_VALUE_LENGTH:
                yield kind, *match.span()


def _to_document_span(origin: _Origin | None, start: int, stop: int) -> tuple[int, int]:
    while origin:
        (start, stop), origin = origin.locate(start, stop), origin.outer
    return start, stop
