"""Detect and redact credentials, including those inside arbitrarily nested encodings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanemark.llm.layers import ENCODED_PATTERN, decode_layers
from lanemark.llm.tasks import Columns, annotate, sanitize_text

DECODING_BUDGET = 32 << 20
UNOPENED = "unopened"


class SecretRule(NamedTuple):
    """A rule that flags matches of ``pattern`` (or its ``value`` group, if any) of at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int = 0


_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
RULES = (
    SecretRule(
        "assign",
        rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

_KIND_ORDER = {
    kind: index for index, kind in enumerate([*(rule.kind for rule in RULES), UNOPENED])
}
_PREFILTER_PATTERN = "|".join([*(rule.pattern for rule in RULES), ENCODED_PATTERN])


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


def find_secrets(
    text: str, budget: int = DECODING_BUDGET, whole_matches: bool = False
) -> list[Finding]:
    """Find secrets in all encoding layers of a text. A secret found in several layers is reported for the outermost."""
    encodings_by_span: dict[tuple[str, int, int], list[str]] = {}
    for layer, is_decoded in decode_layers(text, budget + 8 * len(text)):
        if not is_decoded:
            encodings_by_span.setdefault(
                (UNOPENED, *layer.decoded_span()), layer.encodings()
            )
            continue
        for rule in RULES:
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                start, end = match.span(match.lastgroup or 0)
                if end - start >= rule.shortest:
                    span = match.span() if whole_matches else (start, end)
                    encodings_by_span.setdefault(
                        (rule.kind, *layer.origin(*span)), layer.encodings()
                    )
    findings = [
        Finding(*span, encodings) for span, encodings in encodings_by_span.items()
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, _KIND_ORDER[finding.kind], finding.end),
    )


def scan_secrets(
    docs: DataFrame, *, budget: int = DECODING_BUDGET, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` column, an array of ``kind``, ``start``, ``end`` and ``encodings`` structs, without a shuffle.

    Each rule in :data:`RULES` is matched left to right, without overlaps, against the full ``text`` and every layer
    produced by decoding URL escapes, Unicode escapes and obfuscation, base64 and compressed streams. Spans are code
    point offsets into the original text, end exclusive; a match inside base64 spans the whole encoded run. Findings
    are sorted by start, rule and end. ``encodings`` lists the layers from outermost to innermost, and is empty for a
    plaintext secret. An assignment's span covers only its value; with ``whole_matches`` it starts at the key name.

    A text's layers may total ``budget + 8 * len(text)`` characters. Content that would exceed this limit, such as a
    decompression bomb, is reported with kind ``unopened`` rather than skipped. Null or empty text has no findings.
    """
    ddl = "secrets array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
    return annotate(
        docs,
        sanitize_text(),
        lambda: partial(_scan_batch, budget=budget, whole_matches=whole_matches),
        ddl,
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", *, budget: int = DECODING_BUDGET
) -> DataFrame:
    """Replace each span that :func:`scan_secrets` finds in ``text`` with ``marker``, merging overlapping spans.

    All rows and other columns are preserved. Null text and text without secrets are left unchanged.
    """
    text = F.make_valid_utf8(F.col("text").cast("string"))
    return annotate(
        docs,
        text,
        lambda: partial(_redact_batch, marker=marker, budget=budget),
        "text string",
    )


def _iter_findings(
    texts: pa.Array, budget: int, whole_matches: bool = False
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the row index, text and findings for each text that has any.

    A single vectorized regex pass prefilters the batch, so Python only scans texts with a match or encoded content.
    """
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        if findings := find_secrets(text, budget, whole_matches):
            yield row, text, findings


def _scan_batch(texts: pa.Array, budget: int, whole_matches: bool) -> Columns:
    findings_by_row = {
        row: findings
        for row, _, findings in _iter_findings(texts, budget, whole_matches)
    }
    return {"secrets": [findings_by_row.get(row, []) for row in range(len(texts))]}


def _redact_batch(texts: pa.Array, marker: str, budget: int) -> Columns:
    redacted: list[str | None] = [None] * len(texts)
    for row, text, findings in _iter_findings(texts, budget):
        segments, cursor = [], 0
        for finding in findings:
            if finding.start >= cursor:
                segments.append(text[cursor : finding.start])
            cursor = max(cursor, finding.end)
        redacted[row] = marker.join([*segments, text[cursor:]])
    return {"text": pc.coalesce(pa.array(redacted, texts.type), texts)}
