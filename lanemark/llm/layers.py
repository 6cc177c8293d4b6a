"""Decode nested encodings in a text and map each decoded character back to its span in the original."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import zstandard
from xxhash import xxh3_128_digest

_HEX = "[0-9A-Fa-f]"
_BASE64 = "[A-Za-z0-9+/_-]"
# Invisible characters, and the full-width and mathematical forms of ASCII.
_OBFUSCATED_CHAR = (
    "[\u00ad\u200b-\u200d\u2060\ufeff\u3000\uff01-\uff5e\U0001d400-\U0001d7ff]"
)
_URL_ESCAPE = rf"%[C-Fc-f]{_HEX}(?:%[89ABab]{_HEX}){{1,3}}|%{_HEX}{{2}}"
# A plus sign next to a URL escape may be a form-encoded space. Elsewhere it is more likely part of base64.
_FORM_SPACE = rf"(?<!\+)\++(?=%{_HEX}{{2}})|(?<=%{_HEX}{{2}})\++"
_UNICODE_ESCAPE = (
    rf"\\u{_HEX}{{4}}|\\U00(?:0{_HEX}|10){_HEX}{{4}}|\\u\{{{_HEX}{{1,5}}\}}|\\x{_HEX}{{2}}|\\[\\/\"']"
    rf"|&#[0-9]{{1,7}};|&#[xX]{_HEX}{{1,6}};|&(?:amp|quot|apos|equals|colon);|{_OBFUSCATED_CHAR}"
)
# A text that does not match this pattern has no encoded layers.
ENCODED_PATTERN = f"{_URL_ESCAPE}|{_UNICODE_ESCAPE}|{_BASE64}{{20}}"

_BASE64_RUN = re.compile(
    rf"(?<!{_BASE64})(?:(?:(?:{_BASE64}{{76}}|{_BASE64}{{64}})\r?\n)+{_BASE64}+|{_BASE64}{{20,}})={{0,2}}"
)
_PRINTABLE_RUN = re.compile(rf"(?:[\t-\r -~]|{_OBFUSCATED_CHAR}){{12}}")
# Magic bytes of each compression format.
_MAGIC = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY)"
    rb"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(wbits=31),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}
# The zstd decompressor has no output limit, but a chunk this small expands to a few megabytes at most.
_DECOMPRESS_CHUNK_BYTES = 64


class Edit(NamedTuple):
    """A decoded span in a layer and its source span in the outer layer."""

    start: int
    end: int
    outer_start: int
    outer_end: int


@dataclass(frozen=True)
class Layer:
    """The original text, or the result of decoding ``outer`` as ``encoding``. Invalid UTF-8 becomes lone surrogates."""

    text: str
    encoding: str = ""
    outer: Layer | None = None
    edits: Sequence[Edit] = ()

    def _outwards(self) -> Iterator[Layer]:
        layer = self
        while layer.outer:
            yield layer
            layer = layer.outer

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to produce this layer, outermost first."""
        return [layer.encoding for layer in self._outwards()][::-1]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map the span from ``start`` to ``end`` in this layer to its span in the original text."""
        for layer in self._outwards():
            start = layer._source(start)[0]
            end = layer._source(end - 1)[1]
        return start, end

    def decoded_span(self) -> tuple[int, int]:
        """Return the span of the original text that covers all of this layer's edits."""
        return self.outer.origin(self.edits[0].outer_start, self.edits[-1].outer_end)

    def _source(self, offset: int) -> tuple[int, int]:
        if n_preceding := bisect_right(self.edits, offset, key=lambda edit: edit.start):
            edit = self.edits[n_preceding - 1]
            if offset < edit.end:
                return edit.outer_start, edit.outer_end
            offset += edit.outer_end - edit.end
        return offset, offset + 1


def decode_layers(text: str, budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and all its nested layers breadth-first, each with a flag for whether it was expanded.

    Layers are deduplicated by content and source span, which breaks cycles and merges decodings that commute. A layer
    that would push the total decoded size over ``budget`` characters is yielded with ``False``. Each such layer halves
    the remaining budget, so any number of oversized layers take no longer than two.
    """
    queue = deque([Layer(text)])
    seen = {(xxh3_128_digest(_to_bytes(text)), (0, len(text)))}
    while queue:
        layer = queue.popleft()
        yield layer, True
        for inner in _decode_inner_layers(layer, lambda: budget):
            dedup_key = xxh3_128_digest(_to_bytes(inner.text)), inner.origin(
                0, len(inner.text)
            )
            if not inner.text or dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(inner.text) > budget:
                budget //= 2
                yield inner, False
            else:
                budget -= len(inner.text)
                queue.append(inner)


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")


def _to_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _decode_inner_layers(layer: Layer, budget: Callable[[], int]) -> Iterator[Layer]:
    if re.search(_URL_ESCAPE, layer.text):
        yield _decode_escapes(layer, "url", _URL_ESCAPE, _decode_url_escape)
        if re.search(_FORM_SPACE, layer.text):
            yield _decode_escapes(
                layer, "form", f"{_URL_ESCAPE}|{_FORM_SPACE}", _decode_url_escape
            )
    if re.search(_UNICODE_ESCAPE, layer.text):
        yield _decode_escapes(layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape)
    yield from _decode_base64_layers(layer)
    if layer.outer:
        yield from _decode_compressed_layers(layer, budget)


def _decode_escapes(
    layer: Layer, encoding: str, escape: str, decode_fn: Callable[[str], str]
) -> Layer:
    """Decode escapes and keep the surrounding text, because a secret may be only partially escaped."""
    edits: list[Edit] = []

    def replace(match: re.Match) -> str:
        decoded = decode_fn(match[0])
        start = match.start() + (edits[-1].end - edits[-1].outer_end if edits else 0)
        edits.append(Edit(start, start + len(decoded), *match.span()))
        return decoded

    return Layer(re.sub(escape, replace, layer.text), encoding, layer, edits)


def _decode_url_escape(escape: str) -> str:
    return _to_text(unquote_to_bytes(escape.replace("+", " ")))


def _decode_unicode_escape(escape: str) -> str:
    if escape.startswith("&"):
        return html.unescape(escape)
    if escape.startswith("\\x"):
        return _to_text(bytes.fromhex(escape[2:]))
    if escape.startswith(("\\u", "\\U")):
        character = chr(int(escape[2:].strip("{}"), 16))
        return (
            "\N{REPLACEMENT CHARACTER}"
            if unicodedata.category(character) == "Cs"
            else character
        )
    return (
        ""
        if unicodedata.category(escape[-1]) == "Cf"
        else unicodedata.normalize("NFKC", escape[-1])
    )


def _layer_from_span(
    outer: Layer, encoding: str, text: str, start: int, end: int
) -> Layer:
    """Build a layer in which every character maps to the same span of ``outer``."""
    return Layer(text, encoding, outer, [Edit(0, len(text), start, end)])


def _decode_base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decode base64 runs at all four alignments, since other base64 characters (e.g. a path) may precede the data."""
    for match in _BASE64_RUN.finditer(layer.text):
        encoded = "".join(match[0].rstrip("=").split())
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            data = base64.urlsafe_b64decode(aligned + "=" * (-len(aligned) % 4))
            if _PRINTABLE_RUN.search(text := _to_text(data)) or _MAGIC.search(data):
                yield _layer_from_span(layer, "base64", text, *match.span())


def _decode_compressed_layers(
    layer: Layer, budget: Callable[[], int]
) -> Iterator[Layer]:
    data = _to_bytes(layer.text)
    for magic in _MAGIC.finditer(data):
        content, end = _decompress(magic.lastgroup, data, magic.start(), budget())
        if content:
            start, end = (
                min(len(_to_text(data[:offset])), len(layer.text))
                for offset in (magic.start(), end)
            )
            # Decode truncated content as one character per byte so the caller still detects that it exceeds the budget.
            text = (
                _to_text(content)
                if len(content) <= budget()
                else content.decode("latin-1")
            )
            yield _layer_from_span(layer, magic.lastgroup, text, start, end)


def _decompress(
    kind: str, data: bytes, start: int, max_bytes: int
) -> tuple[bytearray, int]:
    """Return a stream's readable content and end offset in ``data``, stopping once the output exceeds ``max_bytes``."""
    decompressor = _DECOMPRESSORS[kind]()
    content = bytearray()
    for offset in range(start, len(data), _DECOMPRESS_CHUNK_BYTES):
        chunk = data[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        remaining = max_bytes + 1 - len(content)
        try:
            content += (
                decompressor.decompress(chunk)
                if kind == "zstd"
                else decompressor.decompress(chunk, remaining)
            )
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            break
        if decompressor.eof:
            return content, offset + len(chunk) - len(decompressor.unused_data)
        if len(content) > max_bytes:
            break
    return content, len(data)
