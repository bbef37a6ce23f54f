"""Decoders that each remove one layer of encoding from parts of a text.

A decoder yields the decoded parts, each with a function that maps a decoded span back to the
source text. Bytes are represented as Latin-1 text, so all layers are scanned and indexed alike.
"""

import binascii
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import zstandard

SpanMapper = Callable[[int, int], tuple[int, int]]
DecodedParts = Iterator[tuple[str, SpanMapper]]

_URL_ESCAPE = re.compile(r"%(?:[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4})")
_CODE_POINT_ESCAPE = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[\"'/])"
)
_CHARACTER_REFERENCE = re.compile(r"&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
_ZERO_WIDTH_CHARACTERS = "\u200b\u200c\u200d\u2060\ufeff"
_LOOKALIKE = re.compile(f"[\uff01-\uff5e{_ZERO_WIDTH_CHARACTERS}]")
_LOOKALIKE_AS_UTF8 = re.compile("\xe2[\x80\x81][\x80-\xbf]|\xef[\xbb-\xbd][\x80-\xbf]")
_UTF16 = re.compile(r"(?:[ -~]\x00){8,}[ -~]?")

# Sixteen characters encode twelve bytes, the length of the shortest secret.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_LINE_BREAK = re.compile(r"\r?\n")
_STANDARD_ALPHABET = str.maketrans("-_", "+/")
# Magic bytes of gzip, zlib, zstandard, bzip2 and xz streams.
_MAGIC = r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|\(\xb5/\xfd|BZh[1-9]|\xfd7zXZ\x00"
_COMPRESSED = re.compile(_MAGIC)
_CONTROL_BYTE = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f-\x9f]")
# Decompressors copy all unconsumed input, so feed them small chunks.
_DECOMPRESS_CHUNK_BYTES = 4096
_PLAUSIBLE_CONTENT = re.compile(
    rf"[ -~\x00]{{12}}|{_MAGIC}|{_LOOKALIKE_AS_UTF8.pattern}"
)


def iter_decoded_parts(text: str, bytes_left: Callable[[], int]) -> DecodedParts:
    """Yield all results of one decoding step. Decompression stops once past ``bytes_left()``."""
    yield from _unescape_lines(
        text, _URL_ESCAPE, lambda escape: _decode_code_point(escape.lstrip("%u"))
    )
    yield from _unescape_lines(text, _CODE_POINT_ESCAPE, _decode_escape)
    yield from _unescape_lines(text, _CHARACTER_REFERENCE, _decode_character_reference)
    if not text.isascii():
        yield from _unescape_lines(text, _LOOKALIKE, _normalize_character)
    if "\xe2" in text or "\xef" in text:
        yield from _unescape_lines(text, _LOOKALIKE_AS_UTF8, _decode_utf8_character)
    if "\x00" in text:
        for match in _UTF16.finditer(text):
            yield match[0][::2], partial(
                _map_scaled_span, match.start(), match.end(), 2, 1
            )
    yield from _decode_base64_parts(text)
    yield from _decompress_parts(text, bytes_left)


def _decode_code_point(digits: str, base: int = 16) -> str:
    return chr(min(int(digits, base), 0x10FFFF))


def _decode_escape(escape: str) -> str:
    return _decode_code_point(escape[2:]) if len(escape) > 2 else escape[1]


def _decode_character_reference(reference: str) -> str:
    digits = reference[2:-1]
    return (
        _decode_code_point(digits[1:])
        if digits[0] in "xX"
        else _decode_code_point(digits, 10)
    )


def _normalize_character(character: str) -> str:
    return (
        ""
        if character in _ZERO_WIDTH_CHARACTERS
        else unicodedata.normalize("NFKC", character)
    )


def _decode_utf8_character(raw: str) -> str:
    return raw.encode("latin-1").decode()


def _unescape_lines(
    text: str, escape: re.Pattern, decode: Callable[[str], str]
) -> DecodedParts:
    """Yield each run of consecutive lines containing escapes, with all escapes decoded."""
    stop = 0
    while match := escape.search(text, stop):
        start = stop = text.rfind("\n", 0, match.start()) + 1
        while escape.search(
            text, stop, line_end := text.find("\n", stop) + 1 or len(text)
        ):
            stop = line_end
        yield _substitute_with_offsets(text, start, stop, escape, decode)


def _substitute_with_offsets(
    text: str, start: int, stop: int, pattern: re.Pattern, decode: Callable[[str], str]
) -> tuple[str, SpanMapper]:
    """Replace each match with at most one character and return the text with its span mapper.

    Between matches, decoded offsets map one-to-one to source offsets.
    """
    pieces = []
    decoded_offsets = [0]
    source_offsets = [start]
    for match in pattern.finditer(text, start, stop):
        pieces.append(text[source_offsets[-1] : match.start()] + decode(match[0]))
        decoded_offsets.append(decoded_offsets[-1] + len(pieces[-1]))
        source_offsets.append(match.end())

    def map_span(first: int, last: int) -> tuple[int, int]:
        start_idx = bisect_right(decoded_offsets, first) - 1
        stop_idx = bisect_left(decoded_offsets, last)
        stop_idx -= stop_idx == len(decoded_offsets) or decoded_offsets[stop_idx] > last
        return (
            source_offsets[start_idx] + first - decoded_offsets[start_idx],
            source_offsets[stop_idx] + last - decoded_offsets[stop_idx],
        )

    return "".join(pieces) + text[source_offsets[-1] : stop], map_span


def _map_scaled_span(
    start: int, stop: int, wide: int, narrow: int, first: int, last: int
) -> tuple[int, int]:
    """Map a decoded span to the source, where ``wide`` characters decode to ``narrow`` ones."""
    return start + first * wide // narrow, min(stop, start - (-last * wide // narrow))


def _decode_base64_parts(text: str) -> DecodedParts:
    for match in _BASE64.finditer(text):
        if "\n" in match[0]:
            yield _substitute_with_offsets(
                text, *match.span(), _LINE_BREAK, lambda _: ""
            )
            continue
        encoded = match[0].translate(_STANDARD_ALPHABET)
        # The match may start with unrelated characters, so try all four alignments.
        for offset in range(4):
            stop = len(encoded) - ((len(encoded) - offset) % 4 == 1)
            decoded = binascii.a2b_base64(encoded[offset:stop] + "==").decode("latin-1")
            if _PLAUSIBLE_CONTENT.search(decoded):
                yield decoded, partial(
                    _map_scaled_span, match.start() + offset, match.end(), 4, 3
                )


def _decompress_parts(text: str, bytes_left: Callable[[], int]) -> DecodedParts:
    """Decompress each embedded stream. Any span of its content maps to the whole stream."""
    raw = None
    for magic in _COMPRESSED.finditer(text):
        raw = raw or memoryview(text.encode("latin-1", "replace"))
        try:
            content, trailing_bytes = _decompress(
                raw[magic.start() :], magic[0][0], bytes_left() + 1
            )
        except (zlib.error, zstandard.ZstdError, lzma.LZMAError, OSError):
            continue
        yield content.decode("latin-1"), lambda *_, span=(
            magic.start(),
            len(text) - trailing_bytes,
        ): span


def _decompress(stream: memoryview, first: str, max_bytes: int) -> tuple[bytes, int]:
    """Return the decompressed content and the number of bytes known to follow the stream.

    A truncated stream returns partial content. However, plain text such as ``x^2`` starts with a
    zlib header and decompresses to garbage, so a stream with no control bytes must be complete.
    """
    if first == "(":
        return zstandard.ZstdDecompressor().stream_reader(stream).read(max_bytes), 0
    if first in "B\xfd":
        decompressor = (
            bz2.BZ2Decompressor() if first == "B" else lzma.LZMADecompressor()
        )
    else:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    content, bytes_read = bytearray(), 0
    while (
        bytes_read < len(stream) and len(content) < max_bytes and not decompressor.eof
    ):
        chunk = stream[bytes_read : bytes_read + _DECOMPRESS_CHUNK_BYTES]
        content += decompressor.decompress(chunk, max_bytes - len(content))
        bytes_read += len(chunk)
    if decompressor.eof:
        return bytes(content), len(stream) - bytes_read + len(decompressor.unused_data)
    return bytes(content) if _CONTROL_BYTE.search(stream[:bytes_read]) else b"", 0
