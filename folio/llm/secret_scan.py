"""Finding secrets in texts, also where they are encoded, several times over if need be.

Three kinds are looked for: values assigned to a name such as ``password`` or ``token``,
access keys, and long hexadecimal numbers. Every text is a first layer. Whatever is
encoded in a layer, as percent signs, Unicode escapes, base64 or compressed data, is
unwrapped to a further one, which joins a worklist and is searched and unwrapped in turn
until nothing new comes up. A layer that was there before ends its branch, so data that
unpacks to itself does no harm. What a layer holds is reported at the place in the original
text that it was unwrapped from.

Texts are searched whole and one by one, without a shuffle. First, one quick pass over a batch
picks the texts that hold anything to report or unwrap. A null text has no secrets. Data
that unpacks to more than ``max_unpacked`` bytes is not searched but reported itself, as kind
``packed``, so that memory stays bounded and nothing goes unnoticed.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.words import slices

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
LEAST_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ["assign", "access", "hex", "packed"]

_ESCAPES = re.compile(r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<byte>(?:\\x[0-9A-Fa-f]{2})+)|(?P<unicode>(?:\\u[0-9A-Fa-f]{4})+)")
_ESCAPE_WIDTH = {"url": 3, "byte": 4, "unicode": 6}
_BASE64 = re.compile(r"(?:[A-Za-z0-9+/_-]{60,}\r?\n)+[A-Za-z0-9+/_-]+|[A-Za-z0-9+/_-]{22,}")  # 22 hold the shortest secret
# What any text with a secret matches. Arrow reads each text once, however many patterns there are.
_LEADS = "|".join([f"(?i:{ASSIGNED.pattern})", *(p.pattern for p in (ACCESS_KEY, HEX, _ESCAPES, _BASE64))])
_BREAK = re.compile(rb"[+/\r\n_-]")
_PLAIN = re.compile(  # well-formed UTF-8 without control characters
    rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})*"
)
_PACKED = re.compile("(?P<zlib>\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])|(?P<bz2>BZh[1-9]1AY)|(?P<lzma>\xfd7zXZ)")
_UNPACK = {"zlib": lambda: zlib.decompressobj(47), "bz2": bz2.BZ2Decompressor, "lzma": lzma.LZMADecompressor}


@dataclass
class Layer:
    """A text, and for each of its characters where its source starts and ends in the original."""

    text: str
    start: np.ndarray
    end: np.ndarray
    names: tuple[str, ...] = ()

    def inner(self, text: str, first: np.ndarray, last: np.ndarray, name: str) -> Layer:
        """A layer whose characters come from places ``first`` up to ``last`` of this one."""
        return Layer(text, self.start[first], self.end[last - 1], (*self.names, name))


def search(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands openly in a text."""
    if ":" in text or "=" in text:
        for m in ASSIGNED.finditer(text):
            if len(m[2]) >= LEAST_ASSIGNED:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in ACCESS_KEY.finditer(text):
            yield "access", *m.span()
    for m in HEX.finditer(text):
        yield "hex", *m.span()


def character_starts(data: bytes) -> np.ndarray:
    """Where each character of UTF-8 data begins, and where the last one ends."""
    return np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))


def unescape(layer: Layer) -> Layer | None:
    """The layer with all escapes replaced by what they stand for; None if it has none."""
    if "%" not in layer.text and "\\" not in layer.text:
        return None
    parts, first, last, at = [], [], [], 0
    for m in _ESCAPES.finditer(layer.text):
        width = _ESCAPE_WIDTH[m.lastgroup]
        data = bytes.fromhex(re.sub(r"%|\\[ux]", "", m[0]))
        if m.lastgroup == "unicode":
            said = data.decode("utf-16-be", "replace")
            units = np.cumsum([0, *(1 + (c > "\uffff") for c in said)])
        elif _PLAIN.fullmatch(data):
            said, units = data.decode(errors="replace"), character_starts(data)
        else:  # bytes that are no text may be compressed
            said, units = data.decode("latin-1"), np.arange(len(data) + 1)
        units = units[: len(said) + 1]
        plain = np.arange(at, m.start())
        parts += [layer.text[at : m.start()], said]
        first += [plain, m.start() + width * units[:-1]]
        last += [plain + 1, m.start() + width * units[1:]]
        at = m.end()
    if not parts:
        return None
    plain = np.arange(at, len(layer.text))
    return layer.inner("".join([*parts, layer.text[at:]]), np.concatenate([*first, plain]), np.concatenate([*last, plain + 1]), "escapes")


def decode_base64(letters: bytes) -> bytes:
    usable = len(letters) - (len(letters) % 4 == 1)
    return binascii.a2b_base64(letters[:usable] + b"=" * (-usable % 4))


def unpack(data: Iterator[bytes], kind: str, most: int) -> tuple[str | None, int]:
    """What is intact of compressed data, and how many bytes it took; None if it unpacks to more
    than ``most`` bytes. Data packed once more comes as one character for each byte."""
    tool, out, size, used = _UNPACK[kind](), [], 0, 0
    try:
        for piece in data:
            used += len(piece)
            while piece and not tool.eof:
                out.append(tool.decompress(piece, most + 1 - size))
                size += len(out[-1])
                if size > most:
                    return None, used
                piece = getattr(tool, "unconsumed_tail", b"")
            if tool.eof:
                used -= len(tool.unused_data)
                break
    except (zlib.error, OSError, lzma.LZMAError):
        pass
    whole = b"".join(out)
    packed = _PACKED.match(whole[:8].decode("latin-1"))
    return whole.decode("latin-1") if packed else whole.decode(errors="replace"), used


def unwrap_packed(layer: Layer, kind: str, data: Iterator[bytes], place: np.ndarray, width: float, most: int) -> Layer | tuple[int, int] | None:
    """The text that compressed data unpacks to, or the span of data that unpacks to too much.

    ``place`` tells where the characters that hold the data are, ``width`` of them for each byte."""
    text, used = unpack(data, kind, most)
    first, last = place[0], place[min(len(place), int(np.ceil(used * width))) - 1] + 1
    if text is None:
        return int(layer.start[first]), int(layer.end[last - 1])
    return layer.inner(text, np.broadcast_to(first, len(text)), np.broadcast_to(last, len(text)), "compressed") if text else None


def unwrap_bytes(layer: Layer, most: int) -> Iterator[Layer | tuple[int, int]]:
    """What stretches of compressed bytes, each given as one character, unpack to."""
    for m in _PACKED.finditer(layer.text):
        data = (layer.text[i : i + 65536].encode("latin-1", "ignore") for i in range(m.start(), len(layer.text), 65536))
        inner = unwrap_packed(layer, m.lastgroup, data, np.arange(m.start(), len(layer.text)), 1, most)
        if inner:
            yield inner


def unwrap_base64(layer: Layer, most: int) -> Iterator[Layer | tuple[int, int]]:
    """What stretches of base64 stand for.

    A stretch may begin after any mark or line break, since paths and lines use the same letters."""
    for m in _BASE64.finditer(layer.text):
        run = m[0].encode()
        place = np.flatnonzero(~np.isin(np.frombuffer(run, np.uint8), [10, 13])) + m.start()
        starts = [0, *(int(np.searchsorted(place, m.start() + b.end())) for b in _BREAK.finditer(run))]
        letters = run.translate(bytes.maketrans(b"-_", b"+/"), b"\r\n")
        done = 0
        for s in starts:
            if s < done or len(letters) - s < 22:
                continue
            packed = _PACKED.match(decode_base64(letters[s : s + 12]).decode("latin-1"))
            if packed:
                data = (decode_base64(letters[i : i + 65536]) for i in range(s, len(letters), 65536))
                inner = unwrap_packed(layer, packed.lastgroup, data, place[s:], 4 / 3, most)
                if inner:
                    yield inner
                continue
            size = 24
            while len(data := _PLAIN.match(decode_base64(letters[s : s + size]))[0]) >= size * 3 // 4 - 3 and s + size < len(letters):
                size *= 2  # a character may be cut at the end
            if len(data) >= 16:
                done = s + len(data) * 4 // 3
                edges = character_starts(data)
                yield layer.inner(data.decode(), place[s + edges[:-1] * 4 // 3], place[s - 1 - (-edges[1:] * 4 // 3)] + 1, "base64")


def find_secrets(text: str, max_unpacked: int = 16 << 20) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and layers of every secret, by start and then kind. The last is empty for
    secrets that stand openly; ends are exclusive and count code points."""
    found = {s: "" for s in search(text)}
    if _BASE64.search(text) or _ESCAPES.search(text):
        place = np.arange(len(text) + 1)
        work, seen = deque([Layer(text, place[:-1], place[1:])]), set()
        while work:
            layer = work.popleft()
            mark = hash((layer.text, int(layer.start[0]), int(layer.end[-1])))
            if mark in seen:
                continue
            seen.add(mark)
            if layer.names:
                for kind, a, b in search(layer.text):
                    found.setdefault((kind, int(layer.start[a]), int(layer.end[b - 1])), ", ".join(layer.names))
            for inner in (unescape(layer), *unwrap_bytes(layer, max_unpacked), *unwrap_base64(layer, max_unpacked)):
                if isinstance(inner, tuple):
                    found.setdefault(("packed", *inner), ", ".join(layer.names))
                elif inner is not None and inner.text:
                    work.append(inner)
    return sorted(((*s, names) for s, names in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_of(texts: pa.Array, max_unpacked: int) -> list[list[tuple[str, int, int, str]]]:
    """The secrets of every text; only texts with a lead to one are searched closely."""
    leads = pc.match_substring_regex(texts, _LEADS).to_pylist()  # None for a null text
    return [find_secrets(t, max_unpacked) if lead else [] for t, lead in zip(texts.to_pylist(), leads)]


def scan_documents(documents: DataFrame, column: str = "text", max_unpacked: int = 16 << 20) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start``, ``end`` and ``layers``, to every document.

    A column of that name is replaced; all others stay."""
    own = [c for c in documents.columns if c.lower() != "secrets"]
    rows = documents.select(*[F.col(f"`{c}`") for c in own], F.col(f"`{column}`").alias("searched text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "searched text"):
            found = [[dict(zip(span.names, s)) for s in secrets] for secrets in secrets_of(part.columns[-1], max_unpacked)]
            yield pa.record_batch([*part.columns[:-1], pa.array(found, pa.list_(span))], names=[*own, "secrets"])

    kind = "array<struct<kind:string,start:bigint,end:bigint,layers:string>>"
    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]), f"secrets {kind}"]))
