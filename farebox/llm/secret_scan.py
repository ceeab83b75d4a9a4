"""Secrets in texts, also those hidden in layers of encoding.

Three kinds are found by pattern: values assigned to a name such as ``password``
(assign), access key ids (access) and long runs of hexadecimal digits (hex). A
worklist then unwraps what is encoded inside the text: percent and Unicode escapes,
base64, and gzip or zlib data within it. Every decoded layer is scanned and unwrapped
again until nothing new appears. Finds map back to the characters of the original text.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import free_name

KINDS = ("assign", "access", "hex")


def any_case(word: str) -> str:
    """A pattern for ``word`` with its ASCII letters in either case, and no others that fold to them."""
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


NAMES = ("password", "passwd", "secret", "token", "api_?key")
ASSIGN = re.compile(f"({'|'.join(map(any_case, NAMES))})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMED = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

# Percent escapes in a run, then Unicode escapes and character references.
ESCAPE = re.compile(
    r"((?:%[0-9A-Fa-f]{2})+)|\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});"
)
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# The same run wrapped into lines. It is tried once, from its first character, and never given back in part.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++)++={0,2}")
# A run can begin behind a path. So many characters behind a slash tell whether text or compressed data begins there.
BEHIND_SLASH = re.compile(r"/(?=([A-Za-z0-9+/_-]{16,24}))")
# Data is decompressed in parts of so many bytes.
PART = 1 << 20
# Where a long text can be parted: no secret, escape or encoded run goes on behind it.
GAP = re.compile(r"""[A-Za-z]{2}\x20(?=[A-Za-z])|[^A-Za-z0-9+/_.=:"'\x20%\\{}&#;\r\n-]""")

Span = tuple[int, int, str]


def direct(text: str) -> list[Span]:
    """(start, end, kind) of every secret that stands plainly in ``text``; per kind, spans never overlap."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMED):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


class Layer:
    """A decoded piece of text, and where it came from in the text one level up.

    It is made of pieces that each begin ``at`` some character here and ``first`` there. In a piece every character
    came from ``step`` characters; with step 0 the piece decodes only as a whole, up to ``last``.
    """

    def __init__(self, parent: Layer | None) -> None:
        self.parent, self.text = parent, ""
        self.at, self.first, self.step, self.last = (array("q") for _ in range(4))

    def add(self, at: int, first: int, last: int, step: int) -> None:
        """Go on with what stands in [first, last) one level up."""
        if not (step and self.at and self.step[-1] == step and self.last[-1] == first):
            for field, value in ((self.at, at), (self.first, first), (self.step, step), (self.last, last)):
                field.append(value)
        self.last[-1] = last

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The characters of the original text behind ``text[start:end]``."""
        layer: Layer | None = self
        while layer:
            i, j = bisect_right(layer.at, start) - 1, bisect_right(layer.at, end - 1) - 1
            start = layer.first[i] + (start - layer.at[i]) * layer.step[i]
            end = layer.first[j] + (end - layer.at[j]) * layer.step[j] if layer.step[j] else layer.last[j]
            layer = layer.parent
        return start, end


def decoded_run(text: str, start: int, end: int, parent: Layer | None) -> Layer:
    """A layer that stands for the run [start, end) of its parent."""
    layer = Layer(parent)
    layer.text = text
    layer.add(0, start, end, 0)
    return layer


def unpacked(raw: bytes) -> Iterator[bytes]:
    """``raw`` in parts, decompressed until no gzip or zlib data is left; what is neither stays as it is.

    Members that follow each other are all read. Each level of compression holds one part at most.
    """
    # for each level the open member, and what it has read as long as nothing came out (then None)
    levels: list[tuple[zlib._Decompress | None, bytes | None]] = []
    for at in range(0, len(raw), PART):
        work = [(0, raw[at : at + PART], at == 0)]
        while work:
            level, data, starts = work.pop()
            if level == len(levels):
                levels.append((None, None))
            member, held = levels[level]
            if member is None and starts and data[:1] in (b"\x1f", b"\x78"):
                member, held = zlib.decompressobj(wbits=47), b""
            if member is None:
                yield data
                continue
            try:
                out = member.decompress(data, PART)
            except zlib.error:  # no compressed data after all, or damaged
                levels[level] = (None, None)
                yield (held or b"") + data
                continue
            levels[level] = (None, None) if member.eof else (member, None if out or held is None else held + data)
            if member.eof and member.unused_data:
                work.append((level, member.unused_data, True))
            elif not member.eof and (member.unconsumed_tail or len(out) == PART):
                work.append((level, member.unconsumed_tail, False))
            if out and out != data:  # data that decompresses to itself would never end
                work.append((level + 1, out, held is not None))
    for _, held in levels:
        if held:
            yield held


def last_gap(text: str) -> int:
    """The end of the last gap in ``text``, 0 if it has none."""
    near = max(0, len(text) - 4096)
    return max((m.end() for m in GAP.finditer(text, near)), default=0) or max((m.end() for m in GAP.finditer(text, 0, near)), default=0)


def compressed(raw: bytes) -> bool:
    """Whether ``raw`` begins like gzip or zlib data."""
    return raw[:2] == b"\x1f\x8b" or raw[:1] == b"\x78" and len(raw) > 1 and int.from_bytes(raw[:2]) % 31 == 0


def readable(raw: bytes) -> Iterator[str]:
    """The text that ``raw`` is, in UTF-8 or UTF-16, and the text in it if it is gzip or zlib data; nothing if it is neither.

    Long decompressed text comes in parts that end in a gap, so an unbroken run is never parted.
    """
    try:
        yield raw.decode()
    except UnicodeDecodeError:
        pass
    if raw[:2] in (b"\xff\xfe", b"\xfe\xff") or b"\0" in raw[:2]:
        yield raw.decode("utf-16-be" if raw[:1] in (b"\0", b"\xfe") else "utf-16-le", errors="replace")
    if not compressed(raw):
        return
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    kept, size = [], 0
    for i, part in enumerate(unpacked(raw)):
        if i == 0 and raw.startswith(part):  # it only looked compressed
            return
        text = decoder.decode(part)
        size += len(text)
        end = last_gap(text) if size >= PART else 0
        if end:
            yield "".join([*kept, text[:end]])
            kept, size = [], len(text) - end
        kept.append(text[end:])
    yield "".join([*kept, decoder.decode(b"", final=True)])


def unescaped(text: str, parent: Layer | None) -> Layer | None:
    """``text`` with its escapes decoded, None if it has none."""
    layer, out, at, size = Layer(parent), [], 0, 0

    def add(chars: str, first: int, last: int, step: int) -> None:
        nonlocal size
        if chars:
            layer.add(size, first, last, step)
            out.append(chars)
            size += len(chars)

    for m in ESCAPE.finditer(text):
        add(text[at : m.start()], at, m.start(), 1)
        at = m.start()
        if m[1]:
            chars = unquote_to_bytes(m[1]).decode(errors="replace")
            if "\ufffd" in chars:
                add(chars, at, m.end(), 0)
            elif chars.isascii():
                add(chars, at, m.end(), 3)
            else:
                for c in chars:
                    width = 3 * len(c.encode())
                    add(c, at, at + width, width)
                    at += width
        else:
            code = int(m[6]) if m[6] else int(m[2] or m[3] or m[4] or m[5], 16)
            add(chr(code) if code < 0x110000 else "\ufffd", at, m.end(), len(m[0]))
        at = m.end()
    if not at:
        return None
    add(text[at:], at, len(text), 1)
    layer.text = "".join(out)
    return layer


def from_base64(run: str) -> Iterator[str]:
    """The texts behind a base64 run, whose line breaks do not count."""
    body = run.replace("\r", "").replace("\n", "").rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 != 1:
        try:
            yield from readable(base64.b64decode(body + "=" * (-len(body) % 4), validate=True))
        except binascii.Error:
            return


def begins_here(run: str) -> bool:
    """Whether the first characters of a base64 run decode to text or to the head of compressed data."""
    raw = base64.b64decode(run[: len(run) // 4 * 4].replace("-", "+").replace("_", "/"))
    if compressed(raw):
        return True
    plain = codecs.getincrementaldecoder("utf-8")(errors="replace").decode(raw)
    return all(c.isprintable() and c != "\ufffd" or c in "\t\r\n\0\ufeff" for c in plain)


def wrapped_runs(text: str) -> Iterator[tuple[int, int, int]]:
    """Base64 runs over several lines: start, end, and the end without the last line.

    All lines are equally long, but the last may be shorter and the first may begin behind other text.
    The last may also be a word that only follows the run.
    """
    for m in WRAPPED.finditer(text):
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"[^\r\n]+", m[0])]
        width = [b - a for a, b in lines]
        inside = m.start() > 0 and text[m.start() - 1] not in "\r\n"
        i = 0
        while i + 1 < len(lines):
            full, j = width[i + 1] if i == 0 and inside else width[i], i + 1
            while j < len(lines) and width[j] == full:
                j += 1
            last = j + 1 if j < len(lines) and width[j] < full else j
            if width[i] >= 16 and last > i + 1:
                yield lines[i][0], lines[last - 1][1], lines[max(i, last - 2)][1]
            i = j


def layers(text: str, parent: Layer | None) -> Iterator[Layer]:
    """What is encoded in ``text``, one level down.

    Lines of base64 can be one run or several, so they are read both ways. A run may also begin behind any of its slashes.
    """
    for m in BASE64.finditer(text):
        starts = [m.start()]
        if "/" in m[0]:
            starts += [slash.end() for slash in BEHIND_SLASH.finditer(text, *m.span()) if begins_here(slash[1])]
        for start in starts:
            found = False
            for inner in filter(None, from_base64(text[start : m.end()])):
                found = True
                yield decoded_run(inner, start, m.end(), parent)
            if found:
                break
    for start, *ends in wrapped_runs(text) if "\n" in text else ():
        for end in ends:
            found = False
            for inner in filter(None, from_base64(text[start:end])):
                found = True
                yield decoded_run(inner, start, end, parent)
            if found:
                break
    if ("%" in text or "\\" in text or "&#" in text) and (layer := unescaped(text, parent)):
        yield layer


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans that stand plainly in ``text``, and those with the ones found in decoded layers.

    Both are sorted by start, then kind in the order of ``KINDS``. Null has no spans.
    """
    if not text:
        return [], []
    order = {k: i for i, k in enumerate(KINDS)}
    by_place = lambda s: (s[0], order[s[2]], s[1])
    plain = sorted(direct(text), key=by_place)
    found, seen = set(plain), set()
    work = [layers(text, None)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = hashlib.sha256(layer.text.encode(errors="surrogatepass")).digest(), layer.origin(0, 1)[0]
        if key in seen:
            continue
        seen.add(key)
        for a, b, kind in direct(layer.text):
            start, end = layer.origin(a, b)
            if text[start:end] != layer.text[a:b]:  # else nothing in it was encoded
                found.add((start, end, kind))
        work.append(layers(layer.text, layer))
    return plain, sorted(found, key=by_place)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a struct column ``into`` that says which secrets each text holds.

    Its fields: ``n_assign``, ``n_access`` and ``n_hex`` count the plain finds;
    ``base_sha256`` is the SHA-256 of their list; ``spans`` lists all finds, decoded layers
    included, as ``kind:start:end`` in code points. Null and empty texts have none.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            plain, everything = find_secrets(t)
            kinds = [s[2] for s in plain]
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(written(plain).encode()).hexdigest(), written(everything)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    made = free_name(docs, "_secrets")
    return docs.withColumn(made, scan(F.col(text))).drop(into).withColumnRenamed(made, into)
