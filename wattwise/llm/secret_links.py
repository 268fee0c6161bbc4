"""Find credentials in texts, linking the parts of multipart ones.

Three patterns are reported wherever they match: assignments to names like
``password`` or ``token``, access key ids, and long hexadecimal strings.

Other strings are weak candidates: a user name, a short or random-looking
value, or an address proves nothing by itself.  A credential that somebody
could use has complementary parts, so the parts of a text are joined by
scope: within a stretch without a blank line, a part pairs with all parts of
another role, however far away.  A weak candidate is
reported only if it pairs with a secret, or is a secret that pairs with an
identifier or an endpoint.

A scope never leaves its text, so texts are scanned independently and nothing
is shuffled.  The parts of a text are joined in one pass over their sorted
positions, however many there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.llm.texts import may_have_long_words, slices

#: Kinds that are always reported, in the order that breaks ties of position.
BASE = ["assign", "access", "hex"]
#: Kinds that are reported only with a complementary part.
LINKED = ["identifier", "secret", "endpoint"]
#: Bits per character above which a long value looks random.
RANDOM = 3.5

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"\b(?:user(?:_?name)?|login|client_?id|account(?:_?id)?|access_?key(?:_?id)?)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@+/_.-]{3,})", re.IGNORECASE | re.ASCII)
_PASS = re.compile(r"\b(?:pass|pwd|pw|auth|credentials?|private_?key|signature)[\"']?\x20*[:=]\x20*[\"']?([^\s\"'<>]{4,})", re.IGNORECASE | re.ASCII)
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
_ENDPOINT = re.compile(r"\b(?:(?:host(?:name)?|endpoint|server|url|dsn)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9:/@_.-]{4,}|(?:jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3|ftps?)://[^\s\"'<>]{4,})", re.IGNORECASE | re.ASCII)
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def _assigns(text: str) -> bool:
    return "=" in text or ":" in text


def base_spans(text: str, long_words: bool = True) -> list[Span]:
    """The spans that are always reported: ``(start, end, kind)``.  ``long_words`` may be false if no word has 20 bytes."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if _assigns(text) else []
    if long_words:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
        found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return found


def _random(value: str) -> bool:
    counts, n = Counter(value).values(), len(value)
    return -sum(c / n * log2(c / n) for c in counts) >= RANDOM and any(c.isdigit() for c in value) and not value.isdigit()


def _weak(text: str, long_words: bool) -> list[Span]:
    found = [(*m.span(), "secret") for m in _LONG.finditer(text) if _random(m[0])] if long_words else []
    if _assigns(text):
        found += [(*m.span(1), "identifier") for m in _IDENTIFIER.finditer(text)]
        found += [(*m.span(1), "secret") for m in _PASS.finditer(text)]
        found += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
    return found


def linked_spans(text: str, base: list[Span], long_words: bool = True) -> list[Span]:
    """The weak candidates that a complementary part supports, without those that overlap a base span.

    A candidate is supported by any part of a complementary role in its scope.
    """
    weak = _weak(text, long_words)
    if not weak:
        return []
    roles = {"assign": "secret", "hex": "secret", "access": "identifier"}
    parts = sorted({(s, e, roles.get(kind, kind)) for s, e, kind in base + weak})
    scopes = [m.start() for m in _BLANK_LINE.finditer(text)]
    numbers, k = [], 0
    for start, _, _ in parts:
        while k < len(scopes) and scopes[k] < start:
            k += 1
        numbers.append(k)
    present: dict[int, set[str]] = {}
    for number, (_, _, role) in zip(numbers, parts, strict=True):
        present.setdefault(number, set()).add(role)
    taken = sorted(base)
    ends = list(accumulate((e for _, e, _ in taken), max))
    kept, k = [], 0
    for (start, end, role), number in zip(parts, numbers, strict=True):
        while k < len(taken) and taken[k][0] < end:
            k += 1
        free = k == 0 or ends[k - 1] <= start
        wanted = {"identifier", "endpoint"} if role == "secret" else {"secret"}
        if free and present[number] & wanted:
            kept.append((start, end, role))
    return kept


def _scanned(column: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
    """Each text of a column with all its spans."""
    for text, long_words in zip(column.to_pylist(), may_have_long_words(column, 20), strict=True):
        base = base_spans(text or "", long_words)
        yield text, base + linked_spans(text or "", base, long_words)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``(start, end, kind)``.

    Positions are code points, the end exclusive.  Spans are sorted by start,
    then by kind in the order of BASE and LINKED.  Spans of different kinds may
    overlap.  A null or empty text has none.
    """
    order = {kind: k for k, kind in enumerate(BASE + LINKED)}
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = []
                for _, found in _scanned(part.column("text")):
                    spans = sorted(found, key=lambda s: (s[0], order[s[2]], s[1]))
                    rows.append([dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans])
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(rows, pa.list_(span))], names=["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = rows.mapInArrow(scan, f"id {kind}, spans array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_column)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every reported span of the text replaced by a mask; a null text stays null."""
    schema = docs.schema

    def mask_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                texts = []
                for text, found in _scanned(part.column(text_column)):
                    pieces, at = [], 0
                    for start, end, _ in sorted(found):
                        if start >= at:
                            pieces += [text[at:start], mask]
                        at = max(at, end)
                    texts.append("".join([*pieces, text[at:]]) if pieces else text)
                place = part.schema.get_field_index(text_column)
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return docs.mapInArrow(mask_all, schema)
