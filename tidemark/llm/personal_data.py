"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain cases. A skip-chain conditional random field then
labels the tokens that the patterns leave open, such as two card numbers in a row
or a phone number that runs into the next number. Its potentials come from how the
pattern's own finds look in the whole corpus: the shape of a token, the labels of
neighbours, and the labels of tokens with equal digits anywhere in the same
document. The patterns' finds are fixed evidence, so a number found once is also found
where it stands without its signs. Loopy message passing lets the open labels agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import annotated, texts_of
from tidemark.llm.text import Texts, sliced

#: Labels of tokens; the first means no personal data.
LABELS = ("none", "email", "ip", "card", "phone")
#: Buckets for the shapes of tokens.
SHAPES = 1 << 15
#: Rounds of message passing, and the share a label needs.
ROUNDS = 8
SURE = 0.7
#: Least share of each label for a shape. Patterns can't find some shapes, however often these occur.
LEAST = 1e-4
#: Log potential of equal labels for a whole card or phone number and its repeats. A corpus of any size
#: gives a shape odds of LEAST at worst, so one found number outweighs them.
AGREEMENT = np.diag([0.0, *[np.log(1e6)] * (len(LABELS) - 1)])
#: Log potential of the labels that a pattern's find rules out.
RULED_OUT = -100.0
#: Digits of the longest card or phone number.
LONGEST = 19

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_LOCAL = re.compile(rb"[A-Za-z0-9._%+-]*+\Z")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NO_LOCAL = ~np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"))
#: A token's core: what is left without punctuation around it.
_CORE = re.compile(rb"[+(]?[A-Za-z0-9](?:.*[A-Za-z0-9)])?", re.S)


def passes_luhn(digits: bytes) -> bool:
    """Whether a number's check digit is right."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = (c - 48) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


class PatternSpans:
    """The patterns' finds in a text column: rows, kinds (places in LABELS), and byte ranges, in order."""

    def __init__(self, texts: Texts) -> None:
        self.texts, self.raw = texts, texts.data.tobytes()
        self.digits = texts.runs(_DIGIT[texts.data])
        found = [*self._emails(), *self._chained(b".", self._ip, 2), *self._chained(b" -", self._card, 3), *self._phones()]
        found.sort(key=lambda s: (s[1], s[0]))
        kinds, starts, ends = np.array(found, np.int64).reshape(-1, 3).T
        self.kinds, self.starts, self.ends = kinds, starts, ends
        self.rows = np.searchsorted(texts.bounds, starts, side="right") - 1

    def _row_end(self, at: int) -> int:
        return int(self.texts.bounds[np.searchsorted(self.texts.bounds, at, side="right")])

    def _emails(self) -> Iterator[tuple[int, int, int]]:
        signs = np.flatnonzero(self.texts.data == 64)
        if not len(signs):
            return
        stops = np.flatnonzero(_NO_LOCAL[self.texts.data])
        before = np.searchsorted(stops, signs)
        lows = np.where(before > 0, stops[before - 1] + 1, 0)
        lows = np.maximum(lows, self.texts.bounds[np.searchsorted(self.texts.bounds, signs, side="right") - 1])
        last = 0
        for low, sign in zip(lows.tolist(), signs.tolist()):
            low = max(low, last)
            if low < sign and (domain := _DOMAIN.match(self.raw, sign + 1, self._row_end(sign))):
                last = domain.end()
                yield 1, low, last

    def _chained(self, joints: bytes, spans, kind: int) -> Iterator[tuple[int, int, int]]:
        """Runs of digits that single joint characters connect."""
        starts, ends = self.digits
        if not len(starts):
            return
        data, near = self.texts.data, starts[1:] - ends[:-1] == 1
        joined = near & np.isin(data[np.minimum(ends[:-1], len(data) - 1)], list(joints))
        # A joint is a character of one row; the runs around it may still lie in two.
        rows = np.searchsorted(self.texts.bounds, starts, side="right")
        joined &= rows[1:] == rows[:-1]
        firsts = np.flatnonzero(np.concatenate([[True], ~joined]))
        lasts = np.append(firsts[1:], len(starts))
        for low, high in spans(firsts, lasts):
            yield kind, int(starts[low]), int(ends[high - 1])

    def _ip(self, firsts: np.ndarray, lasts: np.ndarray) -> Iterator[tuple[int, int]]:
        starts, ends = self.digits
        for first, last in zip(firsts[lasts - firsts >= 4].tolist(), lasts[lasts - firsts >= 4].tolist()):
            for low in range(first, last - 3, 4):
                parts = [self.raw[starts[k] : ends[k]].lstrip(b"0") for k in range(low, low + 4)]
                if all(len(p) < 3 or len(p) == 3 and p <= b"255" for p in parts):
                    yield low, low + 4

    def _card(self, firsts: np.ndarray, lasts: np.ndarray) -> Iterator[tuple[int, int]]:
        starts, ends = self.digits
        total = np.concatenate([[0], np.cumsum(ends - starts)])
        sizes = total[lasts] - total[firsts]
        fits = (sizes >= 14) & (sizes <= 19)
        for first, last in zip(firsts[fits].tolist(), lasts[fits].tolist()):
            if passes_luhn(b"".join(self.raw[starts[k] : ends[k]] for k in range(first, last))):
                yield first, last

    def _phones(self) -> Iterator[tuple[int, int, int]]:
        for sign in np.flatnonzero(self.texts.data == 43).tolist():
            found = _PHONE.match(self.raw, sign, self._row_end(sign))
            if found and 10 <= sum(48 <= c <= 57 for c in found[0]) <= 15:
                yield 4, sign, found.end()


class TokenGraph:
    """Tokens with a digit, the pattern label of each, and the edges between them."""

    def __init__(self, spans: PatternSpans) -> None:
        texts, raw = spans.texts, spans.raw
        digits = spans.digits[0]
        spaces = np.flatnonzero(_SPACE[texts.data])
        after = np.searchsorted(spaces, digits)
        padded = np.concatenate([[-1], spaces, [len(texts.data)]])
        rows = np.searchsorted(texts.bounds, digits, side="right") - 1
        starts = np.maximum(padded[after] + 1, texts.bounds[rows])
        ends = np.minimum(padded[after + 1], texts.bounds[rows + 1])
        starts, once = np.unique(starts, return_index=True)
        cores = [_CORE.search(raw, s, e) for s, e in zip(starts.tolist(), ends[once].tolist())]
        self.starts = np.array([c.start() for c in cores], np.int64)
        self.ends = np.array([c.end() for c in cores], np.int64)
        self.rows = rows[once]
        self.shapes = np.array([_shape(c[0]) for c in cores], np.int64)
        # The label of the first pattern span that the core touches.
        self.labels = np.zeros(len(cores), np.int64)
        for kind, start, end in zip(spans.kinds[::-1].tolist(), spans.starts[::-1].tolist(), spans.ends[::-1].tolist()):
            self.labels[np.searchsorted(self.ends, start, side="right") : np.searchsorted(self.starts, end)] = kind
        near = (starts[1:] - ends[once][:-1] == 1) & (self.rows[1:] == self.rows[:-1])
        self.chain = np.flatnonzero(near)[:, None] + [0, 1]
        # Each token is tied to the next one in its document with the same digits, so many repeats stay few edges.
        last: dict[tuple[int, bytes], int] = {}
        skips = []
        numbers = [_digits(core[0]) for core in cores]
        for k, key in enumerate(zip(self.rows.tolist(), numbers)):
            if len(key[1]) > 3:
                if key in last:
                    skips.append((last[key], k))
                last[key] = k
        self.skips = np.array(skips, np.int64).reshape(-1, 2)
        self.repeats = np.array(sorted(self._repeats(spans, numbers, near)), np.int64).reshape(-1, 2)

    def _repeats(self, spans: PatternSpans, numbers: list[bytes], near: np.ndarray) -> set[tuple[int, int]]:
        """Edges from a card or phone number that a pattern found to the open tokens that repeat it whole, alone or in a row."""
        found: dict[tuple[int, bytes], int] = {}
        for row, kind, start, end in zip(*(x.tolist() for x in (spans.rows, spans.kinds, spans.starts, spans.ends))):
            if LABELS[kind] in ("card", "phone"):
                own = np.arange(np.searchsorted(self.ends, start, side="right"), np.searchsorted(self.starts, end))
                for token in own[self.labels[own] == kind][:1].tolist():
                    found.setdefault((row, _digits(spans.raw[start:end])), token)
        out = set()
        for first in np.flatnonzero(np.isin(self.rows, [row for row, _ in found]) & (self.labels == 0)).tolist():
            row, number, k = int(self.rows[first]), numbers[first], first
            while len(number) <= LONGEST:
                token = found.get((row, number))
                if token is not None:
                    out.update((token, at) for at in range(first, k + 1))
                if k == len(near) or not near[k] or self.labels[k + 1]:
                    break
                k += 1
                number += numbers[k]
        return out


def _digits(text: bytes) -> bytes:
    return bytes(c for c in text if 48 <= c <= 57)


def _shape(core: bytes) -> int:
    """A bucket for how a token looks: letters, short and long runs of digits, and signs."""
    digits = _digits(core)
    look = re.sub(rb"[A-Za-z\x80-\xff]+", b"a", core)
    look = re.sub(rb"[0-9]+", lambda m: b"0" if len(m[0]) <= 3 else b"0x%d" % len(m[0]), look)
    return crc32(look + (b"L" if b"a" not in look and 14 <= len(digits) <= 19 and passes_luhn(digits) else b"")) % SHAPES


@dataclass
class FieldModel:
    """Log potentials: of labels for each shape, and of two labels for neighbours, for tokens with
    equal digits, and for a found number and its repeats."""

    shapes: np.ndarray
    chain: np.ndarray
    skips: np.ndarray
    repeats: np.ndarray = field(default_factory=AGREEMENT.copy)

    def shares(self, graph: TokenGraph) -> np.ndarray:
        """Share of each label for each token, after passing messages along all edges."""
        own = self.shapes[graph.shapes]
        fixed = np.flatnonzero(graph.labels)
        own[fixed] = RULED_OUT
        own[fixed, graph.labels[fixed]] = 0
        ties = ((self.chain, graph.chain), (self.skips, graph.skips), (self.repeats, graph.repeats))
        edges = np.concatenate([e for _, e in ties])
        if len(edges):
            pairs = np.concatenate([np.repeat(p[None], len(e), 0) for p, e in ties])
            # Each edge carries a message in both directions.
            source, target = np.concatenate([edges, edges[:, ::-1]]).T
            pairs = np.concatenate([pairs, pairs.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(edges))
            sent = np.zeros((len(source), len(LABELS)))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, sent)
                new = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pairs, axis=1)
                sent = (sent + new - np.logaddexp.reduce(new, axis=1, keepdims=True)) / 2
            own = own.copy()
            np.add.at(own, target, sent)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def fit_field(docs: DataFrame) -> FieldModel:
    """Count shapes and label pairs over all of ``docs``; each task sends sums of a fixed size."""
    n = len(LABELS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SHAPES * n + 2 * n * n, np.int64)
        for batch in sliced(batches, "text"):
            graph = TokenGraph(PatternSpans(Texts(batch.column("text"))))
            totals += np.bincount(graph.shapes * n + graph.labels, minlength=len(totals))
            for k, edges in enumerate((graph.chain, graph.skips)):
                cells = SHAPES * n + k * n * n + graph.labels[edges[:, 0]] * n + graph.labels[edges[:, 1]]
                totals += np.bincount(cells, minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["cell", "n"])

    texts = texts_of(docs)
    total = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(SHAPES * n + 2 * n * n)
    cells[total["cell"].to_numpy()] = total["n"].to_numpy()
    shapes = cells[: SHAPES * n].reshape(SHAPES, n)
    shapes = shapes + [2.0, 0.02, 0.02, 0.02, 0.02] + LEAST * shapes.sum(axis=1, keepdims=True)
    pairs = cells[SHAPES * n :].reshape(2, n, n) + 0.5
    pairs = (pairs + pairs.transpose(0, 2, 1)) / 2
    # How much more often two labels meet than tokens of these labels would by chance.
    single = cells[: SHAPES * n].reshape(SHAPES, n).sum(axis=0) + 1
    single /= single.sum()
    edges = np.log(pairs / pairs.sum(axis=(1, 2), keepdims=True) / np.outer(single, single))
    # An ordinary number says nothing about the one beside it.
    edges[:, 0, :] = edges[:, :, 0] = 0
    return FieldModel(np.log(shapes / shapes.sum(axis=1, keepdims=True)), *edges)


def _all_spans(texts: Texts, model: FieldModel) -> list[list[tuple[str, int, int, bool]]]:
    """For each row (kind, start, end, by a pattern), in bytes of the whole column, by start."""
    spans = PatternSpans(texts)
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in range(texts.rows)]
    for row, kind, start, end in zip(*(x.tolist() for x in (spans.rows, spans.kinds, spans.starts, spans.ends))):
        out[row].append((LABELS[kind], start, end, True))
    graph = TokenGraph(spans)
    if not len(graph.rows):
        return out
    shares = model.shares(graph)
    best = np.where(graph.labels == 0, shares.argmax(axis=1), 0)
    best[shares.max(axis=1) < SURE] = 0
    changed, last = set(), -2
    for k in np.flatnonzero(best).tolist():
        row, kind, start = int(graph.rows[k]), LABELS[best[k]], int(graph.starts[k])
        if kind == "phone" and last == k - 1 and out[row][-1][0] == kind and start - out[row][-1][2] <= 2 and not spans.raw[start : start + 1] == b"+":
            start = out[row].pop()[1]  # the parts of one number
        out[row].append((kind, start, int(graph.ends[k]), False))
        changed.add(row)
        last = k
    for row in changed:
        out[row].sort(key=lambda s: (s[1], LABELS.index(s[0])))
    return out


def find_personal_data(docs: DataFrame, model: FieldModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """List the personal data of every whole text.

    Returns ``row`` (the ``keep`` columns) and ``spans``: kind, start, end (in
    characters, end exclusive) and whether a pattern found it, by start. Spans that the
    random field adds never replace those of the patterns. A null or empty text has none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = ("kind", "start", "end", "by_pattern")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        chars = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)])
        rows = []
        for low, spans in zip(chars[texts.bounds[:-1]].tolist(), _all_spans(texts, sent.value)):
            rows.append([dict(zip(names, (k, int(chars[s]) - low, int(chars[e]) - low, p))) for k, s, e, p in spans])
        return [pa.array(rows, kind)]

    return annotated(docs, compute, "spans array<struct<kind:string, start:long, end:long, by_pattern:boolean>>", keep)


def redacted(docs: DataFrame, model: FieldModel) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    All columns stay; texts without personal data, null ones included, stay as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        raw, out = texts.data.tobytes(), column.to_pylist()
        for row, spans in enumerate(_all_spans(texts, sent.value)):
            if spans:
                parts, at = [], int(texts.bounds[row])
                for kind, start, end, _ in spans:
                    if start >= at:
                        parts += [raw[at:start], f"[{kind.upper()}]".encode()]
                    at = max(at, end)
                out[row] = b"".join([*parts, raw[at : texts.bounds[row + 1]]]).decode()
        return [pa.array(out, pa.string())]

    found = annotated(docs, compute, "redacted string", tuple(docs.columns))
    return found.select(*(F.col("redacted" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))
