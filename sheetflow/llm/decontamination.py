"""Find and remove benchmark passages in training documents with a suffix automaton of the test items.

Texts are lower-cased (A-Z) and cut into words of letters, digits and non-ASCII
characters.  The automaton holds every run of words of every item; streaming a
document through it gives, at each word, the longest run ending there that some
item contains.  Runs of ``window`` words, or whole shorter items, are hits.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import add_columns, store, text_slices

#: Consecutive item words that make a hit.
WINDOW = 13

#: Bytes of item text in one automaton; more items take further passes over the documents.
AUTOMATON_BYTES = 32_000_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                  for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The normalised words of a text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        #: Items whose window of full length ends at a state, and items that are shorter and end there whole.
        self.windows: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for name, words in items:
            self._mark(name, words)
        #: The nearest state on the way to the root, itself included, where a short item ends; else 0.
        self.short = [0] * len(self.link)
        for v in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[v] = v if v in self.whole else self.short[self.link[v]]

    def _add(self, length: int, link: int, following: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, p: int, w: bytes, q: int) -> int:
        """The state of the run that leads from ``p`` over ``w``, apart from the longer runs of ``q``."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._add(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, w: bytes) -> int:
        if w in self.next[last]:
            return self._split(last, w, self.next[last][w])
        new = self._add(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w, self.next[p][w])
        return new

    def _mark(self, name: str, words: list[bytes]) -> None:
        v = 0
        for i, w in enumerate(words):
            v = self.next[v][w]
            if i + 1 >= self.window:
                v = self._suffix(v, self.window)
                self.windows.setdefault(v, set()).add(name)
        if 0 < len(words) < self.window:
            self.whole.setdefault(v, set()).add(name)

    def _suffix(self, v: int, length: int) -> int:
        """The state of the last ``length`` words of the runs of ``v``."""
        while self.length[self.link[v]] >= length:
            v = self.link[v]
        return v

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit stretches of ``words`` as [first, end) in order, and the items found."""
        following, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        hits: list[list[int]] = []
        found: set[str] = set()
        v = run = 0
        for i, w in enumerate(words):
            to = following[v].get(w)
            while to is None and v:
                v = link[v]
                run = length[v]
                to = following[v].get(w)
            if to is None:
                continue
            v = to
            run += 1
            if run < window and not short[v]:
                continue
            size = 0
            if run >= window:
                size = window
                found |= self.windows[self._suffix(v, window)]
            at = short[v] if short[v] != v or run == length[v] else short[link[v]]
            while at:
                size = max(size, length[at])
                found |= self.whole[at]
                at = short[link[at]]
            if size:
                first = i + 1 - size
                while hits and hits[-1][1] >= first:
                    first = min(first, hits.pop()[0])
                hits.append([first, i + 1])
        return hits, found


def join_stretches(stretches) -> list[list[int]]:
    """Overlapping or touching [first, end) stretches as one, in order."""
    out: list[list[int]] = []
    for first, end in sorted(stretches):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


_SPANS = T.ArrayType(T.ArrayType(T.IntegerType()))
_FOUND = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", _SPANS),
          T.StructField("items", T.ArrayType(T.StringType()))]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add n_words, hit_spans ([first, end) word positions) and items (sorted item_ids as text) to ``docs``.

    ``docs`` has a column text, ``benchmark`` has item_id and text.  Null texts have no words, items
    without words match nothing, rows with a null item_id count as item "null", and repeated item_ids as
    one item.  Columns of ``docs`` with the names added are replaced; all rows stay, repeated ones too.
    """
    return _search(docs, benchmark, window, _FOUND, lambda batch, *found: list(found))


def _search(docs: DataFrame, benchmark: DataFrame, window: int, fields: list[T.StructField], finish) -> DataFrame:
    """Add ``fields``, which ``finish`` makes of a batch and what was found in each of its texts.

    It runs in the task that searches, so that a task needs one Python process, not two.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // AUTOMATON_BYTES) or 1
    broadcast = docs.sparkSession.sparkContext.broadcast
    for n in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        texts = broadcast([(r.item_id, r.text) for r in block.collect()])  # at most about AUTOMATON_BYTES
        if n < passes - 1:
            searcher = _searcher(texts, window, n > 0, lambda batch, *found: list(found))
            docs = store(add_columns(docs, _FOUND, searcher), "benchmark-pass")
    return add_columns(docs, fields, _searcher(texts, window, passes > 1, finish))


def _searcher(texts, window: int, again: bool, finish):
    """``again``: add to what earlier passes found."""
    def make():
        automaton = ItemAutomaton([(name, words_of(text)) for name, text in texts.value], window)

        def compute(batch: pa.RecordBatch) -> list:
            counts, spans, items = [], [], []
            for _, some in text_slices(batch):
                for text in some:
                    words = words_of(text)
                    hits, found = automaton.search(words)
                    counts.append(len(words))
                    spans.append(hits)
                    items.append(sorted(found))
            if again:
                spans = [join_stretches(a + b) for a, b in zip(spans, batch.column("hit_spans").to_pylist(), strict=True)]
                items = [sorted({*a, *b}) for a, b in zip(items, batch.column("items").to_pylist(), strict=True)]
            return finish(batch, counts, spans, items)

        return compute

    return make


def contamination_report(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """Per document: n_words, n_hit, n_items, items_sha256 and contaminated (``one_in`` times the hits reach the words)."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def cut_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the characters from the first to the last word of each [first, end) stretch."""
    at = [m.span() for m in _WORD.finditer(text)]
    out, done = [], 0
    for first, end in spans:
        out.append(text[done:at[first][0]])
        done = at[end - 1][1]
    return "".join(out) + text[done:]


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, one_in: int = 20) -> DataFrame:
    """``docs`` with the passages of contaminated documents cut out of text, and n_chars brought up to date.

    A document is contaminated if at least one in ``one_in`` of its words is hit; others stay as they are.
    Documents of which no word is left go.
    """
    def cut(batch: pa.RecordBatch, counts: list, spans: list, items: list) -> list:
        texts, cleared = [], []
        for text, n, own in zip(batch.column("text"), counts, spans, strict=True):
            hit = sum(end - first for first, end in own)
            text, contaminated = text.as_py(), hit > 0 and hit * one_in >= n
            texts.append(cut_words(text, own) if contaminated else text)
            cleared.append(contaminated and hit == n)
        return [texts, cleared]

    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("doc"), "text")
    fields = [T.StructField("text", T.StringType()), T.StructField("cleared", T.BooleanType())]
    kept = _search(rows, benchmark, WINDOW, fields, cut).where("NOT cleared")
    columns = {c: F.col("doc")[c] for c in others}
    for c in others:
        if c.lower() == "n_chars":
            columns[c] = F.coalesce(F.length("text").cast(docs.schema[c].dataType), columns[c])
    return kept.select(*[columns.get(c, F.col("text")).alias(c) for c in docs.columns])
