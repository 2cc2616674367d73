"""Remove long passages that occur elsewhere, exactly to the byte, by ranking strings of growing length.

Every 200-byte string has an anchor: the place of the least hash among its
32-byte strings.  Equal strings have their anchors at the same place, so only
anchors (about one in 80 positions) need ranks.  In each round Spark sorts the
ranks of longer strings, and what is unique by then leaves:

1. the 116 bytes up to the end of the anchor and from its start on.  A 200-byte string holds one of
   the two, so where neither occurs again, no string around the anchor does;
2. all strings of an anchor at once.  Where that whole stretch occurs again, every string in it
   repeats, and the anchor is done;
3. each 200-byte string of the anchors left, which lie at the edges of repeats.

Ranks are 64-bit fingerprints built by doubling: a string's rank comes from the
ranks of its two halves.  Texts are stored once, in parts of bounded size;
rounds exchange fingerprints, never texts, and a part shows each only once, so
a passage that all documents share gives one row for each part.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetflow.llm.common import shuffle_width, store, without
from sheetflow.session import scratch_path

#: Bytes of a string that must not occur twice.
LENGTH = 200

#: Bytes that an anchor is chosen by.
CORE = 32

#: Bytes on one side of an anchor, itself included, that every string around it holds on one side or the other.
SIDE = CORE + (LENGTH - CORE) // 2

#: Documents in a part, as a power of two, and the bytes up to which a text goes into so large a part.  Parts of
#: longer texts hold fewer, as the rounds hold one part's texts in memory.
PART_DOUBLINGS, PART_TEXT_BYTES = 11, 1 << 14

#: Bytes ranked at a time, few enough for the processor's cache.
_CHUNK = 1 << 18

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64)
_MIX = _RANDOM.integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _pair(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """The rank of two neighbouring strings from their ranks."""
    mixed = (left * _MIX[level] + right) * _MIX[level + 1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def _longer(rank: np.ndarray, size: int, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` from those of ``size``, both powers of two."""
    while size < length:
        rank = _pair(rank[:-size], rank[size:], size.bit_length() - 1)
        size *= 2
    return rank


def _stretch_ranks(by_128: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ranks of stretches of 200 to 384 bytes, from those of three 128-byte strings that cover them."""
    last = first + length - 128
    head = _pair(by_128[first], by_128[np.minimum(first + 128, last)], 8)
    return _pair(head, by_128[last] + length.astype(np.uint64), 9)


class Anchors:
    """The anchors of some texts: each stands for the strings that start at first..last."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.begins = np.cumsum(sizes) - sizes
        n = len(self.data) - LENGTH + 1
        if n <= 0 or sizes.max() < LENGTH:
            self.first = self.last = self.at = np.zeros(0, dtype=np.int64)
            return
        core = self.by_32
        # Least rank first, then leftmost.
        least = (core & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(core), dtype=np.uint64)
        width, size = LENGTH - CORE + 1, 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:n], least[width - size:width - size + n]) & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.arange(LENGTH, LENGTH + n) <= np.repeat(self.begins + sizes, sizes)[:n])
        at = least[starts].astype(np.int64)
        new = np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)])
        self.first = starts[new]
        self.last = starts[np.concatenate([new[1:], [True]])]
        self.at = at[new]

    @cached_property
    def by_32(self) -> np.ndarray:
        """Ranks of the 32-byte strings at every position."""
        return _longer(_BYTE[self.data], 1, CORE)

    @cached_property
    def by_128(self) -> np.ndarray:
        """Ranks of the 128-byte strings at every position."""
        return _longer(self.by_32, CORE, 128)

    def sides(self) -> np.ndarray:
        """Ranks of the SIDE bytes up to each anchor's end and from its start; 0 where none of its strings needs one."""
        if not len(self.first):
            return np.zeros((2, 0), dtype=np.uint64)
        by_64, before = _longer(self.by_32, CORE, 64), SIDE - CORE
        rank = _pair(by_64[:64 - SIDE], by_64[SIDE - 64:], 10)
        left = np.where(self.at - self.first >= before, rank[np.maximum(self.at - before, 0)], 0)
        right = np.where(self.at - self.last <= before, ~rank[np.minimum(self.at, len(rank) - 1)], 0)
        return np.stack([left, right])

    def stretches(self) -> np.ndarray:
        """Rank of each anchor's whole stretch, from its first string's start to its last one's end."""
        if not len(self.first):
            return np.zeros(0, dtype=np.uint64)
        return _stretch_ranks(self.by_128, self.first, self.last - self.first + LENGTH)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and rank of every LENGTH-byte string of the ``chosen`` anchors."""
        if not len(chosen):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        sizes = self.last[chosen] - self.first[chosen] + 1
        starts = np.arange(sizes.sum()) + np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes)
        return starts, _pair(self.by_128[starts], self.by_128[starts + LENGTH - 128], 8)

    def documents(self, starts: np.ndarray) -> np.ndarray:
        """Index of the text that each of ``starts`` lies in."""
        return np.searchsorted(self.begins, starts, side="right") - 1


def _chunks(table: pa.Table) -> Iterator[tuple[np.ndarray, Anchors]]:
    """Row ids and anchors of a few texts at a time."""
    held, rows, size = [], [], 0
    for row, text in zip(table["row"].to_pylist(), table["text"], strict=True):
        held.append(text.as_py() or b"")
        rows.append(row)
        size += len(held[-1])
        if size >= _CHUNK:
            yield np.array(rows), Anchors(held)
            held, rows, size = [], [], 0
    if held:
        yield np.array(rows), Anchors(held)


def _signed(ranks_: np.ndarray) -> pa.Array:
    return pa.array(ranks_.astype(np.uint64).view(np.int64))


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in sorted ``known``."""
    if not len(known):
        return np.zeros(values.shape, dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _sorted(table: pa.Table, column: str) -> np.ndarray:
    return np.sort(table[column].to_numpy().view(np.uint64))


def _counted(part: int, found: list[np.ndarray]) -> pa.Table:
    """Each of the ranks ``found`` in a part once, and whether it was there more than once."""
    rank, times = np.unique(np.concatenate(found), return_counts=True)
    return pa.table({"part": pa.array(np.full(len(rank), part)), "rank": _signed(rank), "again": pa.array(times > 1)})


def _repeated(ranks: DataFrame) -> DataFrame:
    """(part, rank) of the ``ranks`` (part, rank, again) that occur more than once anywhere."""
    parts = F.count("*").over(Window.partitionBy("rank"))
    return ranks.withColumn("parts", parts).where("parts > 1 OR again").select("part", "rank")


def _sides(texts: DataFrame) -> DataFrame:
    """Round 1: (part, rank) of the sides of anchors that occur more than once anywhere."""
    def emit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sides = [a.sides() for _, a in _chunks(table)]
        return _counted(key[0].as_py(), [s[s > 0] for s in sides])

    return _repeated(texts.groupBy("part").applyInArrow(emit, "part long, rank long, again boolean"))


def _stretches(texts: DataFrame, sides: DataFrame) -> DataFrame:
    """Round 2: (part, rank, whole, again, shown) for stretches with a repeated side, and for some of these sides.

    whole: the row is a stretch, not a side.  again: the stretch occurs more than once.  shown: this part is the
    one to show its strings to other stretches.  Sides are there if they belong to different stretches.
    """
    def emit(key: tuple[pa.Scalar, ...], table: pa.Table, known: pa.Table) -> pa.Table:
        repeated, found = _sorted(known, "rank"), []
        for _, a in _chunks(table):
            sides = a.sides()
            active = _member(sides, repeated).any(axis=0)
            found.append(np.concatenate([a.stretches()[None, active], sides[:, active]]))
        stretch, *sides = np.concatenate(found, axis=1)
        whole = _counted(key[0].as_py(), [stretch])
        side, stretch = np.concatenate(sides), np.tile(stretch, 2).view(np.int64)
        order = np.argsort(side, kind="stable")
        order = order[_member(side[order], repeated)]
        side, at = np.unique(side[order], return_index=True)
        low, high = (f.reduceat(stretch[order], at) if len(at) else at for f in (np.minimum, np.maximum))
        return pa.table({
            "part": pa.array(np.full(len(whole) + len(side), key[0].as_py())),
            "rank": pa.chunked_array([*whole["rank"].chunks, _signed(side)]),
            "whole": pa.array(np.arange(len(whole) + len(side)) < len(whole)),
            "again": pa.chunked_array([*whole["again"].chunks, pa.array(np.zeros(len(side), dtype=bool))]),
            "low": pa.array(np.concatenate([np.zeros(len(whole), dtype=np.int64), low])),
            "high": pa.array(np.concatenate([np.zeros(len(whole), dtype=np.int64), high]))})

    rows = texts.groupBy("part").cogroup(sides.groupBy("part")).applyInArrow(
        emit, "part long, rank long, whole boolean, again boolean, low long, high long")
    same = Window.partitionBy("rank", "whole")
    return rows.select(
        "part", "rank", "whole", (F.max("again").over(same) | (F.count("*").over(same) > 1)).alias("again"),
        (F.col("part") == F.min("part").over(same)).alias("shown"),
        (F.min("low").over(same) != F.max("high").over(same)).alias("mixed")).where("whole OR mixed").drop("mixed")


def _strings(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Round 3: (part, rank) of the LENGTH-byte strings at the edges of repeats that occur more than once."""
    def emit(key: tuple[pa.Scalar, ...], table: pa.Table, known: pa.Table) -> pa.Table:
        whole, again, shown = (known[c].to_numpy() for c in ("whole", "again", "shown"))
        rank = known["rank"].to_numpy().view(np.uint64)
        single, first, mixed = (np.sort(rank[x]) for x in (whole & ~again, whole & again & shown, ~whole))
        found = []
        for _, a in _chunks(table):
            stretch = a.stretches()
            chosen = np.flatnonzero(_member(stretch, single) | (
                _member(stretch, first) & _member(a.sides(), mixed).any(axis=0)))
            _, once = np.unique(stretch[chosen], return_index=True)
            found.append(a.strings(chosen[once])[1])
        return _counted(key[0].as_py(), found)

    return _repeated(texts.groupBy("part").cogroup(stretches.groupBy("part")).applyInArrow(
        emit, "part long, rank long, again boolean"))


def _stored_parts(docs: DataFrame) -> DataFrame:
    """(part, row, doc, text) on shared storage, bucketed by part: grouping by part again moves no text."""
    spark = docs.sparkSession
    row = F.monotonically_increasing_id()
    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(row.alias("row"), F.struct(F.lit(0).alias("_"), *others).alias("doc"), F.col("text").cast("binary").alias("text"))
    # Row ids count up from a multiple of 2^33 in each task, so a part never spans tasks.
    longer = F.ceil(F.log2(F.greatest(F.octet_length("text"), F.lit(PART_TEXT_BYTES)) / PART_TEXT_BYTES)).cast("int")
    rows = rows.withColumn("longer", F.least(F.coalesce(longer, F.lit(0)), F.lit(PART_DOUBLINGS)))
    rows = rows.withColumn("part", F.expr(f"shiftright(row, {PART_DOUBLINGS} - longer) * 16 + longer")).drop("longer")
    name = f"repeats_{uuid.uuid4().hex}"
    rows.write.bucketBy(shuffle_width(spark), "part").option("path", scratch_path(spark, "repeats")).option(
        "compression", "zstd").saveAsTable(name)
    stored = spark.table(name)
    stored.schema  # resolved before the name goes; dropping it leaves the files
    spark.sql(f"DROP TABLE {name}")
    return stored


def _whole_characters(text: bytes, first: int, end: int) -> tuple[int, int]:
    """The span first..end of UTF-8 ``text``, widened by the rest of a character that either end cuts through."""
    def border(i: int) -> bool:
        return i == len(text) or text[i] & 0xC0 != 0x80

    return (next((i for i in range(first, max(first - 4, -1), -1) if border(i)), first),
            next((i for i in range(end, min(end + 4, len(text) + 1)) if border(i)), end))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``docs`` with kept, the bytes left of each text, and n_bytes, n_removed and n_spans; text goes.

    Every byte covered by a LENGTH-byte string that also starts anywhere else in ``docs``, the same text
    included, is removed; all strings are judged on the texts as given, and none crosses texts.  Null texts
    are empty, repeated rows remove each other if long enough, and every row stays.  Other columns of the
    names added are replaced.  With ``whole_characters``, a character that a cut runs through goes whole.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    stored = _stored_parts(docs.select("text", *[c for c in without(docs, added) if c.lower() != "text"]))
    texts = stored.select("part", "row", "text")
    stretches = store(_stretches(texts, _sides(texts)), "repeat-stretches")
    strings = _strings(texts, stretches).withColumnRenamed("rank", "string")
    known = stretches.where("whole").select("part", "rank", "again").unionByName(strings, allowMissingColumns=True)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, known: pa.Table) -> pa.Table:
        repeated = _sorted(known.filter(known["string"].is_valid()), "string")
        known = known.filter(known["again"].is_valid())
        rank, again = known["rank"].to_numpy().view(np.uint64), known["again"].to_numpy()
        done, single, found = np.sort(rank[again]), np.sort(rank[~again]), []
        for rows, a in _chunks(table):
            stretch = a.stretches()
            chosen = _member(stretch, done)
            starts, string = a.strings(np.flatnonzero(_member(stretch, single)))
            starts = starts[_member(string, repeated)]
            doc = a.documents(starts)
            new = np.ones(len(starts) + 1, dtype=bool)
            new[1:-1] = (starts[1:] != starts[:-1] + 1) | (doc[1:] != doc[:-1])
            first = np.concatenate([a.first[chosen], starts[new[:-1]]])
            last = np.concatenate([a.last[chosen], starts[new[1:]]])
            doc = a.documents(first)
            found.append(np.stack([rows[doc], first - a.begins[doc], last - a.begins[doc]]))
        spans: dict[int, list[list[int]]] = {}
        for row, first, end in sorted(zip(*(c.tolist() for c in np.concatenate(found, axis=1)), strict=True)):
            own = spans.setdefault(row, [])
            if own and first <= own[-1][1]:
                own[-1][1] = max(own[-1][1], end + LENGTH)
            else:
                own.append([first, end + LENGTH])
        kept, numbers = [], []
        for row, text in zip(table["row"].to_pylist(), table["text"], strict=True):
            text, own = text.as_py() or b"", spans.get(row, [])
            if whole_characters:
                own = [_whole_characters(text, *span) for span in own]
            edges_ = [0, *(x for span in own for x in span), len(text)]
            kept.append(b"".join(text[i:j] for i, j in zip(edges_[::2], edges_[1::2], strict=True)))
            numbers.append((len(text), len(text) - len(kept[-1]), len(own)))
        counts = np.array(numbers, dtype=np.int64).reshape(len(numbers), 3).T
        return pa.table([table["doc"], pa.array(kept, pa.binary()), *map(pa.array, counts)], names=["doc", *added])

    schema = T.StructType([stored.schema["doc"], T.StructField("kept", T.BinaryType()),
                           *[T.StructField(n, T.LongType()) for n in added[1:]]])
    return stored.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(cut, schema).select(
        *[F.col("doc")[c].alias(c) for c in stored.schema["doc"].dataType.names[1:]], *added)
