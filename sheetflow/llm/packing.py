"""Pack tokenized documents into fixed-length training sequences with bounded memory.

Each task keeps a fixed number of open windows.  A document's remainder goes to
the window it fits best.  When it fits none and no further window may open, the
fullest window is topped up with the remainder's first ids and emitted, and the
rest is placed again, so emitted windows are full.  Windows still open at a
task's end are merged in further passes over ever fewer tasks; only the very
last sequence can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sheetflow.llm.common import store
from sheetflow.llm.tokens import task_encoder

WIDTH = 4  # bytes of an id

#: Ids from open windows that one later task merges.
MERGED_IDS = 8_000_000


class OpenWindows:
    """At most ``most`` windows of ``length`` ids; ``closed`` collects the pieces of emitted ones."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free: list[int] = []
        self.held: list[list[tuple]] = []
        self.closed: list[tuple] = []

    def emit(self, at: int) -> None:
        self.free.pop(at)
        self._number(self.held.pop(at))

    def _number(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // WIDTH
            self.closed.append((doc, start, n, zlib.crc32(ids), total, self.next_id, offset, ids))
            offset += n
        self.next_id += 1

    def place(self, doc, start: int, ids: bytes, total: int) -> None:
        """Place ids ``start``.. of a document that has ``total`` ids."""
        while len(ids) >= self.length * WIDTH:
            self._number([(doc, start, ids[:self.length * WIDTH], total)])
            ids, start = ids[self.length * WIDTH:], start + self.length
        while ids:
            n = len(ids) // WIDTH
            at = min((i for i, f in enumerate(self.free) if f >= n), key=self.free.__getitem__, default=None)
            if at is None and len(self.free) < self.most:
                at = len(self.free)
                self.free.append(self.length)
                self.held.append([])
            if at is None:
                at = min(range(len(self.free)), key=self.free.__getitem__)
                n = self.free[at]
            self.held[at].append((doc, start, ids[:n * WIDTH], total))
            self.free[at] -= n
            ids, start = ids[n * WIDTH:], start + n
            if not self.free[at]:
                self.emit(at)

    def take_closed(self) -> list[tuple]:
        out, self.closed = self.closed, []
        return out


def _schema(id_type: T.DataType) -> T.StructType:
    longs = [T.StructField(n, T.LongType()) for n in
             ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    return T.StructType([T.StructField("doc_id", id_type), *longs, T.StructField("ids", T.BinaryType())])


def _pack_pass(rows: DataFrame, placed, id_type: T.DataType, length: int, windows: int, level: int,
               keep_ids: bool, last: bool) -> DataFrame:
    """One pass: full sequences, then the open windows' pieces with their ids and sequence_id NULL.

    The ``last`` pass emits its open window too.
    """
    schema = _schema(id_type)
    arrow = to_arrow_schema(schema)

    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True)) or [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)],
                                          schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenWindows(length, windows, (level << 56) + (TaskContext.get().partitionId() << 32))
        for piece in placed(batches):
            opened.place(*piece)
            if len(opened.closed) >= 4096:
                yield batch_of([p if keep_ids else (*p[:-1], None) for p in opened.take_closed()])
        while last and opened.held:
            opened.emit(0)
        yield batch_of([p if keep_ids else (*p[:-1], None) for p in opened.take_closed()])
        yield batch_of([(doc, start, len(ids) // WIDTH, zlib.crc32(ids), total, None, None, ids)
                        for held in opened.held for doc, start, ids, total in held])

    return rows.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, windows: int = 32,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every whole text of ``docs`` (doc_id, text) into sequences of ``length`` ids.

    ``tokenizer`` is a tokenizer's definition; ``end_id`` follows every document.
    Returns one row per piece: doc_id, start and length in its document,
    ids_crc32, doc_tokens, sequence_id, offset in the sequence, and ids (little-endian
    unsigned 32-bit, NULL unless ``keep_ids``).  Null and empty texts hold the end id only,
    repeated rows are packed once each, and an empty table gives no rows.
    Nothing is shuffled but the open windows' ids, at most ``windows`` per task.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType
    end = end_id.to_bytes(WIDTH, "little")

    def documents(batches):
        encoder = task_encoder(tokenizer)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                yield doc, 0, ids, len(ids) // WIDTH

    def leftovers(batches):
        for batch in batches:
            for r in batch.to_pylist():
                yield r["doc_id"], r["start"], r["ids"], r["doc_tokens"]

    done = store(_pack_pass(docs, documents, id_type, length, windows, 0, keep_ids, False), "packed")
    packed, level, last, most = done.where("sequence_id IS NOT NULL"), 0, False, None
    while not last:
        opened = done.where("sequence_id IS NULL")
        left = opened.agg(F.sum("length")).first()[0] or 0
        needed = -(-left // MERGED_IDS)
        tasks, level = max(1, needed if most is None else min(needed, most)), level + 1
        most = tasks // 2  # open windows may hold as many ids after a pass as before it, so tasks must get fewer
        last = tasks == 1
        merged = _pack_pass(opened.coalesce(tasks), leftovers, id_type, length, 1 if last else windows, level,
                            keep_ids, last)
        done = store(merged, "packed-leftovers")
        packed = packed.unionByName(done.where("sequence_id IS NOT NULL"))
    return packed
