"""Token-id files: one concatenated id array per segment, its document boundaries in Elias-Fano code.

A segment holds the ids of consecutive documents as unsigned 16- or 32-bit
integers, and the documents' end positions as a monotone sequence in
Elias-Fano code: about 2 + log2(ids / documents) bits a document, where an
offset table would take 64.  Segments are rows of Parquet files, so they live
in any store Spark writes to and are read back in parallel.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sheetflow.llm.common import shuffle_width
from sheetflow.llm.tokens import task_encoder

#: Ids after which a segment ends with its current document.
SEGMENT_IDS = 2_000_000


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    Each value's low bits are packed side by side; its high part is a one in a
    bit vector at position (high part + index).  Every 256th one's position is
    stored, so ``select`` scans a short stretch only.
    """

    SAMPLE = 256
    HEADER = struct.Struct("<QBQ")

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self.samples = np.flatnonzero(np.unpackbits(high, bitorder="little"))[::self.SAMPLE].astype("<u4")

    @classmethod
    def encode(cls, values) -> EliasFano:
        v = np.asarray(values, dtype=np.uint64)
        n = len(v)
        low_bits = max(0, (int(v[-1]) // n).bit_length() - 1) if n else 0
        width = np.arange(low_bits, dtype=np.uint64)
        low = ((v[:, None] >> width) & np.uint64(1)).astype(np.uint8)
        ones = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def _low(self, first: int, last: int) -> np.ndarray:
        bits = np.arange(first * self.low_bits, last * self.low_bits)
        found = (self.low[bits >> 3] >> (bits & 7)) & 1
        return found.reshape(last - first, self.low_bits).astype(np.uint64) @ (
            np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))

    def select(self, i: int) -> int:
        """The value at index ``i``."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        sampled = int(self.samples[i // self.SAMPLE])
        byte, wanted, size = sampled >> 3, i % self.SAMPLE, 64
        while True:
            bits = np.unpackbits(self.high[byte:byte + size], bitorder="little")
            bits[:sampled & 7] = 0
            ones = np.flatnonzero(bits)
            if len(ones) > wanted:
                break
            size *= 2
        high = byte * 8 + int(ones[wanted]) - i
        return (high << self.low_bits) | int(self._low(i, i + 1)[0])

    def to_array(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        high = (ones - np.arange(self.count)).astype(np.uint64) << np.uint64(self.low_bits)
        return (high | self._low(0, self.count)).astype(np.int64)

    def to_bytes(self) -> bytes:
        return self.HEADER.pack(self.count, self.low_bits, len(self.low)) + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low = cls.HEADER.unpack_from(data)
        rest = np.frombuffer(data, dtype=np.uint8, offset=cls.HEADER.size)
        return cls(count, low_bits, rest[:low], rest[low:])


def _segment_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("part_start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("id_width", T.IntegerType()),
        T.StructField("ids", T.BinaryType()), T.StructField("ends", T.BinaryType()),
        T.StructField("doc_ids", T.ArrayType(id_type))])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write segments to ``path`` in ascending doc_id order.

    ``end_id`` follows each document; null and empty texts hold it alone.  Null
    doc_ids come first, and rows with equal doc_ids are kept, in a fixed order.
    An empty table writes files without segments.
    """
    order = ["doc_id", F.xxhash64("text"), F.length("text")]
    spread = docs.select("doc_id", "text").repartitionByRange(shuffle_width(docs.sparkSession), *order)
    schema = _segment_schema(docs.schema["doc_id"].dataType)
    arrow = to_arrow_schema(schema)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(tokenizer)
        start, texts, docs_in = 0, [], []

        def segment() -> pa.RecordBatch:
            nonlocal start, texts, docs_in
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            width = 2 if ids.max() < 1 << 16 else 4
            ends = EliasFano.encode(np.cumsum([len(t) // 4 for t in texts]))
            row = {"part": TaskContext.get().partitionId(), "part_start": start, "n_ids": len(ids), "id_width": width,
                   "ids": ids.astype(f"<u{width}").tobytes(), "ends": ends.to_bytes(), "doc_ids": docs_in}
            start, texts, docs_in = start + len(ids), [], []
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        held = 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                texts.append(encoder.encode(text.as_py()) + end)
                docs_in.append(doc)
                held += len(texts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield segment()
                    held = 0
        if texts:
            yield segment()

    spread.sortWithinPartitions(*order).mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """One row per document of the files: doc_id, start (ids before it), n_tokens, ids_crc32, and ids if asked for.

    ids_crc32 is the unsigned checksum of the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per part that was written, so the offsets stay as small as the number of write tasks.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("base"))
    placed = segments.join(F.broadcast(parts), "part").select(
        (F.col("base") + F.col("part_start")).alias("start"), "id_width", "ids", "ends", "doc_ids")
    fields = [T.StructField("doc_id", segments.schema["doc_ids"].dataType.elementType)]
    fields += [T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32")]
    fields += [T.StructField("ids", T.BinaryType())] if keep_ids else []
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                s = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(s["ids"], dtype=f"<u{s['id_width']}").astype("<u4")
                ends = EliasFano.from_bytes(s["ends"]).to_array()
                starts = np.concatenate([[0], ends[:-1]])
                raw = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                columns = [s["doc_ids"], starts + s["start"], ends - starts, [zlib.crc32(r) for r in raw], raw]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow,
                                                                                           strict=False)], schema=arrow)

    return placed.mapInArrow(run, schema)


def read_documents(spark: SparkSession, path: str, doc_ids: list) -> DataFrame:
    """The ids of the named documents, as ``doc_id`` and little-endian unsigned 32-bit ``ids``.

    Only the boundaries of those documents are decoded.  Repeated doc_ids in the files give a row each; unknown ones none.
    """
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType
    wanted = segments.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast(id_type)))
    schema = T.StructType([T.StructField("doc_id", id_type.elementType), T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                s = batch.slice(row, 1).to_pylist()[0]
                ends, width = EliasFano.from_bytes(s["ends"]), s["id_width"]
                for i in (i for i, doc in enumerate(s["doc_ids"]) if doc in doc_ids):
                    first, end = ends.select(i - 1) if i else 0, ends.select(i)
                    ids = np.frombuffer(s["ids"], dtype=f"<u{width}", count=end - first, offset=first * width)
                    found.append({"doc_id": s["doc_ids"][i], "ids": ids.astype("<u4").tobytes()})
            yield pa.RecordBatch.from_pylist(found, schema=arrow)

    return wanted.select("id_width", "ids", "ends", "doc_ids").mapInArrow(run, schema)
