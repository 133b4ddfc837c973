"""Token ids of a document table as compressed, searchable shards.

A shard keeps the ids of about a million tokens as a wavelet matrix: one bit
plane for each bit of the ids, highest first, where every plane is ordered by
the bits above it. Counting ones up to a position (rank) and finding the n-th
one (select) on the planes is enough to read any token, count an id in any
range and find its occurrences without unpacking the shard.

A token table is a folder of Parquet files. Each row is a shard with columns

- ``part``, ``start``: the range of ids' position: the writing task's number, in
  document order, and the count of tokens that the task wrote before;
- ``doc_ids``, ``lengths``: its documents and their token counts, end id included;
- ``planes``: the wavelet matrix (``WaveletMatrix.from_bytes`` opens it).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, map_batches, map_tasks
from chartlake.llm.token_ids import encoder, read_vocabulary, vocabulary_path
from chartlake.session import scratch_path

SHARD_TOKENS = 1 << 20
_BLOCK = 64


class WaveletMatrix:
    """A sequence of ids below 2**levels with access, rank, count and select."""

    def __init__(self, planes: np.ndarray, length: int) -> None:
        """``planes``: packed bits, one row for each level, each padded to whole blocks."""
        self.length, self.planes = length, planes
        words = planes.view("<u8")
        ones = np.cumsum(np.bitwise_count(words), axis=1, dtype=np.int64)
        self._words = words
        self._ones = np.concatenate([np.zeros((len(planes), 1), np.int64), ones], axis=1)
        self.zeros = length - self._ones[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes = np.zeros((levels, -(-len(ids) // _BLOCK) * _BLOCK // 8), np.uint8)
        for level in range(levels):
            bit = (ids >> (levels - 1 - level) & 1).view(ids.dtype).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes[level, : len(packed)] = packed
            ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
        return cls(planes, int(len(ids)))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        levels = len(self.planes)
        ids = np.zeros(self.length, np.uint16 if levels <= 16 else np.uint32)
        for level in reversed(range(levels)):
            bit = np.unpackbits(self.planes[level], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[: self.zeros[level]]
            above[np.flatnonzero(bit)] = ids[self.zeros[level] :] | ids.dtype.type(1 << (levels - 1 - level))
            ids = above
        return ids

    def _rank(self, level: int, position):
        """Ones before ``position`` in a plane."""
        block, bit = np.divmod(position, _BLOCK)
        whole = self._ones[level, block]
        part = self._words[level, np.minimum(block, self._words.shape[1] - 1)] & ((np.uint64(1) << np.uint64(bit)) - np.uint64(1))
        return whole + np.bitwise_count(part)

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level in range(len(self.planes)):
            ones = int(self._rank(level, position))
            bit = int(self._rank(level, position + 1)) - ones
            value = value << 1 | bit
            position = int(self.zeros[level]) + ones if bit else position - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` within ``start:end`` stand below the last plane."""
        for level in range(len(self.planes)):
            a, b = int(self._rank(level, start)), int(self._rank(level, end))
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + a, int(self.zeros[level]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from ``start`` up to ``end``."""
        if not self.length or value >> len(self.planes):
            return 0
        start, end = self._range(value, start, self.length if end is None else end)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """The position of the ``nth`` occurrence of ``value``, from 0."""
        if not 0 <= nth < self.count(value):
            raise IndexError(nth)
        position = self._range(value, 0, self.length)[0] + nth
        for level in reversed(range(len(self.planes))):
            ones = self._ones[level]
            if value >> (len(self.planes) - 1 - level) & 1:
                before, wanted = ones, position - int(self.zeros[level])
            else:
                before, wanted = np.arange(len(ones)) * _BLOCK - ones, position
            block = int(np.searchsorted(before, wanted, "right")) - 1
            bits = np.unpackbits(self._words[level, block : block + 1].view(np.uint8), bitorder="little")
            same = np.flatnonzero(bits == (value >> (len(self.planes) - 1 - level) & 1))
            position = block * _BLOCK + int(same[wanted - int(before[block])])
        return position

    def to_bytes(self) -> bytes:
        return struct.pack("<QB", self.length, len(self.planes)) + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, levels = struct.unpack_from("<QB", data)
        return cls(np.frombuffer(data, np.uint8, offset=9).reshape(levels, -1).copy(), length)


def write_token_table(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text", shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode every whole text, append ``end_id`` and write all ids in ascending id order.

    Documents are dealt to tasks by ranges of their ids and sorted within each,
    so shards follow one another in document order. A null text counts as empty
    and leaves its end id. Null ids come first; rows with one id all stay, in
    the order of their texts. A document is never cut: a very long one makes a
    longer shard. An empty table writes no shard.
    """
    words = read_vocabulary(vocabulary_path("byte_bpe_50k.json", vocabulary))
    ordered = (
        docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
    )
    kind = dict(ordered.dtypes)["id"]
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(words).encode_all, TaskContext.get().partitionId()
        ids, sizes, tokens, held, start = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            planes = WaveletMatrix.build(np.frombuffer(b"".join(tokens), "<u4")).to_bytes()
            columns = [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([ids], pa.list_(id_type)), pa.array([sizes], pa.list_(pa.int64())), pa.array([planes], pa.binary())]
            return pa.record_batch(columns, ["part", "start", "doc_ids", "lengths", "planes"])

        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, data in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                data += end
                ids.append(doc_id)
                sizes.append(len(data) // 4)
                tokens.append(data)
                held += sizes[-1]
                if held >= shard_tokens:
                    yield shard()
                    start += held
                    ids, sizes, tokens, held = [], [], [], 0
        if ids:
            yield shard()

    schema = f"part int, start long, doc_ids array<{kind}>, lengths array<long>, planes binary"
    map_tasks(ordered, shards, schema).write.option("compression", "zstd").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``, ``ids_crc32``.

    The ids come from the planes. Positions need one number for each task that
    wrote; the driver adds those up.
    """
    shards = spark.read.parquet(path)
    kind = dict(shards.dtypes)["doc_ids"][len("array<") : -1]
    totals = shards.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before, position = {}, 0
    for part, n in sorted(map(tuple, totals.collect())):
        before[part], position = position, position + n

    def unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in range(batch.num_rows):
            part, start = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            sizes = np.asarray(batch.column(3)[row].values, np.int64)
            ids = WaveletMatrix.from_bytes(batch.column(4)[row].as_py()).values().astype("<u4")
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
            columns = [batch.column(2)[row].values, pa.array(before[part] + start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = shards.select("part", "start", "doc_ids", "lengths", "planes")
    return map_batches(columns, unpacked, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_table_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token table and describe each document as read back from its shards."""
    path = scratch_path(spark, "tokens")
    write_token_table(documents(spark, tables_dir), path)
    return read_token_table(spark, path)
