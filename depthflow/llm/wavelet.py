"""Token shards as wavelet matrices: compressed files that answer questions without being unpacked.

A shard holds the ids of consecutive documents.  Bit plane 0 has the top bit
of every id in text order; each further plane has the next bit, after a
stable sort that puts the zeros of the plane before first.  With a count of
set bits (rank) stored for every 512 bits of a plane, the structure gives the id at a position,
the number of times an id occurs before a position, and the positions at
which it occurs, in one step per plane.

Shards are written as Parquet, one row and one file each, so that Spark
commits them whole, task by task, to any store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthflow.llm.tokens import encoder
from depthflow.session import work_dir

# A shard ends with the document that brings it to this many ids.
SHARD_TOKENS = 2_000_000

SHARD_SCHEMA = ("first_doc long, last_doc long, n_docs long, n_tokens long, doc_ids binary, doc_lengths binary, "
                "zeros array<long>, planes array<binary>, ranks array<binary>")
# Bytes of a plane between two stored counts of set bits.
RANK_BYTES = 64


class WaveletMatrix:
    """Ids in succinct bit planes; positions count from 0."""

    def __init__(self, size: int, zeros: list[int], planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.size = size
        self.zeros = zeros
        self.planes = planes
        self.ranks = ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        current = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(depth - 1, -1, -1):
            ones = (current >> level & 1).astype(bool)
            planes.append(np.packbits(ones))
            counts = np.bitwise_count(planes[-1])
            counts = np.add.reduceat(counts, np.arange(0, len(counts), RANK_BYTES), dtype=np.int64)
            ranks.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4"))
            low = current[~ones]
            zeros.append(len(low))
            current = np.concatenate((low, current[ones]))
        return cls(len(ids), zeros, planes, ranks)

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        current = np.zeros(self.size, np.uint32)
        for level, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(current)
            before[~ones] = current[:zeros]
            before[ones] = current[zeros:] | np.uint32(1 << level)
            current = before
        return current

    def _rank(self, level: int, position: int) -> int:
        """Set bits of a plane before ``position``."""
        byte, bit = divmod(position, 8)
        block = byte // RANK_BYTES
        plane = self.planes[level]
        found = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * RANK_BYTES:byte]).sum())
        return found + (int(plane[byte]) >> (8 - bit)).bit_count() if bit else found

    def _select(self, level: int, bit: int, n: int) -> int:
        """Position of the ``n``-th (from 0) bit of a plane that equals ``bit``."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > n:
                high = middle
            else:
                low = middle + 1
        return low

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        found = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._rank(level, position)
            bit = self._rank(level, position + 1) - ones
            found = found << 1 | bit
            position = zeros + ones if bit else position - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where a token's occurrences before ``end`` lie after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        first, last = 0, end
        for level, zeros in enumerate(self.zeros):
            low, high = self._rank(level, first), self._rank(level, last)
            if token >> (len(self.zeros) - 1 - level) & 1:
                first, last = zeros + low, zeros + high
            else:
                first, last = first - low, last - high
        return first, last

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end`` (default: at all)."""
        first, last = self._range(token, self.size if end is None else end)
        return last - first

    def positions(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        found = []
        for place in range(*self._range(token, self.size)):
            for level in range(len(self.zeros) - 1, -1, -1):
                bit = token >> (len(self.zeros) - 1 - level) & 1
                place = self._select(level, bit, place - self.zeros[level] if bit else place)
            found.append(place)
        return found


def _shard(docs: list[np.ndarray], lengths: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    doc_ids, counts, tokens = (np.concatenate(x) for x in (docs, lengths, ids))
    matrix = WaveletMatrix.build(tokens)
    packed = lambda x: zlib.compress(np.ascontiguousarray(x).tobytes(), 1)
    return pa.RecordBatch.from_arrays([
        pa.array([int(doc_ids[0])], pa.int64()), pa.array([int(doc_ids[-1])], pa.int64()),
        pa.array([len(doc_ids)], pa.int64()),
        pa.array([len(tokens)], pa.int64()),
        pa.array([packed(doc_ids.astype("<i8"))], pa.binary()),
        pa.array([packed(counts.astype("<u4"))], pa.binary()),
        pa.array([matrix.zeros], pa.list_(pa.int64())),
        pa.array([[packed(x) for x in matrix.planes]], pa.list_(pa.binary())),
        pa.array([[x.tobytes() for x in matrix.ranks]], pa.list_(pa.binary())),
    ], ["first_doc", "last_doc", "n_docs", "n_tokens", "doc_ids", "doc_lengths", "zeros", "planes", "ranks"])


def open_shard(row) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """(document ids, ids per document, wavelet matrix) of a shard row."""
    plain = lambda data, kind: np.frombuffer(zlib.decompress(data), kind)
    return (plain(row["doc_ids"], "<i8"), plain(row["doc_lengths"], "<u4").astype(np.int64),
            WaveletMatrix(row["n_tokens"], list(row["zeros"]), [plain(x, np.uint8) for x in row["planes"]],
                          [np.frombuffer(x, "<u4") for x in row["ranks"]]))


def write_shards(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents in ascending doc_id order and write them as shards below ``path``.

    Each document is followed by ``end_id``; a null text has no other id.
    Rows without a doc_id have no place in the order and are left out.  A
    document always lies in one shard.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for first, ids, starts in encoder(tokenizer).encode(batch.column(1), end_id):
                begin = 0
                while begin < len(starts) - 1:
                    # Rows up to and with the one that fills the shard.
                    end = int(np.searchsorted(starts, starts[begin] + shard_tokens - size))
                    end = min(max(end, begin + 1), len(starts) - 1)
                    held[0].append(numbers[first + begin:first + end])
                    held[1].append(np.diff(starts[begin:end + 1]))
                    held[2].append(ids[starts[begin]:starts[end]].copy())
                    size += int(starts[end] - starts[begin])
                    begin = end
                    if size >= shard_tokens:
                        yield _shard(*held)
                        held, size = ([], [], []), 0
        if size:
            yield _shard(*held)

    (documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "uncompressed").parquet(path))


def read_documents(shards: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in the shards."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                doc_ids, lengths, matrix = open_shard(row)
                data = memoryview(matrix.ids().astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(starts + row["_before"], pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One small row per shard; the planes themselves stay where they are.
    earlier = Window.orderBy("first_doc", "last_doc").rowsBetween(Window.unboundedPreceding, -1)
    file = F.col("_metadata.file_path")
    before = (shards.select(file.alias("_of"), "first_doc", "last_doc", "n_tokens")
              .select("_of", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("_before")))
    return (shards.select("*", file.alias("_file")).join(before, F.col("_file") == F.col("_of"))
            .drop("_file", "_of")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def shard_round_trip(documents: DataFrame, tokenizer: str, end_id: int,
                     shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write shards to a fresh folder below the session's checkpoint folder and read every document back."""
    spark = documents.sparkSession
    path = work_dir(spark, "token-shards")
    write_shards(documents, path, tokenizer, end_id, shard_tokens)
    return read_documents(spark.read.schema(SHARD_SCHEMA).parquet(path))
