"""Token ids in a binary file format that readers can enter at any document.

A file is a row of independent zstandard frames, one for each document, with
the ids as little-endian unsigned 32-bit integers. It ends with the seek table
of the zstandard seekable format: the compressed and decompressed size of
every frame and a checksum of its content. A skippable frame in front holds
the file's place in the table and the document ids. Any zstandard decoder
reads the file as the plain stream of ids; a reader that wants some documents
decompresses only their frames.

Files are written and read by Spark itself, so they can lie in any store it
knows, and a task that is repeated leaves no partial file.

Null texts count as empty: such a document holds the end id only. Null ids
come first; repeated rows follow each other. Other columns are not stored.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsentry.llm.byte_bpe import encoded_slices

# Magic numbers of the zstandard seekable format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80

# The seekable magic number ends in the bytes EA 92 8F, which are this
# character in UTF-8. Spark's text writer puts it after the one row of a file.
FILE_END = "꒏"

# Compressed bytes after which a task starts its next file.
FILE_BYTES = 16 << 20

NO_ID = -(1 << 63)  # stands for a null document id

class SeekTable(NamedTuple):
    """What a file says about its frames, without the ids themselves."""

    place: tuple[int, int]  # (partition, number of the file in it): files in this order hold ascending ids
    doc_ids: np.ndarray
    offsets: np.ndarray  # of each document's frame in the file, and the end of the last
    sizes: np.ndarray  # decompressed bytes of each document
    checksums: np.ndarray


def pack_file(place: tuple[int, int], doc_ids: list[int], frames: list[bytes], sizes: list[int], checksums: list[int]) -> bytes:
    """A whole file."""
    head = struct.pack("<qq", *place) + np.array(doc_ids, dtype="<i8").tobytes()
    first = struct.pack("<II", SKIPPABLE_MAGIC, len(head)) + head
    entries = np.array([[len(first), *map(len, frames)], [0, *sizes], [0, *checksums]], dtype="<u4").T
    footer = struct.pack("<IBI", len(entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
    table = struct.pack("<II", SKIPPABLE_MAGIC, entries.size * 4 + len(footer)) + entries.tobytes() + footer
    return b"".join([first, *frames, table])


def read_seek_table(data: bytes) -> SeekTable:
    """The seek table at the end of a file, and the document ids at its start."""
    count, flags, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
        raise ValueError("not a token file: its seek table is missing")
    entries = np.frombuffer(data[-9 - 12 * count : -9], dtype="<u4").reshape(count, 3).astype(np.int64)
    ends = np.cumsum(entries[:, 0])
    head = data[8 : ends[0]]
    return SeekTable(struct.unpack("<qq", head[:16]), np.frombuffer(head[16:], dtype="<i8"), ends, entries[1:, 1], entries[1:, 2])


def read_ids(data: bytes, table: SeekTable, n: int) -> bytes:
    """The ids of the file's ``n``-th document; only its frame is decompressed, and its checksum tested."""
    ids = zstandard.ZstdDecompressor().decompress(data[table.offsets[n] : table.offsets[n + 1]])
    if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != table.checksums[n]:
        raise ValueError(f"damaged frame {n} of a token file")
    return ids


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending order of document id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = struct.pack("<I", end_id)
        compress = zstandard.ZstdCompressor(level=1).compress
        partition, number, total = TaskContext.get().partitionId(), 0, 0
        rows: list[tuple[int, bytes, int, int]] = []

        def file() -> pa.RecordBatch:
            blob = pack_file((partition, number), *map(list, zip(*rows)))
            return pa.RecordBatch.from_arrays([pa.array([blob[:-3]], type=pa.binary())], names=["file"])

        for part, encoded in encoded_slices(batches, 1, tokenizer_path):
            for doc_id, text_ids in zip(part.column(0).to_pylist(), encoded):
                ids = text_ids + end
                rows.append((NO_ID if doc_id is None else doc_id, compress(ids), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                total += len(rows[-1][1])
                if total >= FILE_BYTES:
                    yield file()
                    rows, total, number = [], 0, number + 1
        if rows:
            yield file()

    keyed = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    files = keyed.repartitionByRange("_id").sortWithinPartitions("_id").mapInArrow(pack, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", FILE_END).text(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).filter("length > 0").select("content")


def read_documents(spark: SparkSession, path: str, wanted: Collection[int] | None = None) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the documents with a wanted id, or of all."""
    chosen = None if wanted is None else np.array(sorted(wanted), dtype=np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                table = read_seek_table(data)
                found = range(len(table.doc_ids)) if chosen is None else np.flatnonzero(np.isin(table.doc_ids, chosen))
                for n in found:
                    ids = pa.array(np.frombuffer(read_ids(data, table, n), dtype="<u4"))
                    doc = pa.array([None if table.doc_ids[n] == NO_ID else table.doc_ids[n]], type=pa.int64())
                    lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.cast(pa.int32()))
                    yield pa.RecordBatch.from_arrays([doc, lists], names=["doc_id", "token_ids"])

    return _files(spark, path).mapInArrow(read, "doc_id long, token_ids array<int>")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and the checksum ``ids_crc32``.

    ``start`` counts the ids of all documents before it. The sizes come from
    the seek tables; one row for each file is summed in order.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [read_seek_table(content.as_py()) for content in batch.column(0)]
            rows = [{"part": t.place[0], "number": t.place[1], "tokens": int(t.sizes.sum()) // 4} for t in tables]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, pa.int64()) for n in ("part", "number", "tokens")]))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "number", "doc_id", "within", "n_tokens", "ids_crc32"]
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                table = read_seek_table(data)
                n = len(table.doc_ids)
                tokens = table.sizes // 4
                sums = np.array([crc32(read_ids(data, table, k)) for k in range(n)], dtype=np.int64)
                columns = [np.full(n, table.place[0]), np.full(n, table.place[1]), table.doc_ids, np.cumsum(tokens) - tokens, tokens, sums]
                arrays = [pa.array(c, type=pa.int64(), mask=c == NO_ID) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    files = _files(spark, path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(sizes, "part long, number long, tokens long").select(
        "part", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first")
    )
    found = files.mapInArrow(documents, "part long, number long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "number"]).select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
