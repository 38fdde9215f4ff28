"""Removal of long passages that occur earlier in the corpus.

A byte is removed when a string of 100 bytes covers it that also starts
earlier: in a document with a smaller id, or before it in the same document.
Strings are judged on the input, and never cross documents.

The corpus is indexed by a family of suffix arrays. Documents come in batches
of ascending ids; each batch gets an array of its own and is scanned against
those of earlier batches. As in a binary counter, arrays of equal size are
merged, so n batches are held in about log2(n) arrays, and a merge happens in
the scan that reads the arrays anyway. More batches can be added at any time.

The arrays are sparse. Each string has an anchor, the smallest hash among its
short substrings, and only the suffixes that begin at anchors are kept, in the
order of that hash: equal strings have equal anchors, so they meet in a scan.
Neighbouring strings with the same anchor form a run, which is one entry. Runs
with equal text repeat as a whole, which settles the inside of every repeated
passage by one comparison of hashes. What is left are runs at the edges of
passages; their strings are compared one by one.

Null texts count as empty. Null ids come last. Rows that agree in id and text
are one document, and each has its result; equal ids with different texts are
ordered by a hash of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

LENGTH = 100
PART = 24  # length of the substrings that anchors are chosen from; the rolling hash is written for it
CHOICES = LENGTH - PART + 1

# Batches in which a whole table is indexed.
BATCHES = 3

# Where a row of a scan comes from: an array that stays as it is, one that is merged, or the new batch.
STAYING, MERGING, NEW = 0, 1, 2

_BYTE = np.random.default_rng(100).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _joined(left: np.ndarray, right: np.ndarray, length: int, power: int) -> np.ndarray:
    """Hashes of strings from those of their first ``length`` bytes and of the ``power`` bytes after."""
    count = len(right) - length
    return left[:count] * np.uint64(pow(_BASE, power, 1 << 64)) + right[length:]


def part_hashes(data: bytes) -> np.ndarray:
    """The hash of the ``PART`` bytes from each position."""
    one = _BYTE[np.frombuffer(data, np.uint8)]
    two = _joined(one, one, 1, 1)
    four = _joined(two, two, 2, 2)
    eight = _joined(four, four, 4, 4)
    sixteen = _joined(eight, eight, 8, 8)
    whole = _joined(sixteen, eight, 16, 8)
    return whole ^ (whole >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of strings: its anchor, first and last start, and whether strings in it may be equal."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    hashes = part_hashes(data)
    anchors = _sliding(hashes, CHOICES, np.minimum)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    # Two places with the anchor's hash within one string: the text has a short period there.
    edge = np.zeros(CHOICES - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, anchors, edge]), CHOICES, np.maximum) == hashes)
    again = chosen[:-1][(hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) < CHOICES)]
    periodic = np.isin(anchors[first], hashes[again])
    return anchors[first], first, last, periodic


def _run_rows(texts: DataFrame) -> DataFrame:
    """A row for each run: ``anchor``, ``content`` (hash of its text), ``id``, ``text_hash``, ``first``, ``last``, ``periodic``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text_hash, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                anchor, first, last, periodic = runs(data)
                digest = xxhash.xxh3_64_intdigest
                content = np.array([digest(data[a : b + LENGTH]) for a, b in zip(first.tolist(), last.tolist())], np.uint64)
                own = [pa.array(np.full(len(first), x.as_py(), np.int64)) for x in (doc, text_hash)]
                numbers = [pa.array(x.astype(np.int32)) for x in (first, last)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), *own, *numbers, pa.array(periodic)], names=names
                )

    names = ["anchor", "content", "id", "text_hash", "first", "last", "periodic"]
    return texts.mapInArrow(run, "anchor long, content long, id long, text_hash long, first int, last int, periodic boolean")


def _run_texts(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The runs of ``chosen`` (``id``, ``text_hash``, ``runs``) with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                rows = [{"id": row["id"], "text_hash": row["text_hash"], **r, "data": data[r["first"] : r["last"] + LENGTH]} for r in row["runs"]]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("data", pa.binary())])
    joined = texts.dropDuplicates(["id", "text_hash"]).join(chosen, ["id", "text_hash"]).select("id", "text_hash", "text", "runs")
    return joined.mapInArrow(run, "id long, text_hash long, anchor long, first int, last int, data binary")


def _repeats_within(run_texts: DataFrame) -> DataFrame:
    """Starts of strings (``id``, ``text_hash``, ``first``, ``last``) that an earlier run with the same anchor holds, or their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, seen = None, set()
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["anchor"] != anchor:
                    anchor, seen = row["anchor"], set()
                data = row["data"]
                for start in range(len(data) - LENGTH + 1):
                    string = xxhash.xxh3_64_intdigest(data[start : start + LENGTH])
                    if string not in seen:
                        seen.add(string)
                    elif found and found[-1][:2] == (row["id"], row["text_hash"]) and found[-1][3] == row["first"] + start - 1:
                        found[-1] = (*found[-1][:3], row["first"] + start)
                    else:
                        found.append((row["id"], row["text_hash"], row["first"] + start, row["first"] + start))
            columns = list(zip(*found)) or [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "text_hash", "first", "last"])

    ordered = run_texts.repartition("anchor").sortWithinPartitions("anchor", "id", "text_hash", "first")
    return ordered.mapInArrow(run, "id long, text_hash long, first int, last int")


class SuffixArrays:
    """The runs of all documents so far, each text once, in arrays whose sizes (in batches) are powers of two."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, batch: DataFrame) -> DataFrame:
        """Index documents (``id``, ``text_hash``, ``text``) whose ids are larger than earlier ones, and return what the scan met.

        Runs with ``repeats`` occur earlier as a whole. Those with ``open``, of
        the batch or earlier, may share strings: see ``repeated_strings``.
        """
        size, merging = 1, []
        while self.levels and self.levels[-1][0] == size:
            merging.append(self.levels.pop()[1])
            size *= 2
        rows = _run_rows(batch).withColumn("source", F.lit(NEW))
        for source, arrays in ((MERGING, merging), (STAYING, [array for _, array in self.levels])):
            for array in arrays:
                rows = rows.unionByName(array.withColumn("source", F.lit(source)))

        # The window over whole anchors comes first: its shuffle then serves all three.
        place, group = F.struct("id", "text_hash", "first"), Window.partitionBy("anchor")
        marked = rows.withColumn("shared", F.min("content").over(group) != F.max("content").over(group))
        earliest = F.first(place).over(Window.partitionBy("anchor", "content").orderBy("id", "text_hash", "first"))
        marked = marked.withColumn("repeats", earliest != place)
        unsettled = F.max((F.col("source") == NEW) & ~F.col("repeats")).over(group)
        marked = marked.withColumn("open", ~F.col("repeats") & unsettled & (F.col("shared") | F.col("periodic")))
        scanned = stored(marked.filter((F.col("source") != STAYING) | F.col("open")).drop("shared"), "suffix-arrays")

        array = scanned.filter((F.col("source") != STAYING) & ~F.col("repeats")).drop("source", "repeats", "open")
        self.levels.append((size, array))
        return scanned


def repeated_strings(scanned: DataFrame, texts: DataFrame) -> DataFrame:
    """Starts of repeated strings (``id``, ``text_hash``, ``first``, ``last``), from the scans of one or more batches.

    ``texts`` holds all documents so far. It is read once, however many batches are settled.
    """
    runs_of = scanned.filter("open").select("id", "text_hash", F.struct("anchor", "first", "last").alias("run")).distinct()
    edges = _repeats_within(_run_texts(texts, runs_of.groupBy("id", "text_hash").agg(F.collect_list("run").alias("runs"))))
    return scanned.filter("repeats").select("id", "text_hash", "first", "last").unionByName(edges)


def _batches(texts: DataFrame, count: int) -> list[DataFrame]:
    """About ``count`` ranges of ids with as many documents each."""
    limits = texts.approxQuantile("id", [i / count for i in range(1, count)], 0.01) if count > 1 else []
    parts, rest = [], texts
    for limit in sorted({min(int(x), (1 << 63) - 1) for x in limits}):
        parts.append(rest.filter(F.col("id") <= limit))
        rest = texts.filter(F.col("id") > limit)
    return [*parts, rest]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = BATCHES) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``removed`` (spans of bytes: ``start``, ``end``) and ``kept`` (the bytes left)."""
    no_id = F.lit((1 << 63) - 1)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    index = SuffixArrays()
    spans = repeated_strings(reduce(DataFrame.unionByName, [index.add(batch) for batch in _batches(texts, batches)]), texts)
    spans = stored(spans.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")), "repeated-spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                data, removed = row["text"].encode(), []
                for span in row["spans"] or ():
                    start, end = span["first"], span["last"] + LENGTH
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], end)
                    else:
                        removed.append({"start": start, "end": end})
                bounds = [0, *(x for r in removed for x in (r["start"], r["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                rows.append({"id": row["id"], "n_bytes": len(data), "removed": removed, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])
    cut = texts.join(spans, ["id", "text_hash"], "left").select("id", "text", "spans")
    result = cut.mapInArrow(run, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return result.select(F.nullif("id", no_id).alias(id_col), "n_bytes", "removed", "kept")
