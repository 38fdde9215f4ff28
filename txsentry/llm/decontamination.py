"""Benchmark items in a corpus, also with their numbers and names changed.

Texts become templates: numbers, the units after them, and names turn into
typed placeholders. Windows of five template words of the benchmark are joined
with those of the documents by hash. A document holds an item when it has at
least three quarters of the item's windows, and when the slots agree: wherever
the item repeats a value, the document has that value too, or repeats the one
it has in its place. Both are judged over the whole document, which also finds
an item in scattered parts, and in each stretch of it, so that several changed
versions of an item, or chance matches elsewhere, don't contradict each other.

Words are compared in lower case without the signs around them. A name is a
capitalised word inside a sentence; a sentence's first word is one if the text
has it as a name elsewhere and never in lower case. Windows with fewer than two
plain words tell nothing as templates. They are compared word for word, and only
for items that consist mostly of such windows, like sums. Null and empty texts
hold nothing. Items of fewer than five words can't be told from ordinary text
and are not searched for. Repeated rows of a document or an item count once.
Equal ids with different texts are judged apart. Very long texts are worked
through whole. Other columns of the documents play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

WINDOW = 5
LEAST_PLAIN = 2
SHARE_PERCENT = 75

# Texts whose windows a task holds at a time.
TEXTS_AT_ONCE = 64

# Units that may follow a number or be written onto it.
UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl dl l gal s sec min h hr hrs ms day days week weeks month months year years "
    "hour hours minute minutes second seconds meter meters metre metres kilometers kilometres miles feet inches pounds ounces grams "
    "kilograms liters litres gallons dollars euros cents percent degrees kmh km/h mph c f k w kw v a hz usd eur".split()
)
_NUMBER = re.compile(r"[$€£+-]?\d[\d.,:/]*([^\W\d]*|%)")
_EDGE = re.compile(r"^[^\w$€£]+|[^\w%]+$")

# What a word can be.
EMPTY, PLAIN, NUMBER, UNIT = range(4)
REMEMBERED_WORDS = 300_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_PLACEHOLDER = {kind: xxhash.xxh3_64_intdigest(f"<{kind}>") for kind in ("number", "unit", "name")}


class _Words(dict):
    """Numbers for words, and what is known of each word at its number."""

    def __init__(self) -> None:
        self.value = np.zeros(1 << 16, np.uint64)
        self.kind = np.zeros(1 << 16, np.int8)
        self.capital = np.zeros(1 << 16, bool)
        self.ends = np.zeros(1 << 16, bool)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.value):
            for name, known in vars(self).items():
                setattr(self, name, np.concatenate([known, np.zeros_like(known)]))
        bare = _EDGE.sub("", word)
        lower = bare.lower()
        number = _NUMBER.fullmatch(lower)
        is_number = number and (number[1] in ("", "%") or number[1] in UNITS)
        self.value[at] = xxhash.xxh3_64_intdigest(lower)
        self.kind[at] = EMPTY if not bare else NUMBER if is_number else UNIT if lower in UNITS else PLAIN
        self.capital[at] = bare[:1].isupper() and not bare[1:].isupper()
        self.ends[at] = word.rstrip("\"')]")[-1:] in (".", "!", "?", ":")
        self[word] = at
        return at


_words = _Words()


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The template's words as hashes, the hashes of the words themselves, and which are placeholders."""
    global _words
    if len(_words) > REMEMBERED_WORDS:
        _words = _Words()
    words = (text or "").split()
    at = np.fromiter(map(_words.__getitem__, words), np.int64, len(words))
    kind, value = _words.kind[at], _words.value[at]
    starts = np.concatenate([[True], _words.ends[at]])[: len(at)]
    capital, plain = _words.capital[at], kind == PLAIN
    name = capital & ~starts & plain
    first = np.flatnonzero(capital & starts & plain)
    names = set(value[name].tolist())
    first = first[[v in names for v in value[first].tolist()]] if names else first[:0]
    if len(first):
        name[first] = ~np.isin(value[first], value[plain & ~capital])
    real = kind != EMPTY
    kind, value, name = kind[real], value[real], name[real]
    after_number = np.concatenate([[False], kind[:-1] == NUMBER])[: len(kind)]
    placed = value.copy()
    placed[kind == NUMBER] = _PLACEHOLDER["number"]
    placed[(kind == UNIT) & after_number] = _PLACEHOLDER["unit"]
    placed[name] = _PLACEHOLDER["name"]
    return placed, value, placed != value


def _combined(words: np.ndarray, at: np.ndarray | slice, count: int) -> np.ndarray:
    """Hashes of the windows that begin at the given positions."""
    hashes = np.zeros(count, np.uint64)[at]
    for i in range(WINDOW):
        hashes = (hashes ^ words[i : i + count][at]) * _SPREAD
        hashes ^= hashes >> np.uint64(29)
    return hashes


def windows(text: str | None, of_item: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window's hash, the hash of its first word's own value, whether that word is a placeholder, and its position.

    Windows with too few plain words are hashed by their own words. An item keeps them only if they are most of it.
    """
    words, value, slot = template(text)
    count = len(words) - WINDOW + 1
    if count < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.int64)
    plain = np.zeros(count, np.int8)
    for i in range(WINDOW):
        plain += ~slot[i : i + count]
    hashes, slot = _combined(words, slice(None), count), slot[:count].copy()
    literal = np.flatnonzero(plain < LEAST_PLAIN)
    if of_item and 2 * len(literal) <= count:
        telling = np.flatnonzero(plain >= LEAST_PLAIN)
        return hashes[telling], value[telling], slot[telling], telling
    hashes[literal] = ~_combined(value, literal, count)
    slot[literal] = False
    return hashes, value[:count], slot, np.arange(count)


def _window_rows(texts: DataFrame, schema: str, of_items: bool = False) -> DataFrame:
    """A row for each window of ``texts`` (an id, a hash of the text, the text)."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (some.slice(at, TEXTS_AT_ONCE) for some in batches for at in range(0, len(some), TEXTS_AT_ONCE)):
            found = [windows(text.as_py(), of_items) for text in batch.column(2)]
            row = np.repeat(np.arange(len(found)), [len(w[0]) for w in found])
            for start in range(0, len(row), 1 << 20):
                part = pa.array(row[start : start + (1 << 20)])
                own = [batch.column(0).take(part), batch.column(1).take(part)]
                flat = [np.concatenate([w[i] for w in found])[start : start + (1 << 20)] for i in range(4)]
                arrays = [*own, pa.array(flat[0].view(np.int64)), pa.array(flat[1].view(np.int64)), pa.array(flat[2]), pa.array(flat[3])]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return texts.mapInArrow(run, schema)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each document and item it holds.

    Columns: the document's id, ``item_id``, ``share`` (of the item's windows),
    ``reworded_slots`` (values that differ from the item's) and ``text_hash``
    (``xxhash64`` of the document's text).
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.xxhash64("text"), "text").distinct()
    known = stored(_window_rows(items, "item_id long, item_text long, hash long, item_value long, slot boolean, item_at long", of_items=True), "benchmark-windows")
    known = known.withColumn("repeated", F.col("slot") & (F.count(F.lit(1)).over(Window.partitionBy("item_id", "item_text", "item_value", "slot")) > 1))
    # Stretches are half as long as the item and overlap by half, so that no two versions of it begin in the same one.
    last = F.max("item_at").over(Window.partitionBy("item_id", "item_text"))
    known = known.withColumn("step", F.greatest(F.lit(1), F.floor((last + WINDOW) / 4)))
    sizes = known.groupBy("item_id", "item_text").agg(F.count_distinct("hash").alias("windows"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col), text_col)
    found = _window_rows(texts, "id long, text_hash long, hash long, value long, doc_slot boolean, at long").join(known, "hash")
    stretch = F.floor((F.col("at") - F.col("item_at")) / F.col("step"))
    found = found.withColumn("stretch", F.explode(F.array(F.lit(None).cast("long"), stretch, stretch - 1)))  # null: the whole document
    values = F.when(F.col("repeated"), F.col("item_value"))
    verbatim = F.when(F.col("repeated") & (F.col("item_value") == F.col("value")), F.col("item_value"))
    pairs = F.when(F.col("repeated"), F.struct("item_value", "value"))
    changed = F.when(F.col("slot") & (F.col("item_value") != F.col("value")), F.col("item_value"))
    matches = found.groupBy("id", "text_hash", "item_id", "item_text", "stretch").agg(
        F.size(F.collect_set("hash")).alias("matched"),
        F.size(F.collect_set(values)).alias("values"),
        F.size(F.collect_set(verbatim)).alias("verbatim"),
        F.size(F.collect_set(pairs)).alias("pairs"),
        F.size(F.collect_set(changed)).alias("reworded_slots"),
    )
    agree = (F.col("verbatim") == F.col("values")) | (100 * F.col("values") >= SHARE_PERCENT * F.col("pairs"))
    held = matches.join(sizes, ["item_id", "item_text"]).filter(agree & (100 * F.col("matched") >= SHARE_PERCENT * F.col("windows")))
    best = F.min(F.struct(F.col("stretch").isNotNull().alias("part"), (-F.col("matched")).alias("rank"), "reworded_slots", "matched", "windows"))
    held = held.groupBy("id", "text_hash", "item_id", "item_text").agg(best.alias("best")).select("*", "best.*")
    share = F.col("matched") / F.col("windows")
    return held.select(F.col("id").alias(id_col), "item_id", share.alias("share"), "reworded_slots", "text_hash")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = stored(benchmark_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_id"), "text_hash").distinct(), "leaks")
    same = docs[id_col].eqNullSafe(leaks["_id"]) & (F.xxhash64(docs[text_col]) == leaks["text_hash"])
    return docs.join(leaks, same, "left_anti")
