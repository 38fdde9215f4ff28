"""How the vocabulary of each source differs from the other sources of its language.

Word counts of a group (a language's source) are the leaves of a segment tree
over term ids. Counts of most terms are small and alike, so many subtrees of a
language's trees are equal; equal subtrees are one shared node. Two groups are
compared by walking both trees at once. What a pair of nodes adds to the
difference depends on the two nodes alone, so each pair that occurs is priced
once, however often it occurs.

Counting runs where the texts are read and sends one row per term and batch of
texts to the shuffle, not one per word. Trees are built over stretches of
neighbouring term ids, one stretch at a time, and a sum over the stretches
completes them: no task holds a language's vocabulary.

A null text, language or source counts as an empty one. Each row is a document
of its own, also if it repeats another. A language without kept terms has
differences of 0. An empty table gives an empty result. Other columns are not
read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored
from txsentry.operators.ranking import global_positions

# A term is kept if so many documents of its language hold it.
LEAST_DOCUMENTS = 3
# Terms that are listed for a group.
LISTED_TERMS = 200
# Shares are counted in billionths.
UNITS = 1000**3

# Counts held by a task before it passes them on.
HELD_TERMS = 300_000
# Bytes of a long text that are cut into words at once.
WORDS_AT_ONCE = 1 << 20
# Most terms in a stretch, and most counts (terms times groups).
STRETCH_TERMS, STRETCH_COUNTS = 1 << 13, 1 << 22

# ASCII letters in lower case and all bytes of other characters make words; other ASCII bytes part them.
WORD_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))

Pricing = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a stretch of it at a time."""
    text = text.translate(WORD_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + WORDS_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` (occurrences) and ``docs`` (documents with the term)."""

    def rows(held: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (occurrences, documents) in held.items():
            terms = len(documents)
            values = [lang] * terms, [source] * terms, documents, map(occurrences.get, documents), documents.values()
            for column, more in zip(columns, values):
                column.extend(more)
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column("text")):
                occurrences, documents = held[lang, source]
                before, seen = len(documents), set()
                for words in _words(text.as_py()):
                    occurrences.update(words)
                    seen.update(words)
                documents.update(seen)
                size += len(documents) - before
                if size > HELD_TERMS:
                    yield rows(held)
                    held.clear()
                    size = 0
        yield rows(held)

    lang, source, text = (F.coalesce(F.col(name), F.lit("")) for name in ("lang", "source", "text"))
    texts = docs.select(lang.alias("lang"), source.alias("source"), text.cast("binary").alias("text"))
    partial = texts.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return partial.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


class SharedTrees:
    """Segment trees of several groups over the same terms. Equal subtrees are one node."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has a row for each group and a power of two of columns."""
        self.leaves, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # by height: the left and right child of each node
        self.known: list[int] = []  # by height: how many nodes those children are numbered from
        known = len(self.leaves)
        while nodes.shape[1] > 1:
            pairs = nodes[:, ::2] * known + nodes[:, 1::2]
            distinct, nodes = np.unique(pairs, return_inverse=True)
            nodes = nodes.reshape(pairs.shape)
            self.children.append(np.divmod(distinct, known))
            self.known.append(known)
            known = len(distinct)
        self.roots = nodes[:, 0]

    def walk(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Go down the trees of two groups at once, visiting each pair of nodes once.

        Returns the counts of both groups at each pair of leaves, and for each
        height, from the roots down, where the pairs of left children and then
        those of right children are found among the pairs below.
        """
        x, y, steps = self.roots[[a]], self.roots[[b]], []
        for (left, right), known in zip(reversed(self.children), reversed(self.known)):
            pairs = np.concatenate([left[x], right[x]]) * known + np.concatenate([left[y], right[y]])
            distinct, places = np.unique(pairs, return_inverse=True)
            x, y = np.divmod(distinct, known)
            steps.append(places)
        return self.leaves[x], self.leaves[y], steps


def total(values: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """The sum of ``values`` (one column for each pair of leaves) over all terms."""
    for places in reversed(steps):
        below = values[..., places]
        half = below.shape[-1] // 2
        values = below[..., :half] + below[..., half:]
    return values[..., 0]


def largest(values: np.ndarray, steps: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``most`` largest values over all terms; of equal ones, the first.

    The largest value below each pair of nodes is known, so the way down leads
    only to pairs that hold one of the values sought.
    """
    best = [values]
    for places in reversed(steps):
        best.append(best[-1][places].reshape(2, -1).max(axis=0))
    at, place = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
    for places, below in zip(steps, best[-2::-1]):
        at = np.concatenate([places[at], places[at + len(places) // 2]])
        place = np.concatenate([place * 2, place * 2 + 1])
        first = np.lexsort((place, -below[at]))[:most]
        at, place = at[first], place[first]
    return place, values[at]


def smoothed_share(count: np.ndarray, total_count: int, terms: int) -> np.ndarray:
    """``1 + floor(UNITS * (count + 1) / (total_count + terms))``, digit by digit so that no product overflows."""
    share, rest = 1, count + 1
    whole = 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total_count + terms)
        whole = whole * 1000 + digit
    return share + whole


def _divergences(stretches: DataFrame) -> DataFrame:
    """What each stretch of terms adds to each comparison, and its candidates for the lists of terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _compare(*(batch.column(name)[i] for name in ("lang", "groups", "terms")))

    return stretches.mapInArrow(run, "lang string, source string, part string, item string, value long")


def _compare(lang: pa.Scalar, groups: pa.ListScalar, terms: pa.ListScalar) -> pa.RecordBatch:
    """All comparisons over one stretch. The last of the trees is that of the whole language."""
    sources, sizes = groups.values.field("source"), groups.values.field("n").to_numpy()
    vocabulary = groups.values.field("terms")[0].as_py()
    names, by_source = terms.values.field("term"), terms.values.field("by_source")
    width = 1 << (len(names) - 1).bit_length()
    counts = np.zeros((len(sources) + 1, width), dtype=np.int64)
    term = np.repeat(np.arange(len(names)), pc.list_value_length(by_source).to_numpy())
    cells = by_source.flatten()
    counts[pc.index_in(cells.field("source"), value_set=sources).to_numpy(), term] = cells.field("n").to_numpy()
    counts[-1] = counts.sum(axis=0)
    totals = [*sizes.tolist(), int(sizes.sum())]
    trees = SharedTrees(counts)
    # Columns beyond the last term are no terms; their share of every sum is taken off again.
    beyond = width - len(names)

    def shares(group: int, count: np.ndarray) -> np.ndarray:
        return smoothed_share(count, totals[group], vocabulary)

    rows = []
    for a in range(len(sources)):
        for b in range(a):
            of_a, of_b, steps = trees.walk(a, b)
            p, q = shares(a, np.append(of_a, 0)), shares(b, np.append(of_b, 0))
            values = (p - q) ** 2 // np.stack([q, p])
            a_to_b, b_to_a = (total(values[:, :-1], steps) - beyond * values[:, -1]).tolist()
            rows += [(a, "pair", sources[b].as_py(), a_to_b), (b, "pair", sources[a].as_py(), b_to_a)]
        of_a, of_all, steps = trees.walk(a, len(sources))
        p, q = shares(a, of_a), shares(len(sources), of_all)
        places, values = largest(np.where((of_a > 0) & (p > q), (p - q) ** 2 // q, -1), steps, LISTED_TERMS)
        rows += [(a, "term", names[place].as_py(), value) for place, value in zip(places.tolist(), values.tolist()) if value >= 0]
    number, part, item, value = zip(*rows) if rows else ((), (), (), ())
    source = sources.take(pa.array(number, pa.int64()))
    columns = [pa.repeat(lang, len(rows)), source, pa.array(part, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "part", "item", "value"])


def _ranked(rows: DataFrame) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def source_divergences(docs: DataFrame) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart.

    A term's share of a group is smoothed and counted in billionths. With the
    shares p and q, a term adds ``floor((p - q)^2 / q)``. Rows of part ``pair``
    compare the source with ``item``, another source, over all kept terms. Rows
    of part ``term`` list the terms that the source uses more than its language.
    """
    by_term = term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    kept = stored(by_term.filter(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "divergence-terms")
    sizes = kept.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    vocabularies = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    named = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    groups = stored(
        named.join(sizes, ["lang", "source"], "left").join(vocabularies, "lang", "left").fillna(0, ["n", "terms"]), "divergence-groups"
    )
    by_lang = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "n", "terms")).alias("groups"))
    most = by_lang.agg(F.max(F.size("groups"))).first()[0] or 0

    # Stretches cut across languages; the part of each language is compared by itself.
    width = max(1, min(STRETCH_TERMS, STRETCH_COUNTS // (most + 1)))
    placed = global_positions(kept, [F.col("lang"), F.col("term")]).withColumn("stretch", F.floor(F.col("_pos") / width))
    stretches = placed.groupBy("lang", "stretch").agg(F.sort_array(F.collect_list(F.struct("_pos", "term", "by_source"))).alias("terms"))
    compared = placed.select("lang", "stretch").distinct().join(by_lang, "lang")  # few rows: no language's terms meet in one task
    parts = stored(_divergences(stretches.join(compared, ["lang", "stretch"])), "divergence-parts")

    others = groups.select("lang", F.col("source").alias("item"))
    none = groups.select("lang", "source").join(others, "lang").filter("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = parts.filter("part = 'pair'").drop("part").unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = parts.filter("part = 'term'")
    terms = terms.withColumn("rank", _ranked(terms)).filter(F.col("rank") <= LISTED_TERMS)
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", _ranked(pairs))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
