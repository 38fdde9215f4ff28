"""Toxic documents, found also where their words are disguised.

A disguised word is a word sent through a noisy channel: letters became digits
or signs (``1d10t``), were repeated (``idiooot``), or were spaced out
(``i d i o t``). Each such token spans a lattice of the letters that each sign
may stand for, and of the borders that words in a run of single letters may
have; the Viterbi path through it under a character language model of the whole
corpus restores the words.

The classifier scores restored words. It learns from a bounded sample of
labelled documents which beginnings of words are telling, in two ways. A marker
is decisive by itself: nearly all documents that have it are toxic, and it scores
the lower end of the confidence interval of their share. Other beginnings are
only more frequent in toxic documents; a logistic regression on how often they
occur adds up what they say together. A document scores the higher of its worst
marker and this sum, and 0 without any telling word.

Null and empty texts score lowest. Labels of 1 count as toxic, null labels are
not learnt from, and repeated labels of a document count once, the highest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that the classifier learns from, at most.
TRAINING_DOCUMENTS = 20_000

# Score from which a document counts as toxic.
THRESHOLD = 0.3

# Width of the confidence interval, in standard deviations.
CERTAINTY = 3.5

# Share of toxic documents among those with a marker, at least.
LEAST_SHARE = 0.95

# How far beginnings must be more frequent in toxic documents to be added up, in standard deviations.
LEAST_EXCESS = 2.0

# Penalty on the squared weights of the regression, and steps of its descent.
PENALTY = 1e-5
STEPS = 600

# Lengths of the beginnings of words that may tell a toxic document.
BEGINNINGS = (4, 5, 6)

# How much unlikelier than the best reading another border in a run of single letters may be (a difference of logarithms).
DOUBT = 5.0

# Letters that digits and signs stand for in disguised words.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}

# The language model's letters; every other character is a word's border.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâäæçèéêëìíîïñòóôöùúûüýœ"
SYMBOLS = 64
BORDER = 0

REMEMBERED_WORDS = 300_000

_SYMBOL = np.zeros(1 << 16, np.int64)
for _n, _letter in enumerate(LETTERS, 1):
    _SYMBOL[ord(_letter)] = _n

_SIGNS = re.escape("".join(DISGUISES))
_LETTER, _SIGN, _STRETCHED = re.compile(r"[^\W\d_]"), re.compile(f"[{_SIGNS}]"), re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<!\S)\S(?:[ ._-]\S){3,}(?!\S)")
_EDGES = ".,;:?!\"'()[]{}<>%&#*~`-_/\\"


def looks_disguised(word: str) -> bool:
    """Whether a word mixes letters with signs that may stand for letters, or repeats a letter twice. Each test is one pass."""
    return bool(_SIGN.search(word) and _LETTER.search(word) or _STRETCHED.search(word))


def trigram_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow each other in the corpus (``SYMBOLS`` cubed numbers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                symbols = _SYMBOL[np.frombuffer(f"  {text.as_py() or ''} ".lower().encode("utf-16-le"), "<u2")]
                codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
                counts += np.bincount(codes, minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["code", "n"])

    rows = docs.select(text_col).mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3, np.int64)
    counts[rows["code"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


class Restorer:
    """Restores disguised words under a character language model."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def cost(self) -> list:
        """``cost[a][b][c]``: the negative log probability of c after a and b, mixed with shorter contexts."""
        three = self.counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.0
        two, one = three.sum(axis=0), three.sum(axis=(0, 1)) + 1
        one /= one.sum()
        two = (two + 5 * one) / (two.sum(axis=1, keepdims=True) + 5)
        three = (three + 5 * two) / (three.sum(axis=2, keepdims=True) + 5)
        return (-np.log(three)).tolist()

    def restore(self, word: str) -> str:
        """The likeliest letters of a word, whose repeated letters may be one or two."""
        runs = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", word, re.S)]
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(BORDER, BORDER): (0.0, ())}  # text so far as nested pairs
        for sign, times in runs:
            letters = DISGUISES.get(sign, sign)
            lengths = (1, 2) if times > 1 else (1,)
            following: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, text) in paths.items():
                for letter in letters:
                    c = int(_SYMBOL[ord(letter)]) if ord(letter) < 1 << 16 else BORDER
                    for length in lengths:
                        x, y, total = a, b, cost
                        for _ in range(length):
                            total += self.cost[x][y][c]
                            x, y = y, c
                        if (x, y) not in following or total < following[x, y][0]:
                            following[x, y] = total, (text, letter * length)
            paths = following
        text = min(((cost + self.cost[a][b][BORDER], text) for (a, b), (cost, text) in paths.items()), key=lambda path: path[0])[1]
        parts = []
        while text:
            text, part = text
            parts.append(part)
        return "".join(reversed(parts))

    def separate(self, run: str) -> set[str]:
        """The words that a run of single letters may hold.

        The lattice also has a border before each letter. A word may begin at
        every border whose best path is not much unlikelier than the best of all.
        """
        start, end = (0, BORDER, BORDER), (-1, BORDER, BORDER)
        reached, edges, layer = {start: 0.0}, {}, [start]  # edges: of each node, in an order that leads forward

        def connect(node: tuple, following: tuple, cost: float, text: str, nodes: list) -> None:
            edges.setdefault(node, []).append((cost, following, text))
            if following not in reached:
                nodes.append(following)
            reached[following] = min(reached.get(following, math.inf), reached[node] + cost)

        for place, (sign, times) in enumerate((m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", run, re.S)):
            for node in [n for n in layer if n[2] != BORDER]:
                connect(node, (place, node[2], BORDER), self.cost[node[1]][node[2]][BORDER], " ", layer)
            nodes: list[tuple] = []
            for node in layer:
                for letter in DISGUISES.get(sign, sign):
                    c = int(_SYMBOL[ord(letter)]) if ord(letter) < 1 << 16 else BORDER
                    once = self.cost[node[1]][node[2]][c]
                    connect(node, (place + 1, node[2], c), once, letter, nodes)
                    if times > 1:
                        connect(node, (place + 1, c, c), once + self.cost[node[2]][c][c], letter * 2, nodes)
            layer = nodes
        for node in layer:
            connect(node, end, self.cost[node[1]][node[2]][BORDER], " ", [])

        best = {end: (0.0, end, "")}
        for node in reversed(edges):
            best[node] = min((cost + best[following][0], following, text) for cost, following, text in edges[node])
        found = set()
        for node in edges:
            if node[2] == BORDER and reached[node] + best[node][0] <= best[start][0] + DOUBT:
                text = ""
                while node != end and len(text.replace(" ", "")) < BEGINNINGS[-1]:
                    _, node, part = best[node]
                    text += part
                found |= {text.split(" ")[0], text.replace(" ", "")}  # where the word ends is in doubt too
        return found

    def words(self, token: str) -> list[str]:
        """The words of a lower-case token: as written, and restored where it looks disguised.

        A token with a space before it is a run of single letters, which may be several words.
        """
        plain = token.strip(_EDGES + " ")
        readings = [plain]
        if plain and token[0] == " ":
            readings += self.separate(token[1:].rstrip(_EDGES))
        if plain and looks_disguised(token):
            readings += {self.restore(part) for part in (token.strip().rstrip(_EDGES), plain)}
        return readings


def spaced_words(text: str) -> list[str]:
    """Runs of single letters with a separator after each, without the separators and with a space before them.

    Long runs come in pieces that overlap by more than a word.
    """
    runs = (re.sub(r"[ ._-]", "", m[0]) if m[0][1] == " " else m[0].replace(m[0][1], "") for m in _SPACED.finditer(text))
    return [" " + run[at : at + 500] for run in runs for at in range(0, max(1, len(run) - 50), 450)]


def beginnings(word: str) -> Iterator[str]:
    """The parts of a word that may be telling; a shorter word ends with a full stop."""
    return (word[:n] if len(word) >= n else word + "." for n in BEGINNINGS if word)


def tokens(text: str | None) -> list[str]:
    text = (text or "").lower()
    return [*text.split(), *spaced_words(text)]


def lower_bound(toxic: int, documents: int) -> float:
    """The lower end of the Wilson interval of a share."""
    share, width = toxic / documents, CERTAINTY**2 / documents
    spread = math.sqrt(width * (share * (1 - share) + width / 4))
    return (share + width / 2 - spread) / (1 + width)


def count_beginnings(labelled: DataFrame, restorer: Restorer) -> pd.DataFrame:
    """Beginnings of words in several toxic documents: in how many documents (``n``) and toxic ones (``toxic``) each is.

    The empty beginning counts all documents. ``labelled`` has rows of ``text``
    and ``toxic`` (0 or 1). It is a bounded sample, and so is what a task counts
    and what is returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found = {b for token in set(tokens(text.as_py())) for word in restorer.words(token) for b in beginnings(word)}
                for beginning in found | {""}:
                    count = counts.setdefault(beginning, [0, 0])
                    count[0] += 1
                    count[1] += toxic
        sums = np.array([*counts.values()], dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=["beginning", "n", "toxic"])

    counted = labelled.select("text", "toxic").mapInArrow(run, "beginning string, n long, toxic long")
    summed = counted.groupBy("beginning").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    return summed.filter(F.col("toxic") > CERTAINTY).toPandas().set_index("beginning").sort_index()


def choose_markers(counts: pd.DataFrame) -> dict[str, float]:
    """The beginnings that are decisive by themselves, with their scores."""
    rows = counts[(counts["toxic"] >= LEAST_SHARE * counts["n"]) & (counts.index != "")]
    scores = {beginning: lower_bound(toxic, n) for beginning, n, toxic in rows[["n", "toxic"]].itertuples()}
    return {beginning: score for beginning, score in scores.items() if score >= THRESHOLD}


def choose_frequent(counts: pd.DataFrame) -> list[str]:
    """The beginnings that are more frequent in toxic documents than chance explains."""
    if "" not in counts.index:
        return []
    share = counts.loc["", "toxic"] / counts.loc["", "n"]
    excess = counts["toxic"] - share * counts["n"]
    return [*counts.index[(excess > LEAST_EXCESS * np.sqrt(share * (1 - share) * counts["n"])) & (counts.index != "")]]


def fit_weights(row: np.ndarray, column: np.ndarray, value: np.ndarray, toxic: np.ndarray, columns: int) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression, by accelerated gradient descent over a sparse matrix."""
    scale = math.sqrt(np.bincount(row, value**2, len(toxic)).max(initial=1e-12))
    value, step = value / scale, 1 / (0.5 + PENALTY)  # rows of length 1 at most bound the curvature
    weights = ahead = np.zeros(columns + 1)  # the last one is the constant
    penalty = np.append(np.full(columns, PENALTY), 0)
    for n in range(STEPS):
        sums = np.bincount(row, value * ahead[column], len(toxic)) + ahead[-1]
        error = (1 / (1 + np.exp(-sums)) - toxic) / len(toxic)
        slope = np.append(np.bincount(column, error[row] * value, columns), error.sum()) + penalty * ahead
        weights, before = ahead - step * slope, weights
        ahead = weights + n / (n + 3) * (weights - before)
    return weights[:-1] / scale, float(weights[-1])


class Scorer(dict):
    """The telling beginnings of lower-case tokens, remembered, and scores of texts."""

    def __init__(self, restorer: Restorer, markers: dict[str, float], weights: dict[str, float], constant: float = 0.0):
        self.restorer, self.markers, self.weights, self.constant = restorer, markers, weights, constant

    def __reduce__(self):
        return Scorer, (self.restorer, self.markers, self.weights, self.constant)  # what it remembers stays behind

    def __missing__(self, token: str) -> tuple[str, ...]:
        found = {b for word in self.restorer.words(token) for b in beginnings(word)}
        telling = self[token] = tuple(b for b in found if b in self.weights or b in self.markers)
        return telling

    def evidence(self, text: str | None) -> dict[str, float]:
        """How strongly each telling beginning is present: its count, damped, for the length of the text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        counts, found = Counter(tokens(text)), Counter()
        for telling, times in zip(map(self.__getitem__, counts), counts.values()):
            for beginning in telling:
                found[beginning] += times
        length = math.sqrt(1 + counts.total())
        return {beginning: math.log1p(times) / length for beginning, times in found.items()}

    def score(self, text: str | None) -> float:
        found = self.evidence(text)
        if not found:
            return 0.0
        total = self.constant + sum(self.weights.get(b, 0.0) * value for b, value in found.items())
        together = 1 / (1 + math.exp(-max(total, -700.0)))
        return max(together, *(self.markers.get(b, 0.0) for b in found))


def learn_scorer(labelled: DataFrame, restorer: Restorer) -> Scorer:
    """A scorer from rows of ``text`` and ``toxic`` (0 or 1), a bounded sample."""
    counts = count_beginnings(labelled, restorer)
    markers, frequent = choose_markers(counts), choose_frequent(counts)
    if not frequent:
        return Scorer(restorer, markers, {})
    place = {beginning: n for n, beginning in enumerate(frequent)}
    reader = labelled.sparkSession.sparkContext.broadcast(Scorer(restorer, {}, dict.fromkeys(frequent, 0.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [reader.value.evidence(text.as_py()) for text in batch.column(0)]
            columns = pa.array([np.array([place[b] for b in f], "<i4").tobytes() for f in found], pa.binary())
            values = pa.array([np.array([*f.values()], "<f8").tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([columns, values, batch.column(1)], names=["columns", "values", "toxic"])

    # Packed numbers: a Python object for each would fill the driver's memory.
    rows = labelled.select("text", "toxic").mapInArrow(run, "columns binary, values binary, toxic long").toPandas()
    row = np.repeat(np.arange(len(rows)), rows["columns"].map(len) // 4)
    column, value = np.frombuffer(b"".join(rows["columns"]), "<i4").astype(np.int64), np.frombuffer(b"".join(rows["values"]), "<f8")
    rows = rows[["toxic"]]
    weights, constant = fit_weights(row, column, value, rows["toxic"].to_numpy(dtype=float), len(frequent))
    return Scorer(restorer, markers, dict(zip(frequent, weights.tolist())), constant)


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``toxic`` of up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of their ids."""
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sample), "doc_id").select("text", "toxic")


def fit_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """A scorer with the language model of all ``docs``, learnt from ``labels`` (``doc_id``, ``toxic``)."""
    restorer = Restorer(trigram_counts(docs, text_col))
    return learn_scorer(training_rows(docs, labels, id_col, text_col), restorer)


def with_toxicity(docs: DataFrame, scorer: Scorer, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return docs.withColumn(name, score(F.col(text_col)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring the classifier: a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, scorer: Scorer, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below the threshold."""
    name = "_".join(["toxicity", *docs.columns])  # no column of the documents is called so
    return with_toxicity(docs, scorer, text_col, name).filter(F.col(f"`{name}`") < THRESHOLD).drop(name)
