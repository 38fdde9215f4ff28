"""Groups of documents that share most of their five-word shingles.

Two documents are linked when their sets of distinct shingles have a Jaccard
similarity of at least 0.75; groups are the connected components. Words are
what lies between ASCII white space, with A to Z in lower case. A text of
fewer than five words is one shingle.

Most links are found with an LSH forest. Every set has a MinHash signature, and
each tree of the forest sorts all sets by another order of its values. Sets
that share a long prefix stand next to each other, so neighbours in a tree are
likely copies, however crowded their region is.

What the forest misses is found exactly. Put all shingles in one order, rare
ones first: two similar sets then have one in common among the first quarter of
each. So all sets of different groups that share such a shingle are compared,
first by their sizes and by digests that bound how much they differ, then in
full. Every link is confirmed on the full sets, and equal sets are joined
beforehand.

Null and blank texts have an empty set and are linked with nothing. A null id
is never the smallest of its group. Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.components import component_of
from txsentry.llm.storage import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

TREES = 32
PREFIX = 3  # values that neighbours in a tree must share at least
VALUES = TREES * PREFIX

# Share of equal signature values below which a pair is not confirmed on full
# sets: over three standard deviations below the similarity that links.
LEAST_ESTIMATE = 0.6

# One text in so many tells which shingles are frequent, and so many are listed.
# They only set the order of the shingles; any order finds every link.
SURVEYED = 32
FREQUENT = 100_000

PARITY_BITS = 1024  # at least; larger sets have more
BLOCK = 2048  # sets with a common shingle are compared block by block

# Likeliest pairs of each group that are confirmed at first; the others follow if these do not join the groups.
FIRST_PAIRS = 2

REMEMBERED_WORDS = 300_000
TEXTS_AT_ONCE = 500  # whose sets a task holds before it passes them on

# Hashed numbers that a filter tells apart. It takes an eighth of that in bytes, however many rows it lets through.
FILTER_BITS = 1 << 24

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(20250301).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()


def forget_words() -> None:
    """Free the memory of this worker at the end of a task, for whatever it runs next."""
    _words.clear()


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_words) > REMEMBERED_WORDS:
        forget_words()
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    places = len(words) - width + 1
    shingles = np.full(places, width, np.uint64)
    for i in range(width):
        shingles = (shingles ^ hashes[i : i + places]) * _SPREAD
        shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``VALUES`` hash functions."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        for i in range(0, VALUES, 16):
            np.minimum(least[i : i + 16], (part * _FACTORS[i : i + 16, None]).min(axis=1), out=least[i : i + 16])
    return (least >> np.uint64(32)).astype("<u4")


def leading_shingles(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The first shingles of a set, in 40 bits each: two similar sets have one of them in common.

    The order is by hash, but the ``frequent`` ones (sorted) come last.
    """
    common = np.isin(shingles, frequent, assume_unique=True) if len(frequent) else np.zeros(len(shingles), bool)
    least_shared = -(-SIMILARITY_PERCENT * len(shingles) // 100)
    return np.concatenate([shingles[~common], shingles[common]])[: len(shingles) - least_shared + 1] >> np.uint64(24)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit. Two sets differ in at least as many shingles as bits.

    There are at least two bits for each shingle, so that the bound stays close for large sets.
    """
    bits = max(PARITY_BITS, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1)


def folded(bits: np.ndarray, length: int) -> np.ndarray:
    """The parity of the same set on fewer bits (``length`` bytes)."""
    return np.bitwise_xor.reduce(bits.reshape(-1, length), axis=0)


def least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles two sets differ at least, by their parities."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    length = min(len(x), len(y))
    return int(np.bitwise_count(folded(x, length) ^ folded(y, length)).sum())


def may_be_similar(size: np.ndarray, other: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes that differ in so many shingles, or more, can be similar enough."""
    sizes_fit = 100 * np.minimum(size, other) >= SIMILARITY_PERCENT * np.maximum(size, other)
    return sizes_fit & ((100 - SIMILARITY_PERCENT) * (size + other) >= (100 + SIMILARITY_PERCENT) * differ)


def similar(a: bytes, b: bytes) -> bool:
    """Whether two stored sets are similar enough to be linked."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE))


def possibly_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among the ``wanted`` ones.

    A bitmap of the hashed keys, of bounded size, goes to every task. So a join
    with few wanted keys need not send all rows around first.
    """
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    spots = wanted.select(F.bitmap_bucket_number(spot).alias("_bucket"), F.bitmap_bit_position(spot).alias("_bit")).repartition("_bucket")
    bitmaps = spots.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(spot) == F.col("_bucket")) & is_set, "left_semi")


def _frequent_shingles(docs: DataFrame, text_col: str) -> np.ndarray:
    """The shingles that a survey of the texts finds most often, sorted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_set(text.as_py()).view(np.int64))], names=["shingle"])
        forget_words()

    surveyed = docs.select(text_col).filter(F.pmod(F.xxhash64(text_col), F.lit(SURVEYED)) == 0)
    counts = surveyed.mapInArrow(run, "shingle long").groupBy("shingle").count().filter("count > 2")
    found = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``digest`` (equal for equal sets), and ``signature``, ``leading`` and ``parity``.

    All but the first two are null for empty sets.
    """
    frequent = _frequent_shingles(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                if not len(found):
                    rows.append((0, None, None, None, None))
                    continue
                leading = leading_shingles(found, frequent).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                digest = xxhash.xxh3_128_digest(found.tobytes())
                rows.append((len(found), digest, signature(found).tobytes(), leading.tobytes(), parity(found).tobytes()))
            sizes, *others = zip(*rows) if rows else [()] * 5
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in others)]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_shingles", "digest", "signature", "leading", "parity"])
        forget_words()

    kinds = "id long, n_shingles long, digest binary, signature binary, leading binary, parity binary"
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, kinds)


def _forest(nodes: DataFrame) -> DataFrame:
    """A row for each node and tree: ``prefix`` (tree and first values), ``rest`` (the next values), ``node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.stack([np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("signature")]).astype(np.uint64)
            trees = np.arange(TREES)
            prefix = np.tile(trees.astype(np.uint64), (len(values), 1))
            for depth in range(PREFIX):
                prefix = (prefix ^ values[:, trees * PREFIX + depth]) * _SPREAD
                prefix ^= prefix >> np.uint64(31)
            after = [(trees * PREFIX + PREFIX + depth) % VALUES for depth in range(2)]
            rest = (values[:, after[0]] << np.uint64(31)) | (values[:, after[1]] >> np.uint64(1))
            row = pa.array(np.repeat(np.arange(len(values)), TREES))
            arrays = [pa.array(prefix.ravel().view(np.int64)), pa.array(rest.ravel().view(np.int64)), batch.column("node").take(row)]
            yield pa.RecordBatch.from_arrays(arrays, names=["prefix", "rest", "node"])

    return nodes.select("node", "signature").mapInArrow(run, "prefix long, rest long, node long")


def _next_neighbours(nodes: DataFrame) -> DataFrame:
    """Pairs of nodes that follow each other in a tree, with a common prefix and similar signatures."""
    order = Window.partitionBy("prefix").orderBy("rest", "node")
    pairs = _forest(nodes).select(F.col("node").alias("a"), F.lead("node").over(order).alias("b")).filter("b IS NOT NULL")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = [np.mean(np.frombuffer(x.as_buffer(), "<u4") == np.frombuffer(y.as_buffer(), "<u4")) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(np.array(alike, dtype=float) >= LEAST_ESTIMATE))

    of = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def _with_common_shingle(parts: DataFrame, sets: DataFrame) -> DataFrame:
    """``shingle``, ``node`` and ``part`` (its group) for leading shingles that several groups have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.slice(start, 1000)
                counts = [len(x.as_buffer()) // 5 for x in rows.column("leading")]
                wide = np.zeros((sum(counts), 8), np.uint8)
                wide[:, :5] = np.frombuffer(b"".join(rows.column("leading").to_pylist()), np.uint8).reshape(-1, 5)
                row = pa.array(np.repeat(np.arange(len(rows)), counts))
                arrays = [pa.array(wide.view("<i8").ravel()), rows.column("node").take(row), rows.column("part").take(row)]
                yield pa.RecordBatch.from_arrays(arrays, names=["shingle", "node", "part"])

    leading = sets.select("digest", "id", "leading").join(parts.select("digest", "id", "node", "part"), ["digest", "id"])
    return _of_several_groups(leading.select("node", "part", "leading").mapInArrow(run, "shingle long, node long, part long")).distinct()


def _of_several_groups(sharing: DataFrame) -> DataFrame:
    """The rows (``shingle``, ``node``, ``part``) whose shingle occurs in several groups."""
    all_of_it = Window.partitionBy("shingle")
    ends = sharing.select("*", F.min("part").over(all_of_it).alias("least"), F.max("part").over(all_of_it).alias("most"))
    return ends.filter("least <> most").select("shingle", "node", "part")


def _next_of_other_groups(sharing: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that stand side by side under a shingle."""
    order = Window.partitionBy("shingle").orderBy("part", "node")
    after = sharing.select("node", "part", F.lead("node").over(order).alias("other"), F.lead("part").over(order).alias("other_part"))
    pairs = after.filter("part <> other_part").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
    return pairs.distinct()


def _of_fitting_sizes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sets are not too different in size to be similar. Only these need their parities."""
    of = lambda end: nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(_sizes_fit()).select("a", "b")


def _sizes_fit() -> Column:
    return 100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b")


def _possible_links(sharing: DataFrame, bounds: DataFrame) -> DataFrame:
    """All pairs of nodes (``a``, ``b``) of different groups that may be similar by their sizes and short parities.

    The nodes with a common shingle are cut into blocks, and each two blocks
    are compared on their own, so that no task holds more than two.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last rows, which the next ones look back to
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            seen = 0 if held is None else len(held)
            held = rows.slice(max(0, len(rows) - 2 * BLOCK))
            if len(rows) < 2:
                continue
            shingle, one, two, block, node, part, size = (
                rows.column(c).to_numpy() for c in ("shingle", "one", "two", "block", "node", "part", "n_shingles")
            )
            bits = np.frombuffer(b"".join(rows.column("parity").to_pylist()), np.uint64).reshape(len(rows), -1)
            first = np.r_[True, (shingle[1:] != shingle[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
            place = np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))
            later = np.arange(seen, len(rows))
            for step in range(1, int(place.max()) + 1):
                later = later[place[later] >= step]
                if not len(later):
                    break
                x = later[(part[later] != part[later - step]) & ((one[later] == two[later]) | (block[later] != block[later - step]))]
                x = x[may_be_similar(size[x], size[x - step], np.zeros(1, np.int64))]
                differ = np.bitwise_count(bits[x] ^ bits[x - step]).sum(axis=1, dtype=np.int64)
                x = x[may_be_similar(size[x], size[x - step], differ)]
                if len(x):
                    ends = node[x], node[x - step]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], names=["a", "b"])

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [folded(np.frombuffer(x.as_buffer(), np.uint8), PARITY_BITS // 8).tobytes() for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(short, pa.binary())], names=["node", "n_shingles", "parity"])

    of_shingle = Window.partitionBy("shingle")
    block = F.floor((F.row_number().over(of_shingle.orderBy("node")) - 1) / BLOCK)
    last = F.floor((F.count(F.lit(1)).over(of_shingle) - 1) / BLOCK)
    blocks = sharing.select("*", block.alias("block"), last.alias("last"))
    blocks = blocks.select("shingle", "node", "part", "block", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("other"))
    blocks = blocks.select("shingle", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "node", "part")
    short = bounds.select("node", "n_shingles", "parity").mapInArrow(shortened, "node long, n_shingles long, parity binary")
    together = blocks.join(short, "node").repartition("shingle", "one", "two").sortWithinPartitions("shingle", "one", "two")
    return together.mapInArrow(run, "a long, b long").distinct()


def _still_possible(pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """The pairs that may be similar by their whole parities, and in how many shingles they ``differ`` at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.array([least_difference(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(4), batch.column(5))], np.int64)
            near = may_be_similar(batch.column(2).to_numpy(), batch.column(3).to_numpy(), differ)
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(differ)], names=["a", "b", "differ"])
            yield found.filter(pa.array(near))

    of = lambda end: bounds.select(F.col("node").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}"))
    ends = pairs.join(of("a"), "a").join(of("b"), "b").filter(_sizes_fit())
    return ends.select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(run, "a long, b long, differ long")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [similar(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "shingles_a", "shingles_b").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``node`` and its whole set (``shingles``), from the text of the node's first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            sets = [shingle_set(text.as_py()) for text in batch.column(2)]
            same = [xxhash.xxh3_128_digest(s.tobytes()) == d.as_py() for s, d in zip(sets, batch.column(1))]  # an id may have several texts
            arrays = [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["node", "shingles"]).filter(pa.array(same, pa.bool_()))
        forget_words()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = chosen.join(possibly_among(texts, chosen, "id"), "id").select("node", "digest", "text").mapInArrow(run, "node long, shingles binary")
    return found.dropDuplicates(["node"])


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id of the group; the document with that id is kept.
    """
    sets = stored(_sets(docs, id_col, text_col), "shingle-sets")
    equal = sets.filter("digest IS NOT NULL AND id IS NOT NULL").groupBy("digest")
    firsts = [F.first(name).alias(name) for name in ("signature", "parity", "n_shingles")]
    nodes = equal.agg(F.min("id").alias("id"), *firsts)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    full = []  # the full sets that were needed so far

    def linked(pairs: DataFrame) -> DataFrame:
        ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-nodes")
        new = reduce(lambda left, known: left.join(known.select("node"), "node", "left_anti"), full, ends)
        chosen = stored(nodes.select("node", "digest", "id").join(new, "node"), "near-nodes")
        full.append(stored(_full_sets(docs, chosen, id_col, text_col), "near-sets"))
        return stored(_confirmed(pairs, possibly_among(reduce(DataFrame.unionByName, full), ends, "node")), "near-links")

    def parts_of(groups: DataFrame) -> DataFrame:
        return nodes.join(groups, "node", "left").select("node", "digest", "id", F.coalesce("component", "node").alias("part"))

    def joined(groups: DataFrame, pairs: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
        """The groups after the likeliest pairs of each are confirmed, and the other pairs."""
        part = lambda end: parts_of(groups).select(F.col("node").alias(end), F.col("part").alias(f"part_{end}"))
        between = pairs.join(part("a"), "a").join(part("b"), "b").filter("part_a <> part_b")
        place = [F.row_number().over(Window.partitionBy(f"part_{end}").orderBy("differ", "a", "b")) for end in "ab"]
        between = stored(between.select("a", "b", "differ", F.least(*place).alias("place")), "near-pairs")
        more = linked(between.filter(F.col("place") <= most).select("a", "b"))
        if not more.isEmpty():
            groups = component_of(groups.toDF("a", "b").unionByName(more))
        return groups, between.filter(F.col("place") > most).select("a", "b", "differ")

    groups = component_of(linked(stored(_next_neighbours(nodes), "near-pairs")))
    sharing = stored(_with_common_shingle(parts_of(groups), sets), "near-shingles")
    groups, _ = joined(groups, _still_possible(_of_fitting_sizes(_next_of_other_groups(sharing), nodes), nodes), FIRST_PAIRS)
    parts = parts_of(groups)
    sharing = stored(_of_several_groups(sharing.drop("part").join(parts.select("node", "part"), "node")), "near-shingles")
    rest, most = stored(_still_possible(_possible_links(sharing, nodes), nodes), "near-pairs"), FIRST_PAIRS
    while not rest.isEmpty():
        groups, rest = joined(groups, rest, most)
        most *= 16
    whole = parts_of(groups).withColumnRenamed("part", "component")
    least = whole.groupBy("component").agg(F.min("id").alias("component_id"))
    named = whole.join(least, "component").select("digest", "component_id")
    component = F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        sets.select("id", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but one document of each group; documents without an id stay."""
    dropped = near_copy_groups(docs, id_col, text_col).filter(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
