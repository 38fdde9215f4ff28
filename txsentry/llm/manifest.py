"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of a group, in order, are the leaves of a tree in which every eight
neighbours have the digest of their digests as parent. The groups' roots form
one more such tree. A row's proof holds the digests beside its path to the
root, so a single row can be checked without any other.

Digests travel by time-forward processing. A node's digest is a message to its
parent, messages wait in a queue ordered by the label of their receiver
(height, then place), and a node is worked out when its label comes up. Spark's
shuffle and sort are the external part of that queue: they bring stretches of
4,096 neighbours to the tasks, which climb four heights at once and leave one
message for the next round. A second sweep takes the same nodes in reversed
order and hands each child the end of its proof. No task holds more than one
stretch at a time, and each round is written to the shared folder.

A null in the group or the order comes first. Rows that are equal in the order
follow each other by their digests, so the result doesn't depend on how the
table is stored. An empty table gives an empty result. Texts may be of any
length: only their digests are moved. Columns of the input keep their names and
values, but for those called ``subroot``, ``root`` or ``proof``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txsentry.llm.storage import stored
from txsentry.operators.ranking import global_positions

ARITY = 8
HEIGHTS = 4  # climbed in one round, over stretches of 8**4 = 4,096 neighbours

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``<bytes>:<value>``, or ``-`` for null, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's neighbours up to the groups' roots."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(
        proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256)
    )


def _sweep(digests: Sequence[str], nodes: int, heights: int) -> list[tuple[tuple[int, int], list[str]]]:
    """The nodes above a stretch in the order of their labels, each with its children's digests.

    ``nodes`` counts the stretch's whole level. The stretch ends in one node:
    the root if no others are left, else the one ``heights`` above.
    """
    top = 0
    while top < heights and ARITY**top < nodes:
        top += 1
    queue = [((1, place // ARITY), place, digest) for place, digest in enumerate(digests)] if top else []
    worked_out = []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        worked_out.append((label, children))
        height, place = label
        if height < top:
            heappush(queue, ((height + 1, place // ARITY), place, _digest(children)))
    return worked_out


def _digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def _proofs(digests: Sequence[str], nodes: int, heights: int) -> list[list[dict[str, str]]]:
    """The part of each node's proof that lies in its stretch, from a sweep in reversed order."""
    above: dict[tuple[int, int], list[dict[str, str]]] = {}
    for (height, place), children in reversed(_sweep(digests, nodes, heights)):
        rest = above.pop((height, place), [])
        for i in range(len(children)):
            step = {"before": "".join(children[:i]), "after": "".join(children[i + 1 :])}
            above[height - 1, place * ARITY + i] = [step, *rest]
    return [above.get((0, place), []) for place in range(len(digests))]


def _climb(nodes: DataFrame, heights: int) -> DataFrame:
    """The stretches of one round, with the digest that each ends in.

    ``nodes`` has ``tree``, ``nodes`` (how many the tree has at this height),
    ``place``, ``digest`` and ``row``, which is carried along.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = []
            for count, members in zip(batch.column("nodes").to_pylist(), batch.column("members")):
                digests = members.values.field("digest").to_pylist()
                swept = _sweep(digests, count, heights)
                tops.append(_digest(swept[-1][1]) if swept else digests[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())], names=[*batch.schema.names, "top"])

    grouped = nodes.groupBy("tree", "nodes", F.floor(F.col("place") / ARITY**heights).alias("stretch")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("members")
    )
    return stored(grouped.mapInArrow(run, T.StructType([*grouped.schema, T.StructField("top", T.StringType())])), "manifest-rounds")


def _deliver(stretches: DataFrame, ends: DataFrame, heights: int) -> DataFrame:
    """``tree``, ``place``, ``row`` and ``proof`` of every node of a round.

    ``ends`` has the proof of each stretch's top (``tree``, ``place``, ``proof``).
    """
    row = stretches.schema["members"].dataType.elementType["row"]
    proofs = [T.StructField(name, PROOF) for name in ("own", "end")]
    schema = T.StructType([stretches.schema["tree"], T.StructField("place", T.LongType()), row, *proofs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch.column("members")[i].values
                proofs = _proofs(members.field("digest").to_pylist(), batch.column("nodes")[i].as_py(), heights)
                own = pa.array(proofs, ARROW_PROOF)
                tree, end = (pa.repeat(batch.column(name)[i], len(members)) for name in ("tree", "proof"))
                yield pa.RecordBatch.from_arrays([tree, members.field("place"), members.field("row"), own, end], names=schema.names)

    placed = stretches.join(ends.withColumnRenamed("place", "stretch"), ["tree", "stretch"])
    return placed.select("tree", "nodes", "members", "proof").mapInArrow(run, schema).select(
        "tree", "place", "row", F.concat("own", "end").alias("proof")
    )


def _rounds(nodes: DataFrame, most: int, heights: int) -> list[DataFrame]:
    """Rounds until the largest tree, with ``most`` leaves, has a single node left."""
    rounds, stretch = [_climb(nodes, heights)], ARITY**heights
    while most > stretch:
        most = -(-most // stretch)
        rounds.append(_climb(_tops(rounds[-1], heights).withColumn("row", F.lit(None).cast("int")), heights))
    return rounds


def _tops(stretches: DataFrame, heights: int) -> DataFrame:
    """The nodes that a round leaves for the next one."""
    left = F.ceil(F.col("nodes") / ARITY**heights)
    return stretches.select("tree", left.alias("nodes"), F.col("stretch").alias("place"), F.col("top").alias("digest"))


def with_proofs(rows: DataFrame, leaf: str, group: str, order: Sequence[str], heights: int = HEIGHTS) -> DataFrame:
    """``rows`` with their group's root ``subroot``, the ``root`` of all, and ``proof``.

    ``leaf`` names the column with the row's digest. ``proof`` lists, from the
    leaf upwards, the digests ``before`` and ``after`` the path in each run of
    eight, joined as text; ``folded`` leads from a leaf through it to the root.
    ``heights`` sets how many heights a round climbs, not the result.
    """
    rows = rows.drop("subroot", "root", "proof")
    labelled = rows.select(
        F.col(group).alias("group"), F.struct(*order).alias("order"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row")
    )
    # Written first, so that finding the borders of the sort doesn't read and hash all texts once more.
    placed = global_positions(stored(labelled, "manifest-leaves"), [F.col("group"), F.col("order"), F.col("digest")])
    groups = placed.groupBy("group").agg(F.min("_pos").alias("first"), F.count(F.lit(1)).alias("nodes"))
    trees = stored(global_positions(groups, [F.col("first")]).withColumnRenamed("_pos", "tree"), "manifest-groups")
    count, most = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("nodes"), F.lit(0))).first()

    same_group = placed["group"].eqNullSafe(trees["group"])
    leaves = placed.join(trees, same_group).select("tree", "nodes", (F.col("_pos") - F.col("first")).alias("place"), "digest", "row")
    rounds = _rounds(leaves, most, heights)
    subroots = _tops(rounds[-1], heights).select(
        F.lit(0).cast("long").alias("tree"), F.lit(count).alias("nodes"), F.col("tree").alias("place"), "digest", F.col("digest").alias("row")
    )
    upper = _rounds(subroots, count, heights)

    root = upper[-1].agg(F.max("top")).first()[0]  # one digest; none for an empty table
    ends = upper[-1].select("tree", F.col("stretch").alias("place"), F.array().cast(PROOF).alias("proof"))
    for stretches in reversed(upper):
        ends = _deliver(stretches, ends, heights)
    ends = ends.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("row").alias("subroot"))
    ends = stored(ends, "manifest-ends")
    subroot = ends.select("tree", "subroot")
    for stretches in reversed(rounds):
        ends = _deliver(stretches, ends.select("tree", "place", "proof"), heights)
    return ends.join(subroot, "tree").select("row.*", "subroot", F.lit(root).cast("string").alias("root"), "proof")
