"""Exact duplicate texts, with very frequent texts taken out before the shuffle.

Texts count as equal when they agree after deleting every ASCII white-space
character. A Misra-Gries summary finds the digests that may be frequent; their
exact sizes and winners are then counted and broadcast, so that the copies of a
frequent text are settled where they are read. Only the other digests, none of
which can be frequent, are shuffled and compared.

Null texts count as empty. Rows with a null id take part; they lose ties
against rows with an id. Rows repeated whole are copies of each other: one of
them stays. Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

# A digest held by more than this share of all rows is certain to be found by
# the summary, which holds 1 / share counters. It also bounds the broadcast.
FREQUENT_SHARE = 0.001


def normalised_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without ASCII white space, in UTF-8."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One small row per document: ``_id``, ``_sha`` and ``_chars`` (code points of the original text)."""
    return docs.select(
        F.col(id_col).alias("_id"),
        normalised_digest(F.col(text_col)).alias("_sha"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"),
    )


def frequent_winners(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Digests that several rows hold and that the summary reports, with exact size and winner.

    At most ``1 / share`` rows (``_sha``, ``_size``, ``_win``), and every
    digest above that share of the rows is among them.
    """
    candidates = digests.freqItems(["_sha"], share).select(F.explode("_sha_freqItems").alias("_sha"))
    rank = F.struct((-F.col("_chars")).alias("less"), F.col("_id").isNull().alias("no_id"), F.col("_id").alias("id"))
    return (
        digests.join(F.broadcast(candidates), "_sha")
        .groupBy("_sha")
        .agg(F.count(F.lit(1)).alias("_size"), F.min(rank).alias("_win"))
        .filter("_size > 1")
    )


def _may_stay() -> Column:
    """True for a row of an infrequent text, or one that equals its frequent text's winner."""
    return F.col("_win").isNull() | (
        F.col("_id").eqNullSafe(F.col("_win.id")) & (F.col("_chars") == -F.col("_win.less"))
    )


def _best_first() -> list[Column]:
    return [F.col("_chars").desc(), F.col("_id").asc_nulls_last()]


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest id.
    """
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    marked = digests.join(F.broadcast(frequent_winners(digests)), "_sha", "left")
    settled = marked.filter(~_may_stay()).select(
        F.col("_id").alias(id_col),
        F.col("_win.id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.lit(False).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
    group = Window.partitionBy("_sha")
    ranked = group.orderBy(*_best_first())
    compared = marked.filter(_may_stay()).select(
        F.col("_id").alias(id_col),
        F.first("_id").over(ranked).alias("keep_id"),
        F.coalesce("_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(ranked) == 1).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )
    return settled.unionByName(compared)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged; one of each group of equal texts."""
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    keyed = docs.select(
        F.struct("*").alias("_row"),
        F.col(id_col).alias("_id"),
        normalised_digest(F.col(text_col)).alias("_sha"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("_chars"),
    )
    left = keyed.join(F.broadcast(frequent_winners(digests)), "_sha", "left").filter(_may_stay())
    place = F.row_number().over(Window.partitionBy("_sha").orderBy(*_best_first()))
    return left.withColumn("_place", place).filter("_place = 1").select("_row.*")


EXACT_COPY_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS sha
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY sha) AS group_size,
       row_number() OVER best = 1 AS kept,
       sha AS text_sha256
FROM d
WINDOW best AS (PARTITION BY sha ORDER BY chars DESC, doc_id ASC NULLS LAST)
"""
