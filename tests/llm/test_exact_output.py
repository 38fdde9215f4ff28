"""Operators with one right answer, against plain-Python versions on small hand-made rows."""

import base64
import hashlib
import os
import random
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from txsentry.llm import byte_bpe, exact_copies, sharding, token_files, warc

DOCS = "doc_id long, text string, lang string, kept string, shard string"
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts():
    """Made-up texts: words, odd white space, split characters, empty, very long and repeated ones."""
    rng = random.Random(5)
    parts = ["the", " cat", "  ", "\n", "\t", " ", " ", "\x1c", "'ll", "é", "中文", "😀", "!?", "12", "́", "\r\n"]
    out = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(120)]
    return [*out, None, "", " ", "word " * 30_000, "x" * 5_000, "a b", "ab", "a\nb ", "a b", "ends "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 131, t, "en", "clash", "clash") for i, t in enumerate(texts())]
    rows += [rows[5], rows[5], (None, "a b", None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def plain_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    return groups


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_exact_copies(docs, share, monkeypatch):
    monkeypatch.setattr(exact_copies.frequent_winners, "__defaults__", (share,))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    expected = []
    for text, members in plain_copies(rows).items():
        sha, best = hashlib.sha256(text.encode()).hexdigest(), min(members, key=lambda m: (m[0], m[1], m[2] or 0))
        expected += [(m[2], best[2], len(members), sha) for m in members]
    got = exact_copies.exact_copy_groups(docs).collect()
    key = lambda row: tuple(map(str, row))
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == sorted(expected, key=key)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(plain_copies(rows)) and all(r.doc_id == r.keep_id for r in kept)
    stays = exact_copies.drop_exact_copies(docs)
    assert stays.columns == docs.columns
    assert sorted([str(r.doc_id) for r in stays.collect()]) == sorted(str(r.doc_id) for r in kept)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    assert exact_copies.exact_copy_groups(none).count() == exact_copies.drop_exact_copies(none).count() == 0
    assert sharding.assign_shards(none, 3).count() == 0
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, RANKS), RANKS).count() == 0
    token_files.write_token_files(none, scratch + "/tokens", JSON)
    assert token_files.token_positions(spark, scratch + "/tokens").count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/warc", "2025-01-01T00:00:00Z")
    assert warc.read_pages(spark, scratch + "/warc").count() == 0


def test_encoding_equals_whole_text_encoding(docs):
    reference = tiktoken.Encoding(
        "reference", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))},
    )
    encoded = byte_bpe.encode_documents(docs.withColumn("_text", F.lit("clash")), RANKS, with_offsets=True)
    for r in byte_bpe.decode_documents(encoded, RANKS).collect():
        assert r["_text"] == "clash"
        text = r.text or ""
        assert r.token_ids == reference.encode_ordinary(text)
        assert r.decoded == text.encode()
        assert r.token_starts == reference.decode_with_offsets(r.token_ids)[1]


def test_marks_after_a_known_word_cost_no_new_merging(monkeypatch):
    encoder = byte_bpe.Encoder(JSON)
    text = " stone, stone! stone%%% größer. größer?)"
    expected = array("I", encoder.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    encoder.encode(" stone größer")
    merged, merge = [], encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda piece: merged.append(piece) or merge(piece))
    assert encoder.encode(text) == expected
    assert merged == [",", "!", "%%%", ".", "?)"]


def test_words_are_merged_once_however_many_there_are(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 3)
    encoder = byte_bpe.Encoder(JSON)
    lines = ["So red blue green gold\nred pink", "So gold, green blue\nred red", "So pink gold green. blue red,"] * 3
    expected = [array("I", encoder.tokenizer.encode(t, add_special_tokens=False).ids).tobytes() for t in lines]
    merged, merge = [], encoder._merged
    monkeypatch.setattr(encoder, "_merged", lambda piece: merged.append(piece) or merge(piece))
    assert encoder.encode_all(pa.array(lines)) == expected
    assert len(merged) == len(set(merged))


def test_token_files(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 500)
    token_files.write_token_files(docs, scratch + "/tokens", JSON)
    tokenizer = byte_bpe.load_tokenizer(JSON)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()), key=lambda r: r[:2])
    positions = sorted(token_files.token_positions(spark, scratch + "/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in positions] == [i if known else None for known, i, _ in rows]
    start, left = 0, [(i if known else None, array("I", [*tokenizer.encode(t, add_special_tokens=False).ids, 0]).tobytes()) for known, i, t in rows]
    for r in positions:
        assert r.start == start
        assert (r.doc_id, r.n_tokens, r.ids_crc32) in {(i, len(x) // 4, zlib.crc32(x)) for i, x in left}
        start += r.n_tokens
    some = token_files.read_documents(spark, scratch + "/tokens", [7, 14, 999]).collect()
    by_id = dict(left)
    assert {r.doc_id: array("I", r.token_ids).tobytes() for r in some} == {7: by_id[7], 14: by_id[14]}


def test_damaged_frames_are_noticed():
    import xxhash
    import zstandard

    ids = b"\1\0\0\0" * 9
    frame = zstandard.ZstdCompressor().compress(ids)
    good = token_files.pack_file((0, 0), [3], [frame], [len(ids)], [xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF])
    assert token_files.read_ids(good, token_files.read_seek_table(good), 0) == ids
    bad = token_files.pack_file((0, 0), [3], [frame], [len(ids)], [1])
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_ids(bad, token_files.read_seek_table(bad), 0)


def test_shards(docs):
    got = sharding.assign_shards(docs, 8).collect()
    text = {(r.doc_id, zlib.crc32((r.text or "").encode())) for r in docs.collect()}
    assert len(got) == docs.count() and {(r.doc_id, r.text_crc32) for r in got} == text
    for shard in range(8):
        rows = sorted((r for r in got if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(r.grown_shard in (r.shard, 8) for r in got)


def test_jump_hash_is_even_and_moves_little():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 80_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 8), sharding.jump_hash(keys, 9)
    assert np.bincount(before).min() > 9_500 and np.bincount(after, minlength=9).min() > 8_300
    assert set(after[before != after]) == {8}
    assert set(sharding.jump_hash(keys, 1)) == {0}


def test_archives(spark, scratch):
    # Made-up pages: a payload that looks like a record end, one longer than a segment, copies, nulls.
    big = "<p>é\r\n\r\nWARC/1.1\r\n" * 9_000
    rows = [(5, "http://a/5", "x"), (2, "http://a/2", "x"), (2, "http://a/2", "x"), (9, None, big), (8, "http://a/8\nb", big), (1, "u", None), (3, "u", ""), (None, "u", "x"), (4, "u", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, scratch + "/warc", "2025-01-01T00:00:00Z")
    assert warc.read_records(spark, scratch + "/warc").filter("record_type = 'continuation'").count() > 3
    got = warc.read_pages(spark, scratch + "/warc").collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in got) == sorted((str(i), len((t or "").encode()), digest(t)) for i, _, t in rows)
    told = sorted((str(r.page_id), r.record_type, r.refers_to) for r in got)
    assert told == sorted(
        [("1", "response", None), ("2", "response", None), ("2", "revisit", 2), ("3", "revisit", 1), ("4", "response", None),
         ("5", "revisit", 2), ("8", "response", None), ("9", "revisit", 8), ("None", "revisit", 2)]
    )
    assert {r.page_id: r.payload.decode() for r in got if r.payload is not None} == {1: "", 2: "x", 4: "\r\n\r\n", 8: big}


def test_a_missing_segment_fails(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "x" * 100_000)], "page_id long, url string, html string")
    warc.write_archives(pages, scratch + "/warc", "2025-01-01T00:00:00Z")
    records = warc.read_records(spark, scratch + "/warc")
    with pytest.raises(Exception, match="segments are missing"):
        warc.reassembled(records.filter("segment <> 2")).collect()
