"""Source divergence, the Merkle manifest and joined BPE encoding, against plain-Python versions on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txsentry.llm import divergence, manifest, tree_bpe

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, root string, term string"


def documents(n=600):
    """Made-up documents: few and many in a language, null and repeated ids, a source without words."""
    rng = random.Random(11)
    words = [f"{a}{b}{c}" for a in "BdéL" for b in "aoü" for c in ("", "n", "st", "中")]
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "en", "en", "en", "de", None]), rng.choice(["web", "web", "books", "", None, "Émile"])
        text = "".join(rng.choice(words) + rng.choice([" ", "\n", "1", "' "]) for _ in range(rng.randint(0, 40)))
        rows.append((rng.choice([i, i, i, None, 7]), text, lang, source, "clash", "clash"))
    rows += [rows[3], rows[3], (9001, None, "xx", "only", None, None), (9002, "...", "en", "no words", None, None), (9003, "a " * 200_000, "en", "web", None, None)]
    return rows


def plain_divergences(rows, least, listed):
    found, docs_with, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        found[lang, source].update(terms)
        docs_with[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs_with[lang].items() if n >= least]
        share = {}
        for source in [*sources, None]:
            count = {t: sum(found[lang, s][t] for s in sources) if source is None else found[lang, source][t] for t in kept}
            total = sum(count.values())
            share[source] = {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}
        for source in sources:
            price = lambda t, q: (share[source][t] - q[t]) ** 2 // q[t]
            pairs = [(-sum(price(t, share[o]) for t in kept), o.encode(), o) for o in sources if o != source]
            terms = [(-price(t, share[None]), t.encode(), t) for t in kept if found[lang, source][t] and share[source][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out += [(lang, source, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(items)]
    return out


@pytest.mark.parametrize("stretch", [8192, 4])
def test_source_divergences(spark, monkeypatch, stretch):
    monkeypatch.setattr(divergence, "STRETCH_TERMS", stretch)
    rows = documents()
    got = divergence.source_divergences(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    expected = plain_divergences(rows, 3, 200)
    assert len(expected) > 100
    assert sorted(map(tuple, got)) == sorted(expected)


def test_longest_lists_are_cut_by_value_then_name():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 3, (3, 64))
    trees = divergence.SharedTrees(counts)
    assert sum(len(left) for left, _ in trees.children) < 3 * 63  # equal subtrees are shared
    of_a, of_b, steps = trees.walk(0, 2)
    values = of_a * 10 - of_b
    plain = counts[0] * 10 - counts[2]
    assert divergence.total(values, steps) == plain.sum()
    places, best = divergence.largest(values, steps, 7)
    expected = sorted(range(64), key=lambda i: (-plain[i], i))[:7]
    assert places.tolist() == expected and best.tolist() == plain[expected].tolist()


def digest(children):
    return hashlib.sha256("".join(children).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's path as (digests before, digests after) by height."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            start = i // 8 * 8
            path.append(("".join(level[start:i]), "".join(level[i + 1 : start + 8])))
        level, at = [digest(level[i : i + 8]) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


@pytest.mark.parametrize("heights", [4, 1])
def test_manifest(spark, heights):
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = documents()
    by_lang = defaultdict(list)
    for doc_id, text, lang, *_ in rows:
        leaf = hashlib.sha256((encode(doc_id) + encode(text)).encode()).hexdigest()
        by_lang[lang].append((doc_id is not None, doc_id or 0, leaf))
    langs = sorted(by_lang, key=lambda x: (x is not None, x or ""))
    trees = {lang: plain_tree([leaf for *_, leaf in sorted(by_lang[lang])]) for lang in langs}
    root, upper = plain_tree([trees[lang][0] for lang in langs])
    expected = []
    for lang, ends in zip(langs, upper):
        subroot, paths = trees[lang]
        expected += [(leaf, subroot, root, tuple(path + ends)) for (*_, leaf), path in zip(sorted(by_lang[lang]), paths)]

    docs = spark.createDataFrame(rows, DOCS).repartition(3).withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    proven = manifest.with_proofs(docs, "leaf", "lang", ["doc_id"], heights)
    assert set(proven.columns) == {*docs.columns, "subroot", "proof"}
    checks = proven.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn("wrong", manifest.folded(F.lit("x"), F.col("proof")))
    got = checks.withColumn("all", manifest.proof_digest(F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == sorted(expected)
    assert all(r.folded == root != r.wrong and r["all"] == digest(a + b for a, b in r.proof) for r in got)


def test_a_single_row_is_its_own_root(spark):
    one = spark.createDataFrame([("ab", None, 1)], "leaf string, lang string, doc_id long")
    row = manifest.with_proofs(one, "leaf", "lang", ["doc_id"]).first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert divergence.source_divergences(none).count() == 0
    assert manifest.with_proofs(none.withColumn("leaf", F.lit("")), "leaf", "lang", ["doc_id"]).count() == 0
    assert tree_bpe.encode_texts(none, JSON).count() == 0


def long_texts():
    """Made-up texts with stretches that the tokenizer doesn't split, next to ordinary words."""
    rng = random.Random(4)
    letters = "".join(rng.choices("etaoinshr", k=60_000))
    chinese = "".join(rng.choices("中文字符的一是不了人我在有他", k=40_000))
    return [
        letters, chinese, "=" * 50_000, " " * 40_000 + "end", "\n" * 33_000, "word " * 20_000, "a<|endoftext|>" + letters,
        f"so {letters[:20_000]}'ll  <|endoftext|> {chinese[:17_000]}12{letters[:40]}" + "x1" * 20_000, "'" * 20_000 + "s", None, "", "short 'll\n\n ok",
    ]


def test_joined_encoding_equals_the_library(spark):
    library = Tokenizer.from_file(JSON)
    texts = long_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, key string, parts string")
    encoded = tree_bpe.encode_texts(docs.repartition(3), JSON)
    rows = encoded.withColumn("decoded", tree_bpe.decoded_text(F.col("token_bytes"), JSON)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts) + 1))
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_bytes, dtype="<u4").tolist() == ids, r.doc_id
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")
        assert r.key == r.parts == "clash"


def test_halves_join_at_any_border():
    coder, rng = tree_bpe.codec(JSON), random.Random(8)
    words = [w for w in (b.decode("utf-8", "ignore") for b in coder.bytes_of) if w.isalpha()]
    for _ in range(300):
        data = "".join(rng.choices(words, k=30)).encode()
        cuts = [0, *sorted(rng.sample(range(1, len(data)), 5)), len(data)]
        parts = [coder.encode_piece(data[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert coder.join_all(parts).tolist() == coder.encode_piece(data).tolist()
