"""Cleaning operators against brute-force versions, on made-up texts that the tests build."""

import random
import time

import numpy as np
import pytest

from txsentry.llm import components, decontamination, near_copies, page_text, repeated_passages, toxicity

DOCS = "doc_id long, text string, lang string, component string, id string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in rows], DOCS).repartition(4)


def words(rng, n):
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def similar_texts():
    """Families of texts with ever more words changed, and odd rows."""
    rng = random.Random(3)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "x " * 9_000), (None, "one two")]
    for family in range(12):
        base = words(rng, 150)
        for copy in range(15):
            changed = list(base)
            for at in rng.sample(range(150), rng.randint(0, 7)):
                changed[at] = "new" + str(rng.random())
            rows.append((family * 20 + copy, " ".join(changed)))
    return [*rows, rows[20], rows[20]]


def plain_components(rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    part = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if a and b and part[i] != part[j] and 100 * len(a & b) >= 75 * len(a | b):
                least, other = sorted((part[i], part[j]))
                part = {k: least if p == other else p for k, p in part.items()}
    return {i: (len(s), part[i]) for i, s in sets}


def test_near_copies(spark, similar_texts):
    docs = frame(spark, similar_texts)
    got = near_copies.near_copy_groups(docs).collect()
    expected = plain_components(similar_texts)
    assert len(got) == len(similar_texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected
    assert [r.component_id for r in got if r.doc_id is None] == [1003]
    stays = near_copies.drop_near_copies(docs)
    assert stays.columns == docs.columns
    assert {r.doc_id for r in stays.collect()} == {i for i, (_, part) in expected.items() if i == part} | {None}
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_a_copy_among_many_texts_that_are_nearly_similar_enough(spark):
    # Made up: 500 texts share 74 % of their shingles with the first one, and three share 76 %.
    words = [f"w{i}" for i in range(400)]

    def changed(name: int, count: int) -> str:
        start = 5 + name * 37 % 330
        return " ".join([*words[:start], *(f"x{name}y{i}" for i in range(count)), *words[start + count :]])

    rows = [(0, " ".join(words)), *((i, changed(i, 50 if i % 150 == 0 else 55)) for i in range(1, 504))]
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.component_id == 0} == {0, 150, 300, 450}
    assert all(r.component_id in (0, r.doc_id) for r in got)


def test_similar_sets_share_a_leading_shingle():
    draw = np.random.default_rng(5)
    for size in (1, 2, 3, 4, 7, 40, 333):
        for _ in range(50):
            values = np.unique(draw.integers(0, 1 << 63, size * 2, dtype=np.uint64))
            one, two = values[:size], np.sort(np.r_[values[size // 7 : size], values[size : size + size // 7]])
            frequent = np.sort(draw.choice(values, len(values) // 3, replace=False))
            if near_copies.similar(one.tobytes(), two.tobytes()):
                leading = [near_copies.leading_shingles(x, frequent) for x in (one, two)]
                assert len(np.intersect1d(*leading))
                bits = [near_copies.parity(x) for x in (one, two)]
                assert np.bitwise_count(bits[0] ^ bits[1]).sum() <= len(np.setxor1d(one, two))


def test_large_sets_that_are_not_similar_are_ruled_out_without_the_full_sets():
    draw = np.random.default_rng(6)
    for size in (700, 5_000, 20_000):
        values = np.unique(draw.integers(0, 1 << 63, size * 3, dtype=np.uint64))
        one = values[:size]
        for other_size, shared, possible in ((size, 0, False), (size, size * 4 // 5, False), (size, size * 9 // 10, True), (size // 2, size // 2, False)):
            two = np.sort(np.r_[one[:shared], values[size : size + other_size - shared]])
            differ = near_copies.least_difference(near_copies.parity(one).tobytes(), near_copies.parity(two).tobytes())
            assert differ <= len(np.setxor1d(one, two))
            assert near_copies.may_be_similar(len(one), len(two), differ) == possible


def test_rows_that_are_not_wanted_are_dropped_before_a_join(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "node")
    wanted = spark.createDataFrame([(i,) for i in [*range(0, 20_000, 40), -3]], "node long")
    left = {r.node for r in near_copies.possibly_among(rows, wanted, "node").collect()}
    assert {*range(0, 20_000, 40)} <= left and len(left) < 510
    assert near_copies.possibly_among(rows, wanted.limit(0), "node").count() == 0


def test_no_words_are_kept_in_memory_after_a_task(spark, similar_texts):
    docs = frame(spark, similar_texts).coalesce(1)
    near_copies.near_copy_groups(docs).collect()
    remembered = lambda batches: (b.slice(0, 1).set_column(0, "n", near_copies.pa.array([len(near_copies._words)])) for b in batches)
    assert all(r.n == 0 for r in spark.range(8).repartition(8).mapInArrow(remembered, "n long").collect())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(7, 7), (8, 7)]
    found = components.component_of(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}}


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_passages(spark, batches):
    rng = random.Random(4)
    passages = [" ".join(words(rng, 40)) for _ in range(5)]
    texts = [None, "", "é" * 300, "ab" * 200, "x" * 99, "y" * 100, "y" * 101]
    texts += [" ".join(rng.choice([" ".join(words(rng, 9)), rng.choice(passages), passages[0][50:160]]) for _ in range(6)) for _ in range(60)]
    rows = [(i * 37 % 101, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(frame(spark, rows), batches=batches).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                gone[start : start + 100] = True
            seen.add(data[start : start + 100])
        result = got[doc_id]
        assert result.kept == bytes(np.frombuffer(data, np.uint8)[~gone]) and result.n_bytes == len(data)
        assert [i for s in result.removed for i in range(s.start, s.end)] == np.flatnonzero(gone).tolist()
    assert repeated_passages.drop_repeated_passages(frame(spark, []), batches=batches).count() == 0


def test_suffix_arrays_merge_in_powers_of_two(spark):
    texts = spark.createDataFrame([(i, i, f"{i} " * 60) for i in range(7)], "id long, text_hash long, text string")
    index = repeated_passages.SuffixArrays()
    sizes = []
    for i in range(7):
        index.add(texts.filter(f"id = {i}"))
        sizes.append([size for size, _ in index.levels])
    assert sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]


# A made-up question, and the same with other numbers and names.
QUESTION = "A train leaves Boston at 40 km per hour while Anna walks 12 miles to the old station, then Anna rests for 40 minutes."
ASKED_ANEW = "a train leaves Denver at 55 km per hour while Peter walks 9 miles to the old station, then Peter rests for 55 minutes."
INCONSISTENT = "a train leaves Denver at 55 km per hour while Peter walks 9 miles to the old station, then Oscar rests for 71 minutes."


def test_benchmark_leaks(spark):
    filler = " ".join(words(random.Random(5), 400))
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (None, "")], "item_id long, text string")
    rows = [(1, f"{filler} {QUESTION} {filler}"), (2, f"So {ASKED_ANEW} {filler}"), (3, filler), (4, None), (5, ""), (6, QUESTION[:60] + filler), (None, QUESTION), (7, INCONSISTENT)]
    docs = frame(spark, [*rows, rows[0]])
    got = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.reworded_slots > 0) for r in got) == [("1", 1, False), ("2", 1, True), ("None", 1, False)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4, 5, 6, 7]
    assert decontamination.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_benchmark_leaks_in_several_versions(spark):
    other = ASKED_ANEW.replace("Peter", "Oscar").replace("55", "71")
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    docs = frame(spark, [(1, f"{ASKED_ANEW} {other}"), (2, f"{INCONSISTENT} {INCONSISTENT}")])
    got = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.reworded_slots > 0) for r in got] == [(1, 1, True)]


def test_benchmark_leaks_with_names_first_and_sums(spark):
    asked = "Anna has 3 apples. Anna buys 5 more apples. How many apples does Anna have?"
    anew = asked.replace("Anna", "Boris").replace("3", "8")
    total = "Compute 12 + 7 - 3 + 9 * 4"
    benchmark = spark.createDataFrame([(1, asked), (2, total)], "item_id long, text string")
    filler = "The weather was fine and the people went out to the sea. " * 20
    docs = frame(spark, [(1, filler + anew), (2, f"{filler} {total}. {filler}"), (3, filler + total.replace("7", "8")), (4, filler), (5, filler * 3_000 + asked)])
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()) == [(1, 1), (2, 2), (5, 1)]


def test_toxicity_takes_linear_time_on_long_words():
    started = time.process_time()
    assert not toxicity.looks_disguised("".join(chr(0x4E00 + i % 5000) for i in range(400_000)))
    assert toxicity.looks_disguised("gr3at") and toxicity.looks_disguised("4ll") and toxicity.looks_disguised("sooo")
    assert not toxicity.looks_disguised("1234") and not toxicity.looks_disguised("great")
    assert time.process_time() - started < 1


def test_toxicity_finds_disguised_words(spark):
    # Made-up texts: "grumblehead" stands for an insult.
    rng = random.Random(6)
    plain = ["the garden is green", "a rider in the morning", "our humble head of state", "great books and letters"]
    rows = [(i, " ".join(rng.choices(plain, k=5)) + (" you grumblehead" if i % 5 == 0 else "")) for i in range(300)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows] + [(1, None), (None, 1), (0, 0)], "doc_id long, toxic int")
    scorer = toxicity.fit_scorer(docs, labels)
    disguised = ["grumblehead!", "gruuumblehead", "GRUMBLEH3AD", "grum8l3h34d", "g r u m b l e h e a d", "g.r.u.m.b.l.e.h.e.a.d", "a grumb|ehead."]
    clean = ["", None, "the garden is green 100%", "a a a a a a", "room b12 at 3pm", "humble " * 20_000]
    scored = toxicity.with_toxicity(frame(spark, list(enumerate([*disguised, *clean]))), scorer).collect()
    assert {r.doc_id for r in scored if r.toxicity >= toxicity.THRESHOLD} == set(range(len(disguised)))
    assert toxicity.drop_toxic(docs, scorer).count() == 240
    assert toxicity.fit_scorer(docs.limit(0), labels.limit(0)).score("grumblehead") == 0


def test_toxicity_finds_spaced_long_and_short_words(spark):
    # Made-up texts: "grumblehead" and "zog" stand for insults.
    rng = random.Random(8)
    plain = ["the garden is green", "a rider in the morning", "our humble head of state", "great books and letters"]
    insults = {0: " you grumblehead", 5: " you zog"}
    rows = [(i, " ".join(rng.choices(plain, k=5)) + insults.get(i % 10, "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows], "doc_id long, toxic int")
    scorer = toxicity.fit_scorer(frame(spark, rows), labels)
    disguised = ["a g r u m b l e h e a d", "y o u g r u m b l e h e a d", "t h e g r u m b l e h 3 a d i s", "gr" + "u" * 50 + "mblehead", "zog!"]
    assert [text for text in disguised if scorer.score(text) < toxicity.THRESHOLD] == []
    clean = ["t h e g a r d e n i s g r e e n", "o u r h u m b l e h e a d", "a b c d e f g " * 500]
    assert [text for text in clean if scorer.score(text) >= toxicity.THRESHOLD] == []


def test_toxicity_adds_up_words_that_are_not_decisive(spark):
    # Made-up texts: the words "mutter..." are in many texts, but frequent only in toxic ones.
    rng = random.Random(7)
    muttered = ["mutterau", "mutterei", "mutterung", "mutterlich"]

    def text(toxic):
        chosen = words(rng, 60) + rng.choices(muttered, k=8 if toxic else rng.randint(0, 1))
        return " ".join(rng.sample(chosen, len(chosen)))

    toxic = {i: int(i % 5 == 0) for i in range(500)}
    docs = frame(spark, [(i, text(t)) for i, t in toxic.items()])
    scorer = toxicity.fit_scorer(docs, spark.createDataFrame([*toxic.items()], "doc_id long, toxic int"))
    assert not any(b.startswith("mutt") for b in scorer.markers)
    assert min(scorer.score(text(True)) for _ in range(40)) >= toxicity.THRESHOLD > max(scorer.score(text(False)) for _ in range(40))


PAGE = """<html><head><title>t</title><script>var t="</p>";</script></head><body><nav><ul><li>Home</ul></nav>
<div class="{box}"><h1>Head &amp; more</h1><p>First <b>bold</b>
 text {n}<p>Second<br>line<div class="ad-box">Buy</div><form>Name</form><!-- <p>no --></div><div id="comments"><p>Nice!</div><footer>End</footer>"""


def test_page_text(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(box="story", n=i)) for i in range(6)]
    odd = [(10, None, None), (11, "", ""), (12, "http://b.example", "just text"), (13, "http://b.example", "<p>a < b &lt;</p><article><p>x</article"), (0, *rows[0][1:])]
    got = page_text.extract_text(spark.createDataFrame([*rows, *odd], "page_id long, url string, html string")).collect()
    assert len(got) == len(rows) + len(odd)
    text = {r.page_id: r.text for r in got}
    assert all(text[i] == f"Head & more\nFirst bold text {i}\nSecond line" for i in range(6))
    assert text[10] == text[11] == "" and text[12] == "just text"
    templates = page_text.host_templates(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r.host, r.roots) for r in templates] == [("a.example", ["/body/div.story"])]


ARTICLE = "<h1>Head</h1><p>Some long text of the story.</p><p>And more of it.</p>"
MENU = '<nav><ul><li><a href="/">Start</a></li></ul></nav>'
ODD_PAGES = {  # made-up pages, each around the same article
    "class of body": f'<body class="single no-sidebar">{MENU}<article>{ARTICLE}</article><footer>Imprint</footer></body>',
    "class of article": f'<article class="post comments-open">{ARTICLE}</article><div class="comments">First!</div>',
    "class of a plain element": f'<body>{MENU}<div class="post comments-open">{ARTICLE}<div class="share">Share</div></div></body>',
    "form around all": f"<form>{MENU}<article>{ARTICLE}</article></form>",
    "long comments": f'<div class="text">{ARTICLE}</div><div id="comments">{"<p>Nice!</p>" * 30}</div>',
    "closed drawing": f'<article><svg class="i"/>{ARTICLE}</article>',
    "unclosed drawing": f"<article>{ARTICLE}<svg><path></article><footer>Imprint</footer>",
    "markup in noscript": f"<article>{ARTICLE}<noscript><style>p{{}}</style>Please enable JS</noscript></article>",
    "markup in a script": f"<article><script>a = '</p><p>x'</script>{ARTICLE}</article>",
    "lone quote": f"<article><p title=it's></p>{ARTICLE}</article>",
}


def page_frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], "page_id long, url string, html string, host string, roots string")


def test_text_of_odd_pages(spark):
    rows = [(i, f"http://{i}.example", page) for i, page in enumerate(ODD_PAGES.values())]
    got = {r.page_id: r.text for r in page_text.extract_text(page_frame(spark, rows)).collect()}
    assert {name: got[i] for i, name in enumerate(ODD_PAGES)} == dict.fromkeys(ODD_PAGES, "Head\nSome long text of the story.\nAnd more of it.")
    assert page_text.extract_text(page_frame(spark, [])).collect() == []


def test_text_repeated_on_every_page_is_template(spark):
    notice = "<p>This site is read by many.</p>"
    rows = [(i, "http://a.example", f"<body><div class='s'><p>Story {i} {'x' * i}</p>{notice}</div></body>") for i in range(40)]
    copies = [(100 + i, "http://b.example", f"<body><div class='s'><p>One story</p>{notice}</div><!-- {i} --></body>") for i in range(40)]
    got = {r.page_id: r.text for r in page_text.extract_text(page_frame(spark, rows + copies)).collect()}
    assert all(got[i] == f"Story {i} {'x' * i}".strip() for i in range(40))
    # Copies of one article show nothing about the template.
    assert all(got[100 + i] == "One story\nThis site is read by many." for i in range(40))


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<form>", '<a b="', "<svg>", "<!-- ", "</div>", "<div><ul>"])
def test_unclosed_markup_takes_linear_time(piece):
    started = time.process_time()
    page_text.main_text(piece * 50_000, [])
    assert time.process_time() - started < 5
