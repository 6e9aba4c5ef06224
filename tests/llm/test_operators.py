"""The corpus operators against plain Python answers on small, odd inputs.

All texts, pages and vectors here are made up for the tests.
"""

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelgate.llm import (binary_search, language_id, line_quality, ngram_join, packing, page_text, source_mixing,
                           substring_dedup, url_filter, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, id string, key int, size int"
WORD = re.compile("[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def document_rows():
    """Copies, near copies, shared passages, nulls, blanks, one very long text and ties."""
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") * pick.randint(1, 3) + str(pick.randint(0, 99))
                              for _ in range(n))
    base, passage = text(120), text(30)
    near = base.split(" ")
    texts = [base, base, base.upper(), base + "\n", None, "", " \t\n", "one", "One", "one two three four",
             passage, text(40) + " " + passage + "\n" + text(5), passage + " " + passage, text(9000), "\u00a0x\u2003y z"]
    for edits in range(1, 12):
        near[edits * 10] = f"changed{edits}"
        texts.append(" ".join(near))
    return [(i, t, "xx", ["a", "b", None][i % 3], "clash", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(document_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_sets_match_brute_force(documents, empty):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    sets = {}
    for i, t, *_ in document_rows():
        w = words(lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_sets(documents).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert ngram_join.similar_sets(empty).count() == 0


def test_similar_sets_in_many_blocks_are_the_same(documents):
    whole, cut = (sorted(ngram_join.similar_sets(documents, block_grams=n).collect()) for n in (10 ** 6, 200))
    assert whole == cut
    assert whole == sorted(ngram_join.similar_sets(documents, block_sets=2).collect())


def test_many_short_near_copies_are_compared_in_little_memory():
    pick = np.random.default_rng(1)
    template = np.arange(50, dtype=np.uint64)
    sets = [np.concatenate([template, pick.integers(100, 1 << 60, 6, np.uint64)]) for _ in range(20_000)]
    sets += [pick.integers(1 << 61, 1 << 62, 56, np.uint64) for _ in range(5)]
    tracemalloc.start()
    root = ngram_join._roots(np.concatenate(sets), np.full(len(sets), 56), 80)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert root.tolist() == [0] * 20_000 + list(range(20_000, 20_005))
    assert most < 300e6


def test_remove_repeats_matches_brute_force(documents, empty):
    seen, want = set(), {}
    for i, t, *_ in document_rows():
        w = words(t)
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(w), sum(gone), [x for x, g in zip(w, gone) if not g])
    found = substring_dedup.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in found} == want
    texts = {i: t for i, t, *_ in document_rows()}
    assert all(r.text == (texts[r.doc_id] or "") for r in found if not r.n_removed)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_mix_meets_targets_and_texts_agree(documents, empty):
    rows = source_mixing.mix_sources(documents).collect()
    sizes = {i: len(words(t)) for i, t, *_ in document_rows()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_target = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(target - taken) <= source_mixing.BLOCK_WORDS for target, taken in by_target.items())
    assert sum(by_target) == pytest.approx(sum(sizes.values()))
    mixed = source_mixing.mixed_texts(documents)
    taken = {}
    for r in mixed.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(words(r.text))
    assert mixed.columns == documents.columns and taken == {r.doc_id: r.taken for r in rows if r.taken}
    assert source_mixing.mix_sources(empty).count() == 0


def test_packing_places_every_word_once_without_conflict(documents, empty):
    rows = packing.pack_documents(documents, capacity=100).collect()
    source = {r[0]: r[3] for r in document_rows()}
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.first_word, r.n_words))
        sequences.setdefault(r.sequence, []).append((r.offset, r.n_words, source[r.doc_id]))
    for i, t, *_ in document_rows():
        at = 0
        for first, n in sorted(pieces.get(i, [])):
            assert first == at
            at += n
        assert at == len(words(t))
    for content in sequences.values():
        at = 0
        for offset, n, _ in sorted(content, key=lambda c: c[0]):
            assert offset == at
            at += n
        assert at <= 100 and len({c[2] for c in content}) == len(content)
    assert packing.pack_documents(empty).count() == 0


def test_packing_keeps_near_copies_of_other_sources_apart(spark):
    pick = random.Random(2)
    rows = []
    for i in range(40):
        text = [str(pick.random()) for _ in range(60)]
        rows.append((2 * i, " ".join(text), "a"))
        text[30] = "changed"
        rows.append((2 * i + 1, " ".join(text), "b"))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = {r.doc_id: r.sequence for r in packing.pack_documents(table, capacity=130).collect()}
    assert len(placed) == 80 and all(placed[2 * i] != placed[2 * i + 1] for i in range(40))


def vector_rows():
    pick = random.Random(3)
    same = [pick.gauss(0, 1) for _ in range(16)]
    rows = [(i, [pick.gauss(0, 1) for _ in range(16)], "clash") for i in range(300)]
    rows += [(i, same, "clash") for i in range(300, 420)]
    return rows + [(500, None, "x"), (510, [0.0] * 16, "x"), (520, [float("nan")] + [1.0] * 15, "x"),
                   (530, [None] + [1.0] * 15, "x"), (7, rows[7][1], "clash")]


def test_nearest_vectors_and_codes(spark):
    table = spark.createDataFrame(vector_rows(), "vec_id long, embedding array<double>, value string").repartition(4)
    usable = {i: v for i, v, _ in vector_rows() if i < 500}
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in (i for i in usable if i % 10 == 0):
        near = sorted((sum((a - b) ** 2 for a, b in zip(usable[q], v)) ** 0.5, i) for i, v in usable.items() if i != q)[:5]
        got = sorted(found.pop(q))
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in near} & {g[1] for g in got})
    assert not found and hits >= 0.9 * 5 * 42
    codes = binary_search.sign_codes(table.filter("vec_id < 500"))
    bits = {i: [x > 0 for x in v] for i, v in usable.items()}
    got = {(r.query_id, r["rank"]): (r.score, r.vec_id)
           for r in binary_search.nearest_codes(codes, F.col("vec_id") % 20 == 0, k=5).collect()}
    for q in (i for i in usable if i % 20 == 0):
        near = sorted((sum(a != b for a, b in zip(bits[q], v)), i) for i, v in bits.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == near
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_url_rules_and_odd_urls(spark):
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("good.net/en/", "allow")]
    urls = ["http://A.Good.net/en/1?x", "http://good.net/fr/", "http://notgood.net/en/", "http://x.org", None, "net/",
            "http://x.net#a/en/", "http://x.org/a://good.net/en/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_filter.judge_urls(table, rules).collect())
    assert [(r.host, r.path, r.rule) for r in rows] == [
        ("a.good.net", "/en/1", "good.net/en/"), ("good.net", "/fr/", "net/"), ("notgood.net", "/en/", "net/"),
        ("x.org", "", None), ("", "", None), ("", "", None), ("x.net", "", None), ("x.org", "/a://good.net/en/", None)]
    assert [r.verdict for r in rows[:3]] == ["allow", "block", "block"] and {r.verdict for r in rows} <= {"allow", "block"}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def main_text(html):
    page = page_text.Page(html)
    return page_text.text_at(page, page_text.best_path(page)[0])


ARTICLE = "<h1>Head</h1><p>It is a long story.</p><p>And it ends.</p>"
ARTICLE_TEXT = "Head\n\nIt is a long story.\n\nAnd it ends."


@pytest.mark.parametrize("page", [
    f'<html><head><title>T</title></head><body class="home no-sidebar"><nav>menu</nav><article>{ARTICLE}</article></body></html>',
    f'<body><nav>menu</nav><div class="content with-sidebar">{ARTICLE}</div><div class="left-sidebar">else</div></body>',
    f"<html><head><meta charset=utf-8><title>T</title><body><article>{ARTICLE}</article>",
    f"<body><p title=it's>Lead</p><article>{ARTICLE}</article><footer>don't</footer>".replace("<p title=it's>Lead</p>", "<b title=it's></b>"),
    f'<body><form action="?a>b"><div>{ARTICLE}</div><nav>menu</nav></form>',
    f"<body><main>{ARTICLE}</main><section id=comments class='comment-list'><article>{'Nonsense! ' * 30}</article></section>",
    f"<article>{ARTICLE.replace('long', '<button>x</button><script>if (a < b) c = 1</script>long')}</article><script>never closed",
    f"<!--> <!-- <article> --><article>{ARTICLE}<button></article>",
], ids=["layout class of body", "layout class of content", "no end of head", "apostrophe in a value", "form around the page",
        "long comments", "elements inside a paragraph", "odd comments and an open button"])
def test_main_text_of_untidy_pages(page):
    assert main_text(page) == ARTICLE_TEXT


def test_a_section_about_an_aside_word_stays():
    page = f'<article>{ARTICLE}<section id="share-prices"><p>They fell.</p></section><div class="share-buttons">Tell all</div></article>'
    assert main_text(page) == ARTICLE_TEXT + "\n\nThey fell."


def test_deeply_nested_pages_take_memory_in_proportion():
    most = []
    for depth in (4_000, 40_000):
        tracemalloc.start()
        assert main_text("<div class=a>" * depth + "deep" + "</div>" * depth + "</p></div>" * depth) == "deep"
        most.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert most[1] < 15 * most[0] and most[1] < 100 * len("<div class=a>") * 40_000


def test_page_texts_of_odd_tables(spark, empty):
    rows = [(1, "http://a/1", f"<article>{ARTICLE}</article>", "x", 1)] * 2 + [(None, None, None, "y", 2)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, path string, id int")
    found = sorted(map(tuple, page_text.extract_pages(table).collect()), key=repr)
    assert found == [(1, "http://a/1", ARTICLE_TEXT)] * 2 + [(None, None, "")]
    assert page_text.extract_pages(table.limit(0)).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>T</title></head><body><nav>menu</nav><div class='ad-box'>buy</div><article><h1>Head</h1>"
            "<p>One &amp; two<br>lines  here <b>bold</b><p>Next<script>x('</p>')</script></article>"
            "<div id=comments><p>me too</p></div><footer>end</footer>")
    table = spark.createDataFrame([(1, "http://a/1", page), (2, "http://a/2", None), (3, None, "plain"), (4, "http://a/4", "")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract_pages(table).collect()} == {
        1: "Head\n\nOne & two lines here bold\n\nNext", 2: "", 3: "plain", 4: ""}


@pytest.mark.parametrize("outer", ["article", "main", "div class=post"])
def test_page_text_keeps_title_and_introduction_around_nested_sections(outer):
    page = (f"<body><nav>menu</nav><{outer}><div class=top><h1>Head</h1></div><p>Intro</p>"
            f"<section><p>{'long ' * 99}</p></section><section><div><p>{'more ' * 99}</p></div></section></{outer.split()[0]}>"
            "<footer>end</footer></body>")
    text = main_text(page)
    assert text.split("\n\n") == ["Head", "Intro", ("long " * 99).strip(), ("more " * 99).strip()]


def test_languages_and_quality_on_held_out_rows(spark):
    pick = random.Random(1)
    speak = lambda sounds, n: " ".join("".join(pick.choices(sounds, k=3)) for _ in range(n))
    sounds = {"aa": ["ba", "do", "ki"], "bb": ["ru", "èm", "sol"]}
    rows = [(i, speak(sounds[lang], 30), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(docs, F.col("doc_id") < 100).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:200]) and {got[900], got[901], got[902]} == {"und"}
    assert language_id.identify(docs, F.lit(False)).filter("lang_pred <> 'und'").count() == 0
    texts = [(i, "\n".join(speak(sounds["aa"], 8) + (" ### $$$ %%%" if i % 2 else ".") for _ in range(4))) for i in range(200)]
    docs = spark.createDataFrame(texts + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality")
    scores = {r.doc_id: r.score for r in line_quality.document_quality(docs, labels, F.col("doc_id") < 100).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(200)) and scores[900] == scores[901] == 0.5


def test_quality_of_texts_without_words_is_learned(spark):
    texts = [(i, "word after word.\n" * (1 + i % 3) if i % 2 else "### $$$ %%%") for i in range(60)]
    texts += [(i, [None, "", " \n "][i % 3]) for i in range(100, 112)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for good in (0, 1):
        labels = docs.selectExpr("doc_id", f"if(doc_id < 100, cast(doc_id % 2 as int), {good}) as quality")
        scores = {r.doc_id: r.score for r in line_quality.document_quality(docs, labels, F.col("doc_id") < 110).collect()}
        assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(60))
        assert all(abs(scores[i] - good) < 0.1 for i in range(100, 112))


def test_lines_to_learn_from_are_bounded_and_spread():
    owner = np.repeat([0, 2, 3], [10, 100_000, 256])
    kept = line_quality.spread_segments(owner, 256)
    assert [int(kept[owner == i].sum()) for i in (0, 2, 3)] == [10, 256, 256]
    assert np.flatnonzero(kept[owner == 2])[-1] > 70_000


def test_line_marginals_equal_those_of_all_labellings():
    pick = np.random.default_rng(3)
    x, chain = pick.normal(size=(7, 2)), np.array([0, 0, 0, 0, 1, 2, 2])
    model = line_quality.LineModel(pick.normal(size=2), pick.normal(size=(2, 2)))
    good, pairs = line_quality.chances(model, x, chain)
    want, want_pairs, total = np.zeros(7), np.zeros((2, 2)), 0.0
    for labels in itertools.product((0, 1), repeat=7):
        inner = [(a, b) for i, (a, b) in enumerate(zip(labels, labels[1:])) if chain[i] == chain[i + 1]]
        weight = np.exp(np.array(labels) @ (x @ model.weights) + sum(model.pairs[p] for p in inner))
        total += weight
        want += weight * np.array(labels)
        for p in inner:
            want_pairs[p] += weight
    assert np.allclose(good, want / total) and np.allclose(pairs, want_pairs / total)
