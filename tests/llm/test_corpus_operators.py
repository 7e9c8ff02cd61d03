"""Each corpus operator on small invented tables, against a plain version of what it promises."""

import collections
import os
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import class_model, main_text, near_duplicates, packing, passage_dedup, quality_rules, site_quality, source_mix, top_products, toxicity
from shelfwise.llm.text import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_near_duplicates_are_linked_by_similarity(odd_docs, no_docs):
    rows = near_duplicates.near_duplicate_groups(odd_docs).collect()
    groups = collections.defaultdict(set)
    for r in rows:
        groups[r.component_id].add(r.doc_id)
    assert len(rows) == odd_docs.count()
    # one changed word of 60 touches 5 of 56 shingles: 51 / 61 is above 0.8
    assert groups[1] == {1, 2, 3}
    assert groups[4] == {4, 5}  # little but the passage that both hold
    assert all(len(g) == 1 for k, g in groups.items() if k not in (1, 4))
    assert {r.doc_id: r.n_shingles for r in rows if r.doc_id in (1, 6, 7, 8, 9)} == {1: 56, 6: 0, 7: 0, 8: 0, 9: 1}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_one_document_of_each_group_stays(odd_docs):
    kept = near_duplicates.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8, 9, 10]


def test_segments_agree_for_similar_sets():
    """Sets at the limit of similarity share a key that both keep, whatever their common keys are."""
    rng = np.random.default_rng(1)
    for size in (5, 9, 10, 40, 300):
        for _ in range(30):
            a = rng.integers(1, 1 << 62, size).astype(np.uint64)
            changed = int(size * 0.1) if size > 9 else 0
            b = np.concatenate([a[changed:], rng.integers(1, 1 << 62, changed).astype(np.uint64)])
            starts = near_duplicates.band_starts(size)
            band = int(np.searchsorted(starts, size, "right")) - 1
            whole, near, spare = near_duplicates.allot_segments(int(starts[band + 1]) - 1, 1000)
            keys = [near_duplicates.segment_keys(x, band, whole, near, spare) for x in (a, b)]
            equal = len(set(keys[0][0][: keys[0][1]]) & set(keys[1][0][: keys[1][1]]))
            assert equal > spare or set(keys[0][0][keys[0][1] :]) & set(keys[1][0][keys[1][1] :])


def test_repeated_passages_stay_in_the_first_document(odd_docs, no_docs):
    out = passage_dedup.without_repeats(odd_docs)
    assert out.columns == [*odd_docs.columns, "cut_words"]
    text = {r.doc_id: r.text for r in out.collect()}
    before = {r.doc_id: r.text for r in odd_docs.collect()}
    assert text[5] == "another start\nend two"
    assert text[2] == ""  # equal to document 1 but for the case
    unchanged = [1, 4, 6, 7, 8, 9, None]
    assert [text[i] for i in unchanged] == [before[i] for i in unchanged]
    assert len(text[10].split()) < 9100  # repeats itself every 9001 words
    assert passage_dedup.without_repeats(no_docs).count() == 0


def test_repeated_passages_inside_long_lines_are_cut_to_the_word(spark):
    # invented passages of 51 and 32 words, each amid other words of one long line
    passages = [[f"p{i}x{k}" for k in range(51 if i < 40 else 32)] for i in range(80)]
    around = {(i, j): [f"{side}{i}x{j}x{k}" for side in "ab" for k in range(30)] for i in range(80) for j in range(2)}
    rows = [(2 * i + j, " ".join(around[i, j][:30] + passages[i] + around[i, j][30:])) for i in range(80) for j in range(2)]
    # three short lines, and a passage that ends a line
    rows += [(200, "one\na b\nc d\ne f\ntwo"), (201, "three\na b\nc  D\ne f\nfour"), (202, f"five {' '.join(passages[0])}\nsix")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in passage_dedup.without_repeats(docs).collect()}
    expected = dict(rows) | {2 * i + 1: " ".join(around[i, 1]) for i in range(80)} | {201: "three\nfour", 202: "five\nsix"}
    assert text == expected


def test_passages_repeated_among_equal_ids_stay_once(spark):
    passages = {i: " ".join(f"{i}x{k}" for k in range(40)) for i in (7, None)}
    rows = [(i, f"begin{k} {passages[i]} end{k}") for i in passages for k in range(3)] + [(8, passages[7])] * 2 + [(9, "same row")] * 2
    out = passage_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i, passage in passages.items():
        texts = sorted(r.text for r in out if r.doc_id == i)
        assert sum(passage in t for t in texts) == 1
        assert [t.replace(f" {passage}", "") for t in texts] == [f"begin{k} end{k}" for k in range(3)]
    assert sorted(r.text for r in out if r.doc_id in (8, 9)) == ["", "", "same row", "same row"]


def test_changed_copies_lose_exactly_the_repeated_runs(spark):
    """Against a plain comparison of all runs of 32 words, on copies invented for the test."""
    rng = np.random.default_rng(3)
    rows, seen, expected = [], set(), {}
    base = [[f"{'longer' * (k % 4)}{i}x{k}" for k in range(400)] for i in range(3)] + [["again"] * 90, ["one", "Two", "three"] * 40]
    for i in range(60):
        words = list(base[i % len(base)])
        for k in rng.integers(0, len(words), i % 4):
            words[k] = f"new{i}x{k}"
        low = int(rng.integers(0, 40))
        words = words[low:] + (words[:50] if i % 7 == 0 else [])
        runs = [tuple(w.lower() for w in words[k : k + 32]) for k in range(len(words) - 31)]
        covered = {k + j for k, run in enumerate(runs) if run in seen or run in runs[:k] for j in range(32)}
        seen.update(runs)
        rows.append((i, " ".join(words)))
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in covered), len(covered))
    out = passage_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.cut_words) for r in out} == expected


def test_equal_copies_are_compared_in_few_parts():
    text = " ".join(f"word{k}" for k in range(5000))
    found = passage_dedup.Windows(next(blocks(pa.array([text]))), 32)
    every = np.ones(len(found.keys), bool)
    low, high, keys = found.parts(every, ~every)
    assert len(keys) < 5000 / 4
    assert low[0] == 0 and high[-1] == 5000 and (high[:-1] - low[1:] == 31).all()  # no run is left out
    assert len(found.parts(every, every)[2]) == 5000 - 31


def test_packing_keeps_every_token(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(odd_docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = collections.Counter()
    for doc in odd_docs.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = (len(ids) - 1) % 2048 + 1
        for piece, (low, high) in enumerate(zip([0, *range(first, len(ids), 2048)], range(first, len(ids) + 1, 2048), strict=True)):
            expected[doc.doc_id, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())] += 1
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack(no_docs, path).count() == 0


def test_stretches_give_the_ids_of_the_whole_text():
    import pyarrow as pa

    from shelfwise.llm.text import blocks

    parts = [" ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "word", "'s", "é", "à", "’", "漢字", "🙂", "12", ".", "<|endoftext|>"]
    rng = np.random.default_rng(5)
    texts = ["", None, " "] + ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(3000)]
    ids_of = packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), most_known=2000)
    for block in blocks(pa.array(texts), 1 << 12):
        ids, bounds = ids_of.of(block)
        for i in range(len(block)):
            whole = ids_of.tokenizer.encode(texts[block.first + i] or "", add_special_tokens=False).ids
            assert ids[bounds[i] : bounds[i + 1]].tolist() == whole


def test_plan_fills_gaps_exactly():
    counts = np.zeros(11, np.int64)
    counts[[7, 3, 6, 2, 4, 1]] = [1000, 1000, 5, 10, 3, 3]
    plan = packing.plan_sequences(counts)
    used = collections.Counter()
    for times, lengths in plan:
        assert sum(lengths) <= 10
        for n in lengths:
            used[n] += times
    assert used == {7: 1000, 3: 1000, 6: 5, 2: 10, 4: 3, 1: 3}
    assert sum(t for t, _ in plan) == -(-sum(i * n for i, n in enumerate(counts)) // 10)


def test_mix_comes_near_its_targets(spark, odd_docs, no_docs):
    docs = spark.range(600).selectExpr("id doc_id", "concat('s', id % 4) source", "repeat(concat('w', id, ' '), int(1 + id % 37)) text")
    rows = source_mix.document_copies(docs).collect()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 37 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    again = source_mix.document_copies(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    assert source_mix.document_copies(odd_docs).count() == odd_docs.count()
    assert source_mix.document_copies(no_docs).count() == 0


def test_site_quality_keeps_good_documents(spark, odd_docs, no_docs):
    good = [(i, " ".join(f"plain{(i * 7 + k) % 501}" for k in range(80)), "en", f"host{i % 3}") for i in range(200)]
    bad = [(200 + i, " ".join(f"{k}%%%$$$" for k in range(i, i + 60)), "en", f"host{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 260, 2)] + [(1, None)], "doc_id long, quality int")
    assert {r.doc_id for r in site_quality.score_documents(docs, labels).where("kept").collect()} == set(range(200))
    unlabelled = labels.limit(0)
    assert site_quality.score_documents(odd_docs, unlabelled).where("kept").count() == odd_docs.count()
    assert site_quality.score_documents(no_docs, labels).count() == 0


def test_rule_statistics_match_a_plain_count(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (4, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.judge_documents(odd_docs, labels).collect()}
    for doc in odd_docs.collect():
        words = WORD.findall(doc.text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
        r = got[doc.doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert quality_rules.judge_documents(no_docs, labels).count() == 0


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    # an invented page with unclosed and malformed markup
    page = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><header>Site name</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Title &amp; more</h1><p>First   paragraph<br>goes on with enough text to be one.<p>Short.
      <aside>See also</aside><form><p>Your mail</p></form><script>var t = "<p>";</script><p>Last &eacute;.</p></article>
      <section id="comments"><p>I liked this very much, it was a long and pleasant read.</p></section><![odd]><footer>Imprint</footer>"""
    expected = "Title & more\n\nFirst paragraph goes on with enough text to be one.\n\nShort.\n\nLast é."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "only text")], "page_id long, url string, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert rows == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0), 4: ("only text", 9)}


def test_main_text_keeps_parts_whose_names_only_contain_a_purpose():
    page = """<body><div class="widget"><article class="post has-sidebar"><h1>Medicine</h1><p>It helps most people who take it every day.</p>
      <section id="side-effects"><p>Some people get a headache in the first week.</p></section><h2 id="related-work">Related work</h2>
      <p class="navy">Others have studied this too.</p><h2 id="search">Search</h2><div class="ad">Buy now</div><p>The end.</p>
      <article class="comment"><p>I liked this very much.</p></article></article></div>
      <section id="comments"><article><p>A long and pleasant read, which I liked very much.</p></article></section></body>"""
    assert main_text.main_text(page).split("\n\n") == [
        "Medicine", "It helps most people who take it every day.", "Some people get a headache in the first week.", "Related work",
        "Others have studied this too.", "Search", "The end.",
    ]


def test_main_text_keeps_linked_blocks_inside_the_text():
    prose = "This paragraph is long enough to be told from menus and other short lines of a page."
    page = f"""<body><div><a href="/">Home</a></div><div><p>{prose}</p><h2><a href="#b">A linked heading</a></h2><p>{prose}</p>
      <ul><li><a href="/s">A source</a></ul><p>{prose}</p></div><div><a href="/x">Imprint</a></div></body>"""
    assert main_text.main_text(page).split("\n\n") == [prose, "A linked heading", prose, "A source", prose]


PROSE = "This paragraph is long enough to be told from menus and other short lines of a page."


@pytest.mark.parametrize(("page", "text"), [
    # invented pages: one form around everything, as some servers make them, with a form of its own
    (f"<body><form id=all><div class=nav><a href=/>Home</a></div><div><h1>Title</h1><p>{PROSE}<p>{PROSE}</div></form><form><label>Your mail</label></form>", ["Title", PROSE, PROSE]),
    (f"<form><article><h1>Title</h1><p>{PROSE}</article></form>", ["Title", PROSE]),
    # end tags left out
    (f"<article><p class=ad>Buy now<p>{PROSE}<ul><li class=promo>Cheap<li>One<li>Two</ul><p>End</article>", [PROSE, "One", "Two", "End"]),
    (f"<article><table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table><p>{PROSE}</article>", ["Cell", "Next", PROSE]),
    # a formula, without its source text
    ("<article><p>As <math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a=b</annotation></math> shows, both are equal.</article>", ["As a=b shows, both are equal."]),
    # the headline outside the article, and a teaser elsewhere
    (f"<main><h1>Title</h1><article><p>{PROSE}<p>{PROSE}</article><article>Read next</article></main><article><h2>Other news</h2><p>Short teaser.</article>", ["Title", PROSE, PROSE]),
    # no article or main element at all
    (f"<div><a href=/>Home</a><a href=/b>Blog</a></div><div><p>{PROSE}<p>{PROSE}</div><div><a href=/i>Imprint</a></div>", [PROSE, PROSE]),
])
def test_main_text_of_loosely_made_pages(page, text):
    assert main_text.main_text(page).split("\n\n") == text


def test_main_text_takes_time_in_proportion_to_the_page():
    def seconds(n: int) -> float:
        began = time.process_time()
        assert main_text.main_text("<article>" + "<p><b>word" * n).count("word") == n
        return time.process_time() - began

    assert seconds(40_000) < 12 * seconds(8_000)  # five times the page; 25 times if it grew with the square


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    # invented insults stand for toxic text
    rows = [(i, " ".join(f"w{(i * 31 + k * 7) % 997}" for k in range(40)) + (" you blockhead" if i % 5 == 0 else " hello")) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(301, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()}
    assert all((s >= 0.5) == (i % 5 == 0) for i, s in scores.items())
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs, labels)).count() == 0


def test_class_model_beats_single_words(spark, odd_docs, no_docs):
    # two invented languages with words of their own: the last word tells which ones follow
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 40, 60))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model, rest = class_model.fit_model(docs.where("doc_id < 200").select("text"))
    held_out = class_model.score_texts(docs.where("doc_id >= 200"), model, rest).collect()
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)
    scored = {r.doc_id: r for r in class_model.score_texts(odd_docs, model, rest).collect()}
    assert (scored[6].n_tokens, scored[6].n_known, scored[10].n_tokens) == (1, 1, 30_001)
    assert class_model.score_texts(no_docs, model, rest).count() == 0


def test_every_word_gets_a_class_from_its_own_neighbours(spark, monkeypatch):
    # 2000 invented words with one ending; those with an even number only stand before odd ones
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"{2 * w + k % 2}-same" for k, w in enumerate(rng.integers(0, 1000, 100)))) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for held in (class_model.HELD_WORDS, 300):
        monkeypatch.setattr(class_model, "HELD_WORDS", held)
        model, rest = class_model.fit_model(docs.where("doc_id < 450").select("text"))
        assert (rest.count() > 0) == (held == 300)
        found.append(class_model.score_texts(docs.where("doc_id >= 450"), model, rest).orderBy("doc_id").collect())
    # to know which half of the words comes next doubles each word's chance
    assert sum(r.score - r.base_score for r in found[0]) > 0.8 * np.log10(2) * sum(r.n_tokens for r in found[0])
    # wherever the classes of words are looked up, the scores are the same
    assert np.allclose([r[1:] for r in found[0]], [r[1:] for r in found[1]])


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, (rng.normal(size=8) * (1 + i % 5)).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(20)]  # ties
    odd = [(900, None), (950, [1.0, None] * 4), (1000, [float("nan")] * 8), (1050, [float("inf")] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in top_products.largest_products(table, "vec_id % 50 = 0").collect())
    x = np.floor(np.array([np.array(v, np.float32) for _, v in vectors], float) * 256)
    expected = []
    for q in range(0, 320, 50):
        scores = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)]
    assert got == sorted(expected)
    assert top_products.largest_products(table.limit(0), "vec_id % 50 = 0").count() == 0


def test_columns_of_the_input_may_bear_any_name(spark, odd_docs):
    names = ["prior", "kept", "quality", "covered", "cut_words", "copies", "row_key", "component_id"]
    docs = odd_docs.selectExpr("*", *[f"'mine' as {n}" for n in names])
    labels = spark.createDataFrame([(1, 1), (9, 0)], "doc_id long, quality int")
    scored = site_quality.score_documents(docs, labels)
    assert scored.columns == [*[c for c in docs.columns if c not in site_quality.RESULTS], *site_quality.RESULTS]
    kept = [site_quality.good_documents(docs, labels), near_duplicates.one_of_each_group(docs), source_mix.repeat_documents(docs)]
    for out in kept:
        assert out.columns == docs.columns and {r[n] for r in out.collect() for n in names} == {"mine"}
    cut = passage_dedup.without_repeats(docs)
    assert {r.covered for r in cut.collect()} == {"mine"} and {r.cut_words for r in cut.collect()} != {"mine"}
