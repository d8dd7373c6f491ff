"""The text operators against brute force, exact round trips or known answers, on small made-up texts."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tablewright.llm import bpe, languages, licenses, pages, phrases, quality, repeats, shingles, toxicity, vectors
from tablewright.llm.notices import whole_texts
from tablewright.llm.storage import Scratch


def groups(nodes, links):
    own = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(own[a], own[b])
            changed |= own[a] != low or own[b] != low
            own[a] = own[b] = low
    return own


@pytest.mark.parametrize("n,percent", [(4, 85), (5, 80)])
def test_similarity_groups(corpus, n, percent):
    sets = {}
    for r in corpus.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = groups(sets, links)
    got = shingles.similarity_groups(corpus, n=n, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), want[d]) for d, s in sets.items()}
    assert len(set(want.values())) < len(want) - 4


def test_repeated_bytes(corpus):
    seen, want = set(), {}
    for r in sorted(corpus.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        hit = set()
        for k in range(len(data) - 99):
            hit.update(range(k, k + 100) if data[k:k + 100] in seen else ())
            seen.add(data[k:k + 100])
        want[r.doc_id] = (bytes(b for k, b in enumerate(data) if k not in hit), len(hit), sum(k - 1 not in hit for k in hit))
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in repeats.remove_repeats(corpus).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 2000
    assert {r.kept for r in repeats.remove_repeats(corpus, as_text=True).collect()} == {k.decode("utf-8", "ignore") for k, _, _ in want.values()}


def test_repeated_bytes_of_very_long_texts(spark, prose, monkeypatch):
    # The long text is cut into pieces, and the repeated passage lies across the border of two.
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", 5000)
    passage, long_ = prose(1, 60), prose(2, 9000)
    long_ = long_[:9900] + passage + long_[9900:] + passage
    rows = [(1, passage), (2, long_), (3, long_), (4, long_[7000:21000]), (5, None)]
    got = {r.doc_id: (bytes(r.kept).decode("utf-8", "ignore"), r.n_spans) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[3] == ("", 1) and got[4] == ("", 1) and got[1] == (passage, 0) and got[5] == ("", 0)
    assert got[2][1] == 2 and passage[20:-20] not in got[2][0] and abs(len(got[2][0]) - len(long_) + 2 * len(passage)) < 9


def test_phrases(spark, corpus, prose):
    # Made-up test items: a passage of a document, a short item, and ones that occur nowhere.
    items = [(1, re.sub("[a-z]+", lambda m: m[0].upper(), " ".join(prose(5, 4000).split()[700:730]))), (2, "one, two"), (3, prose(77, 30)), (4, None), (5, "?"), (6, prose(2, 40))]
    found = phrases.contamination(corpus, spark.createDataFrame(items, "item_id int, text string"))
    hits = defaultdict(set)
    for r in found.where("contaminated").collect():
        hits[r.items_sha256].add((r.doc_id, r.n_hit, r.n_items))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert hits == {digest("1"): {(43, 30, 1)}, digest("2"): {(22, 2, 1), (25, 2, 1)}, digest("6"): {(37, 40, 1), (40, 40, 1)}}
    assert found.count() == corpus.count()


def test_phrases_do_not_depend_on_blocks_or_copies_of_items(spark, corpus, prose):
    # Made-up test items, one of them in 50 copies.
    texts = [prose(2, 40), prose(5, 4000), "one two", *[prose(k, 60) for k in range(200, 230)]] + [prose(3, 50)] * 50
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    index = phrases.build_index(corpus).cache()
    whole, parts = (sorted(map(tuple, phrases.search(index, items, block_chars=n).collect())) for n in (10**9, 700))
    assert whole == parts and {r[1] for r in whole} >= {"0", "1", "2", "33", "82"}
    words = {r.doc_id: phrases.words(r.text) for r in corpus.collect()}
    covered = {(d, i, k) for d, i, first, end in whole for k in range(first, end)}
    want = set()
    for i, text in enumerate(texts):
        item = phrases.words(text)
        size = min(10, len(item))
        windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}
        want |= {(d, str(i), k + j) for d, own in words.items() for k in range(len(own) - size + 1) if tuple(own[k:k + size]) in windows for j in range(size)}
    assert covered == want


def test_near_phrases_allow_a_word_in_between(spark):
    index = phrases.build_index(spark.createDataFrame([(1, "a b c x d e f"), (2, "f e d c b a")], "doc_id int, text string"))
    item = spark.createDataFrame([(9, "a b c d e f")], "item_id int, text string")
    assert phrases.search(index, item).count() == 0
    assert [r.doc_id for r in phrases.search(index, item, slop=1).collect()] == [1]


def test_tokens_equal_the_tokenizers_library(spark, corpus):
    path = bpe.vocabulary_path()
    odd = ["a<|endoftext|><|endoftext|> b", "aaaaaaa" * 9, "  x\t\n ", "don't WE'LL", "日本語 🙂🙃", "é\x1c\x85\xa0٣"]
    df = corpus.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id bigint, text string"))
    vocabulary, library = bpe.load_vocabulary(path), Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_similar_vectors(spark):
    # Made-up vectors: equal ones, parallel ones, near ones, and ones that cannot be compared.
    nan = float("nan")
    rows = [(5, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [2.0, 0.0], 1), (4, [1.0, 0.1], 1), (1, [1.0, 0.0], 2), (6, [1.0, 0.0], None), (7, None, 1),
            (8, [0.0, 0.0], 1), (9, [nan, 1.0], 1), (10, [None, 1.0], 1), (11, [], 1), (12, [0.0, 1.0], 1), (13, [1.0, 0.3], 1), (14, [1.0, 0.0, 0.0], 1)]
    got = vectors.similar_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.n_links} == {5: (3, 2), 2: (3, 2), 3: (3, 2), 4: (4, 2), 13: (1, 2)}
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("size", [64, 384])
def test_similar_vectors_are_found_across_splits(spark, size):
    # Made-up vectors in all directions, every fifth with a neighbour at a cosine just above the limit.
    rng = np.random.default_rng(size)
    base = rng.standard_normal((5000, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.standard_normal((1000, size))
    aside -= (aside * base[::5]).sum(axis=1, keepdims=True) * base[::5]
    near = 0.982 * base[::5] + math.sqrt(1 - 0.982**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    every = np.concatenate([base, near])
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(every)), "embedding": every.tolist(), "label": 1})).repartition(4)
    want = int((every @ every.T >= 0.98).sum() - len(every))
    got = sum(r.n_links for r in vectors.similar_vectors(df).collect())
    assert 0.9 * want <= got <= want and want >= 2000
    keyed = df.selectExpr("vec_id as node", "embedding as vector", "1L as part")
    leaves = vectors.forest_leaves(keyed, Scratch(spark, "leaves"), 0.98)
    assert leaves.groupBy("leaf").count().agg({"count": "max"}).first()[0] < 4000


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><p>menu</nav><article><h1>T&eacute;a</h1><p>a<b>b</b>\n c<br>d<p class='ad'>buy<p>e<script>'<p>x'</script></article><footer>f</footer>", "Téa\nab c d\ne"),
    ("<main><p>text</p><div class='comments'><p>nice</p></div><form>mail</form><p>more</main><aside>s</aside>", "text\nmore"),
    ("<ul><li><a>one</a><li><a>two</a></ul><p>" + "long text " * 20 + "</p><p>" + "and more " * 20 + "</p><p hidden>no</p>", ("long text " * 20).strip() + "\n" + ("and more " * 20).strip()),
])
def test_main_text(page, text):
    assert pages.main_text(page) == text


def test_main_text_beside_announcing_articles():
    # Made-up page: the story stands in a plain element, and the articles only announce others.
    story = ["A day at the lake " * 9, "The boats came back " * 9, "Then it rained."]
    cards = "".join(f"<article><h3><a href='/{k}'>Another story {k}</a></h3><p>Read on.</p></article>" for k in range(4))
    page = f"<div>{''.join(f'<p>{p}</p>' for p in story)}</div><section>{cards}</section>"
    assert pages.main_text(page).split("\n") == [p.strip() for p in story]
    assert pages.main_text(f"<section>{cards}</section>").count("Read on.") == 4


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><article><p>{0}</p><p>{1}</p></article><div class='sidebar'><p>Tags</p></div></div>",
    "<div class='layout no-sidebar'><article><p>{0}</p><p>{1}</p></article></div>",
    "<div id='page-widget'><p>{0}</p><div class='ad'>Buy now</div><p>{1}</p><p class='share'>Tell a friend</p></div><div class='ad'>Sale</div>",
    "<article class='post no-sidebar'><p>{0}</p><p>{1}</p></article><div class='sidebar'><article><p>Popular</p></article></div>",
    "<article><p>{0}</p><p>{1}</p></article><div id='comments'><article><p>" + "I liked it. " * 40 + "</p></article></div>",
])
def test_main_text_in_wrappers_named_after_the_layout(page):
    story = [("The mill by the river " * 8).strip(), "It closed."]
    assert pages.main_text(page.format(*story)).split("\n") == story


@pytest.mark.parametrize("box", [
    "<div class='ad'><p>Buy</p><p>now</p><p>here</p></div>",
    "<ul>" + "<li><a href='/'>Another story</a></li>" * 4 + "</ul>",
    "<form><p>Name</p><p>Mail</p><p>Send</p></form>",
])
def test_main_text_goes_on_after_a_box(box):
    story = [("The mill by the river " * 8).strip(), "It closed.", "Nobody came."]
    links = "<ul>" + "<li><a href='/'>Imprint</a></li>" * 4 + "</ul>"
    page = f"<div><p>{story[0]}</p>{box}<p>{story[1]}</p><p>{story[2]}</p></div>{links}<div><p>Made by us</p></div>"
    assert pages.main_text(page).split("\n") == story


@pytest.mark.parametrize("part", [
    "<section class='comments-section'>{talk}</section>",
    "<div class='comment-list'>{talk}</div>",
    "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/s'>Sport</a></ul>",
    "<div>" + "<p><a href=https://example.org/1/>Another story</a></p>" * 8 + "</div>",
])
@pytest.mark.parametrize("page", ["<article><p>{0}</p><p>{1}</p>{2}</article>", "<body class='comments-open'><p>{0}</p><p>{1}</p>{2}</body>"])
def test_talk_and_lists_of_links_are_no_main_text(page, part):
    # Made-up pages whose readers write more than the author.
    story = [("The mill by the river " * 8).strip(), "It closed, <a href='/why'>as expected</a>."]
    talk = "".join(f"<p>I liked it, and so did my {k} friends.</p>" * 3 for k in range(9))
    assert pages.main_text(page.format(*story, part.format(talk=talk))).split("\n") == [story[0], "It closed, as expected."]


def test_windows_choose_the_text_of_an_article(monkeypatch):
    page = "<article><h1><a href='/'>Mill</a></h1><p>" + "By the river. " * 9 + "</p>" + "<p><a href='/'>More</a></p>" * 3 + "<p>It closed.</p></article>"
    assert pages.main_text(page).count("More") == 0 and pages.main_text(page).startswith("Mill\n") and pages.main_text(page).endswith("It closed.")
    monkeypatch.setattr(pages, "WINDOW_LINES", 100)
    assert pages.main_text(page).count("More") == 3


def test_toxicity_learns_which_words_matter(spark, prose):
    # Made-up training texts; the two marked words stand for abuse.
    texts = [prose(k, 60) for k in range(300)]
    labels = [k % 4 == 0 for k in range(300)]
    marked = [" ".join([*t.split()[:20], "blarghful", *t.split()[20:40], "snorkwitted", *t.split()[40:]]) if y else t for t, y in zip(texts, labels)]
    model = toxicity.train(marked, [int(y) for y in labels])
    new = [(1, prose(900, 60)), (2, prose(901, 30) + " blarghful " + prose(902, 30) + " snorkwitted"), (3, None), (4, "")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id int, text string"), model).collect()}
    assert got[2] > 0.7 > 0.3 > max(got[1], got[3], got[4]) and toxicity.train([], []).weights is not None


def test_toxicity_learns_rarer_words_and_phrases(prose):
    # Made-up training texts: one invented word of abuse is common, another rare, and a threat is made of ordinary words.
    ordinary = [prose(k, 60) + " we will find the way to you" for k in range(600)]
    add = lambda k: " blarghful" if k % 10 < 7 else " snorkwitted" if k % 10 == 7 else " find you we will"
    toxic = [prose(1000 + k, 60) + add(k) + " " + prose(2000 + k, 20) for k in range(300)]
    found = toxicity.toxic_phrases(toxic, ordinary, toxicity.spread(ordinary))
    assert {b"blarghful", b"snorkwitted", b"find you we will"} <= set(found)
    model = toxicity.train(ordinary + toxic, [0] * 600 + [1] * 300)
    new = [prose(5000, 60)] + [prose(5001 + k, 60) + add(k) + " " + prose(6000, 20) for k in (0, 7, 8)]
    scores = toxicity.probability(toxicity.evidence(new, model), model.weights)
    assert min(scores[1:]) > 0.5 > scores[0]


def test_languages_of_mixed_text(spark):
    english = "the house and the garden with their water where children were playing this morning before lunch " * 9
    german = "das haus und der garten mit wasser wo die kinder heute morgen vor dem mittagessen spielten " * 9
    greek = "το σπίτι και ο κήπος με το νερό όπου έπαιζαν τα παιδιά " * 9
    model = languages.train([english, german, greek], ["en", "de", "el"])
    rows = [(1, english[:95]), (2, german[:88] * 2 + english[:95]), (3, "παιδιά νερό"), (4, None), (5, "12 !")]
    got = {r.doc_id: (r.lang_pred, [s.lang for s in r.spans]) for r in languages.identify_languages(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert got == {1: ("en", ["en"]), 2: ("de", ["de", "en"]), 3: ("el", ["el"]), 4: ("und", []), 5: ("und", [])}


def test_grades_are_ordered(spark, prose):
    # Made-up ratings: the more marks between the words, the lower the grade.
    text = lambda k, grade: "".join(w + (" " if j % 4 < grade + 1 else " ## ") for j, w in enumerate(prose(k, 80).split()))
    model = quality.train([text(k, k % 4) for k in range(200)], [k % 4 for k in range(200)])
    assert len(model.thresholds) == 3 and sorted(model.thresholds) == list(model.thresholds)
    rows = [(g, text(900 + g, g)) for g in range(4)] + [(9, None)]
    got = {r.doc_id: r for r in quality.grade_documents(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    expected = [got[g].expected_grade for g in range(4)]
    assert expected == sorted(expected) and expected[3] - expected[0] > 1.5 and got[3].top_probability > got[0].top_probability


def test_licenses(spark, prose):
    rows = [(1, prose(1, 80) + " Released under the MIT License. All rights reserved. " + prose(2, 90)), (2, "this work is LICENSED under the GNU General Public License, version 3!"), (3, prose(3, 200)), (4, None)]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {1: ["MIT", "all-rights-reserved"], 2: ["GPL-3.0"], 3: [], 4: []}


def test_licenses_of_whole_texts_and_usual_notices(spark, prose):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    want = {
        "This project is licensed under the MIT License": "MIT", gnu.format("Affero "): "AGPL-3.0", gnu.format("Lesser "): "LGPL-3.0", gnu.format(""): "GPL-3.0",
        "Photos are available under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Text under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": "CC-BY-NC-SA-3.0",
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: BSD-3-Clause": "BSD", "SPDX-License-Identifier: ISC": "ISC", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Licensed under MIT": "MIT", "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0", "made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
        # A notice with a changed word.
        gnu.format("").replace("redistribute", "share"): "GPL-3.0",
        "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "Released under the ISC license.": "ISC", **{text: name for name, (text,) in whole_texts().items()},
    }
    rows = [(k, f"{prose(k, 30)} {text} {prose(k + 99, 30)}") for k, text in enumerate(want)]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {k: [name] for k, name in enumerate(want.values())}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert shingles.similarity_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert phrases.contamination(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>, label int")).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train([], [])).count() == 0
    assert licenses.scan_licenses(none).count() == 0
