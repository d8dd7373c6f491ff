"""Ranked documents against scores of every document, computed one by one."""

import math
import re
from collections import Counter

import numpy as np

from tablewright.llm import lexical


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def every_score(documents, items, k=10):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    docs = [(doc_id, counts, sum(counts.values())) for doc_id, counts in docs if counts]
    total, df, out = sum(n for *_, n in docs), Counter(t for _, counts, _ in docs for t in counts), []
    for item_id, text in items:
        scores = []
        for doc_id, counts, n in docs:
            length = 10 + 90 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length)) for t in set(terms(text)) if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def ranked(spark, documents, items, **options):
    found = lexical.rank_documents(spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3), spark.createDataFrame(items, "item_id int, text string"), **options)
    return sorted(tuple(r) for r in found.collect())


def test_ranks_equal_brute_force(spark, corpus, prose, monkeypatch):
    documents = [(r.doc_id, r.text) for r in corpus.collect()]
    documents += [(None, prose(6, 30)), *((500 + k, prose(k % 70, 40 + k % 9)) for k in range(600)), *((2000 + k, "Same, same words") for k in range(30))]
    items = [(1, prose(5, 30)), (2, "ONE two!"), (3, prose(77, 30)), (4, None), (5, "?"), (6, prose(2, 40)), (7, "same"), (8, prose(6, 30)), (9, prose(6, 30)), (10, "é_" * 3)]
    want = sorted(every_score(documents, items))
    assert ranked(spark, documents, items) == want and len(want) > 60
    # Small buckets and blocks, so that searches go on over several of them.
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 150)
    assert ranked(spark, documents, items, k=3) == sorted(every_score(documents, items, 3))


def test_short_vectors_are_skipped(prose):
    texts = [(prose(k, 60) if k % 3 == 0 else prose(k, 3)) if k % 50 else prose(1, 60) for k in range(3000)]
    number, rows = {}, []
    for k, text in enumerate(texts):
        for term, times in Counter(terms(text)).items():
            rows.append((k, number.setdefault(term, len(number)), times))
    row, term, times = np.array(rows).T
    n = np.bincount(row, times)
    impacts = lexical.Impacts(len(texts), int(n.sum()), np.bincount(term)).of(term, times, n[row].astype(int))
    length = np.sqrt(np.bincount(row, impacts.astype(float) ** 2))
    order = np.argsort(-length)
    item = np.unique(term[row == 0])
    search = lexical.Search([item], 10)
    for at in range(0, len(texts), 250):
        own = order[at:at + 250]
        place = np.full(len(texts), -1)
        place[own] = np.arange(len(own))
        inside = np.flatnonzero(place[row] >= 0)
        inside = inside[np.argsort(place[row[inside]], kind="stable")]
        search.add(own, place[row[inside]], term[inside], impacts[inside], length[own[0]])
    scores = np.bincount(row[np.isin(term, item)], impacts[np.isin(term, item)], len(texts)).astype(int)
    want = sorted((-score, k) for k, score in enumerate(scores.tolist()))[:10]
    assert list(zip((-search.best[0][1]).tolist(), search.best[0][0].tolist())) == want
    assert search.scored < len(texts) / 2


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == [] and ranked(spark, [(1, "a")], []) == []
