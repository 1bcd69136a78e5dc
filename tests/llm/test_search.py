"""Ranked search against scoring every document one by one."""

import math
import re
from collections import Counter

import numpy as np

from paygrid.llm import search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(CAPITALS) for t in TERM.findall(text or "")]


def _expected(docs, questions, k):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    held = [(doc_id, own) for doc_id, own in held if own]
    count, total = len(held), sum(sum(own.values()) for _, own in held)
    df = Counter(term for _, own in held for term in own)
    out = []
    for number, text in questions:
        scored = []
        for doc_id, own in held:
            m = 75 + 25 * sum(own.values()) * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in _terms(text) if own[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(number, rank, row[3], -row[0]) for rank, row in enumerate(sorted(scored, key=lambda r: r[:3])[:k], 1)]
    return sorted(out)


def _check(spark, docs, questions, k):
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(questions, "item_id long, text string")
    found = search.search(search.build_index(frame), asked, k)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == _expected(docs, questions, k)


def _texts(random, count):
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "tEn", "É") for b in ("ra", "su", "vi", "n,", "q.x")]
    odds = 1 / np.arange(1, len(words) + 1)
    return [" ".join(random.choice(words, random.integers(1, 200), p=odds / odds.sum())) for _ in range(count)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    random = np.random.default_rng(8)
    texts = _texts(random, 300)
    texts += [texts[5]] * 9 + [None, "", " .,; ", "kara " * 5000, "kara_losu`MIVI{9}", "日本語 Ünï"]
    docs = [(i * 7 % 1009, text) for i, text in enumerate(texts)] + [(None, texts[5]), (3, texts[5])]
    questions = [(i, " ".join(t.split()[:20])) for i, t in enumerate(texts[5:40:3])]
    questions += [(90, None), (91, ""), (92, "unknown words"), (93, "日本語 kara kara"), (94, texts[7])]
    _check(spark, docs, questions, 7)
    # Many small runs, strata cut into blocks, and several blocks of questions.
    monkeypatch.setattr(search, "RUN_POSTINGS", 500)
    monkeypatch.setattr(search, "MOST_CELLS", 60)
    monkeypatch.setattr(search, "MOST_QUESTIONS", 6)
    _check(spark, docs, questions, 7)


def test_search_in_empty_tables_finds_nothing(spark):
    _check(spark, [], [(1, "kara")], 5)
    _check(spark, [(1, None), (2, " ")], [(1, "kara")], 5)
    _check(spark, [(1, "kara")], [], 5)
