"""Passages, their attention and the classifier trained on made-up documents."""

import numpy as np
import pyarrow as pa

from paygrid.llm import passages
from paygrid.llm.learning import sigmoid
from paygrid.llm.texts import chunks


def test_passages_cover_all_words_evenly():
    texts = ["", "one", "w " * 64, "w " * 65, None, " \n ", "w " * 1000]
    (chunk,) = chunks(pa.array(texts))
    firsts, offsets = passages.cut(chunk)
    assert np.diff(offsets).tolist() == [1, 1, 1, 2, 1, 1, 16]
    sizes = np.diff(firsts)
    assert np.add.reduceat(sizes, offsets[:-1]).tolist() == [0, 1, 64, 65, 0, 0, 1000]
    assert set(sizes[offsets[6]:]) == {62, 63}
    rows = passages.features(chunk, firsts)
    assert np.array_equal(rows[5:], passages.features(chunk, firsts[5:]))
    assert not rows[0].any() and rows[1].any()


def test_gradients_equal_small_differences():
    random = np.random.default_rng(2)
    rows, offsets = random.standard_normal((9, 5)), np.array([0, 1, 4, 9])
    labels, importance = np.array([1.0, 0.0, 1.0]), np.array([0.2, 0.5, 0.3])
    model = passages.new_model(5, 4, 3)
    for name in model.TRAINED:
        setattr(model, name, getattr(model, name).astype(float))

    def loss():
        p = sigmoid(model.judge(model.encode(rows), offsets))
        return -(importance * np.log(np.where(labels > 0, p, 1 - p))).sum()

    for name, gradient in model.gradients(rows, offsets, labels, importance).items():
        weights = getattr(model, name)
        for at in np.ndindex(weights.shape):
            kept = weights[at]
            weights[at] = kept + 1e-5
            above = loss()
            weights[at] = kept - 1e-5
            assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-6, name
            weights[at] = kept


def test_documents_not_learned_from_are_told_apart(spark):
    random = np.random.default_rng(4)
    words = ["".join(random.choice(list("aeiourstlnm"), 5)) for _ in range(300)]
    rows = []
    for i in range(240):
        text = random.choice(words, random.integers(30, 600)).tolist()
        if i % 3 == 0:  # poor documents, some of them only in one place
            at = random.integers(0, len(text) - 25)
            text[at: at + 25] = [f"{w}###" for w in text[at: at + 25]]
        rows.append((i, " ".join(text), 0.5))
    rows += [(1000, None, 0.1), (1001, "", 0.1), (None, "word " * 20000, 0.1), (5, rows[5][1], 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame(
        [(i, int(i % 3 > 0)) for i in range(240)] + [(7, None), (None, 0)], "doc_id long, quality int")
    model = passages.train(docs.where("doc_id % 2 = 0"), labels)
    found = passages.score(docs, model).collect()
    assert len(found) == len(rows)
    tested = [r for r in found if r.doc_id is not None and r.doc_id % 2 and r.doc_id < 240]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in tested) >= 0.9 * len(tested)
    score = {r.doc_id: r.score for r in found}
    assert score[1000] == score[1001] and all(0 <= s <= 1 for s in score.values())


def test_without_both_classes_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = passages.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r.score for r in passages.score(docs, model).collect()} == {0.5}
    assert passages.score(docs.limit(0), model).count() == 0
