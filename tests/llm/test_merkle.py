"""Proofs of a dataset manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from paygrid.llm import merkle


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _climb(nodes):
    """Top digest of a list of digests, and the siblings each one meets."""
    met, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8: place // 8 * 8 + 8]
            met[i].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
            at[i] = place // 8
        nodes = [_digest("".join(nodes[i: i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], met


def _expected(rows):
    groups = {}
    for lang, doc_id, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(lang, []).append((doc_id, leaf))
    tops = {lang: _climb([leaf for _, leaf in own]) for lang, own in groups.items()}
    root, upper = _climb([top for top, _ in tops.values()])
    return sorted(
        (repr(lang), repr(doc_id), leaf, tops[lang][0], root, str(steps + upper[number]))
        for number, (lang, own) in enumerate(groups.items())
        for (doc_id, leaf), steps in zip(own, tops[lang][1]))


@pytest.mark.parametrize("sizes", [
    {None: 1, "de": 9, "en": 70, "fr": 8, "é": 1},
    {"en": 65},
    {"en": 1},
    {f"l{i:02}": 1 + i % 3 for i in range(70)},
    {},
])
def test_proofs_equal_a_tree_built_row_by_row(spark, sizes):
    rows = [(lang, i * 7 % 101, _digest(f"{lang}{i}")) for lang, n in sizes.items() for i in range(n)]
    if len(rows) > 5:  # a repeated row, one without id, one id twice
        rows += [rows[3], (rows[0][0], None, _digest("x")), (rows[4][0], rows[4][1], _digest("y"))]
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(3)
    proved = merkle.prove(frame, "lang", "doc_id").withColumn("again", merkle.fold(F.col("leaf"), F.col("steps")))
    got = proved.collect()
    assert all(r.again == r.root for r in got)
    found = sorted((repr(r.lang), repr(r.doc_id), r.leaf, r.subroot, r.root, str([tuple(s) for s in r.steps])) for r in got)
    assert found == (_expected(rows) if rows else [])


def test_leaf_digest_tells_null_empty_and_neighbouring_values_apart(spark):
    rows = [(1, "a", "é"), (1, "aé", ""), (1, "aé", None), (None, "-", None)]
    frame = spark.createDataFrame(rows, "a long, b string, c string")
    got = [r[0] for r in frame.select(merkle.leaf_digest([F.col(c) for c in "abc"])).collect()]
    assert got == [_digest(t) for t in ("1:11:a2:é", "1:13:aé0:", "1:13:aé-", "-1:--")]
