"""The corpus pipeline on a small corpus made up here."""

import numpy as np
import pytest

import corpus_pipeline

SHARED = ("this passage of many words stands in several documents of the corpus without any change, so that "
          "only the first of them may keep it while every later one goes on with the rest of its own text ")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(random, words):
    letters = list("abcdefghijklmnoprstuvw")
    return " ".join("".join(random.choice(letters, random.integers(2, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts 0 to 59, then a copy, a near copy, two with a shared passage, poor ones and empty ones."""
    random = np.random.default_rng(8)
    texts = [_text(random, 150) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", SHARED + _text(random, 150), SHARED + _text(random, 150)]
    texts += ["### $$$ %%% " * 60] * 20 + ["", None]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 64), 0) for i in range(84)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_keep_good_texts_and_drop_the_rest(spark, corpus):
    docs = before = spark.read.parquet(f"{corpus}/documents.parquet")
    docs = corpus_pipeline.drop_poor_documents(spark, docs, corpus)
    assert docs.columns == before.columns
    assert {r.doc_id for r in docs.collect()} == set(range(64))
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert {r.doc_id for r in docs.collect()} == set(range(64)) - {60, 61}
    cleaned = corpus_pipeline.drop_repeated_passages(spark, docs, corpus)
    assert cleaned.schema.names == before.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert len(texts) == 62 and all(r.n_chars == len(r.text) for r in cleaned.collect())
    assert [i for i in texts if SHARED in texts[i]] == [62]
    assert all(texts[i] == given[i] for i in range(60))
    assert given[63].endswith(texts[63][-500:])
    mixed = corpus_pipeline.mix_sources(spark, cleaned, corpus)
    assert mixed.columns == before.columns
    assert all(texts[r.doc_id] == r.text for r in mixed.collect())


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, corpus, tmp_path, monkeypatch):
    calls, failing = [], [True]

    def counted(name, stage):
        def run(*args):
            calls.append(name)
            if name == "source mixing" and failing.pop():
                raise RuntimeError("stopped for the test")
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in stages])
    with pytest.raises(RuntimeError, match="stopped for the test"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    failing.append(False)
    packed = corpus_pipeline.run(spark, corpus, str(tmp_path))
    names = [name for name, _ in stages]
    assert calls == names[:4] + names[3:]
    assert packed.count() > 0
    assert corpus_pipeline.run(spark, corpus, str(tmp_path)).count() == packed.count()
    assert len(calls) == 6
