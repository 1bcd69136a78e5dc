"""Corpus operators against brute force on small documents made up here."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paygrid.llm import fingerprints, language_model, mixing, packing, page_text, quality, repeats, simhash
from paygrid.llm import token_counts, toxicity
from paygrid.llm.training_pages import labelled_page

SCHEMA = "doc_id long, text string, source string, score double, row int"
SHARED = "one passage that several documents share, word for word, " * 4


def _texts():
    random = np.random.default_rng(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ten", "é") for b in ("ra", "su", "vi", "n,", "q.")]
    texts = [" ".join(random.choice(words, random.integers(1, 300))) for _ in range(40)]
    texts += [texts[3], texts[3] + " more", "ab " + SHARED + texts[5], SHARED, "x" * 400, "tab\there\n\nnew  line "]
    return [*texts, None, "", " \n ", "a<|endoftext|> b", "日本語 текст   end's", "word " * 3000]


@pytest.fixture(scope="module")
def rows():
    # Extra columns carry names that the operators use themselves.
    return [(i * 3, text, None if i % 7 == 0 else f"s{i % 3}", 0.5, i) for i, text in enumerate(_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizer(docs, rows):
    path = _tokenizer("byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(exact.encode(t or "").ids)) for i, t, *_ in rows}


def test_packing_keeps_every_token_and_fills_sequences_without_gaps(docs, rows):
    path = _tokenizer("word_bpe_49k.json")
    exact = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, capacity=256, keep_ids=True).collect()
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= -(-sum(sequences.values()) // 256) + 1


def test_repeats_equal_brute_force(docs, rows):
    _check_repeats(docs, [(doc_id, text) for doc_id, text, *_ in rows])


def _check_repeats(docs, rows):
    got = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeats.measure_repeats(docs).collect()}
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i: i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i: i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id] == (len(gone), hashlib.sha256(kept).hexdigest()), doc_id


def test_passage_of_very_many_documents_is_spread(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_CELLS", 20)
    random = np.random.default_rng(3)
    ends = [" ".join(map(str, random.integers(0, 4, 60))) for _ in range(600)]
    texts = [(i, ends[i] + SHARED + ends[-i // 2]) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    _check_repeats(docs, texts)
    cells = docs.mapInArrow(repeats._spread_cells, repeats.CELL)
    assert cells.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 6  # two of each batch
    pieces = repeats._pieces(docs, repeats._sifted_cells(docs).where("not repeats"))
    assert pieces.groupBy("anchor").count().agg(F.max("count")).first()[0] <= 20


def test_rows_that_share_a_doc_id_do_not_repeat_each_other(spark):
    text = " ".join(f"word{i * i}" for i in range(200))
    twice = [(1, text), (1, text), (2, "other " + text[:500] + "| end")]
    for parts in (1, 3):  # within a batch, and across batches
        docs = spark.createDataFrame(twice, "doc_id long, text string").repartition(parts)
        got = sorted((r.doc_id, r.n_removed) for r in repeats.measure_repeats(docs).collect())
        assert got == [(1, 0), (1, 0), (2, 500)]


def test_near_groups_equal_brute_force(docs, rows):
    marks = {i: simhash.fingerprint((t or "").encode()) for i, t, *_ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_groups(docs).collect()}
    assert got == {i: (f"{marks[i]:016x}", group[i]) for i in marks}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_groups_keep_to_a_smaller_distance(spark):
    text = " ".join(f"word{i * i}" for i in range(300))
    mark = simhash.fingerprint(text.encode())
    other = next(t for t in (f"{text} end{i}" for i in range(1000))
                 if (simhash.fingerprint(t.encode()) ^ mark).bit_count() in (2, 3))
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id long, text string")
    assert [simhash.keep_one(docs, most_bits=n).count() for n in (1, 3)] == [2, 1]


def test_anchors_meet_for_every_pair_within_reach():
    random = np.random.default_rng(1)
    for _ in range(300):
        mark = int(random.integers(0, 1 << 63))
        other = mark
        for bit in random.choice(64, random.integers(0, 4), replace=False):
            other ^= 1 << int(bit)
        _, one, home = simhash.anchors(np.array([mark], dtype=np.uint64))
        assert set(one[home]) & set(simhash.anchors(np.array([other], dtype=np.uint64))[1])


def test_fingerprints_take_the_next_lower_document(docs, rows):
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, parts=4).collect()}
    assert len(got) == len(rows)
    for place, (doc_id, text, *_) in enumerate(rows):
        edited = fingerprints.splice(text or "", rows[place - 1][1] or "")
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[rows[3][0]].fingerprint == got[rows[40][0]].fingerprint


def test_mixing_meets_targets_and_repeats_itself(docs):
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    drawn = [[(r.row.doc_id, len(r.copies)) for r in mixing.mix(sized, block_words=500).orderBy("row.doc_id").collect()]
             for _ in range(2)]
    assert drawn[0] == drawn[1] and max(n for _, n in drawn[0]) <= 2
    sources = {}
    for r in mixing.mix(sized).collect():
        sources.setdefault(r.row.source, []).append(r)
    for own in sources.values():
        whole, rest = divmod(own[0].target, own[0].source_size)
        reachable = {0}  # what whole documents can add up to
        for r in own:
            reachable |= {total + r.size for total in reachable}
        best = min(abs(total - rest) for total in reachable)
        taken = sum(r.size * len(r.copies) for r in own)
        assert abs(taken - own[0].target) <= best + 10, (whole, rest)


def test_base_likelihood_and_its_counts_are_exact(docs, rows):
    counts = Counter(w for _, t, *_ in rows for w in [*_lowered(t), "end of text"])
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.train(docs)
    for r in language_model.score(docs, model).collect():
        words = [*_lowered(next(t for i, t, *_ in rows if i == r.doc_id)), "end of text"]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), len(words))
        assert r.base_score == pytest.approx(base)
    assert np.allclose((10 ** model.table).sum(axis=1), 1)


def _lowered(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def test_quality_measures_equal_brute_force(docs, rows):
    model = quality.QualityModel(np.zeros(quality.WIDTH), 0.0, 40.0)
    got = {r.doc_id: r for r in quality.judge_quality(docs, model).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_toxicity_is_learned_from_few_confirmed_documents(spark):
    # "grolm" is a made-up insult; half of the toxic documents are unlabelled.
    random = np.random.default_rng(2)
    plain = [" ".join(f"w{n}" for n in random.choice(["ab", "cd", "efg", "hij", "klm"], 30)) for _ in range(300)]
    texts = [(i, t + (" Grolmen" if i % 10 == 0 else "")) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(150)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels, F.lit(True))
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert got == {i: int(i % 10 == 0) for i in range(300)}


def test_toxicity_learns_from_every_block(spark, monkeypatch):
    # "grolm" is a made-up insult; clean texts hold it too, but rarely.
    random = np.random.default_rng(4)
    texts = []
    for i in range(400):
        words = [f"w{n}" for n in random.choice(["ab", "cd", "efg", "hij", "klm"], 200)]
        for at in range(0, 200, 25 if i % 10 == 0 else 200):
            words[at] = "grolm" if i % 10 == 0 or i % 4 == 1 else words[at]
        texts.append((None if i % 50 == 49 else i, " ".join(words)))
    docs = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    monkeypatch.setattr(toxicity, "BLOCK", 150)
    model = toxicity.train_toxicity(docs, labels, F.lit(True))
    got = [(r.doc_id, r.predicted) for r in toxicity.score_toxicity(docs, model).collect()]
    assert sorted(i for i, p in got if p) == list(range(0, 400, 10))
    assert len(got) == 402


def test_toxicity_without_texts_or_toxic_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    for texts, known in ((docs, labels.where("toxic = 0")), (docs, labels.limit(0)), (docs.limit(0), labels),
                         (docs, labels)):
        model = toxicity.train_toxicity(texts, known, F.lit(True))
        assert all(r.predicted == 0 for r in toxicity.score_toxicity(docs, model).collect())


@pytest.mark.parametrize("bias", [-0.5, 0.5])
def test_toxicity_risk_gradient_equals_differences(bias):
    random = np.random.default_rng(6)

    def rows(n):
        picks = [random.choice(6, 3, replace=False) for _ in range(n)]
        return toxicity.Rows(picks, [random.uniform(0, 3, 3) for _ in picks], 6)
    positive, unlabelled, weights = rows(8), rows(20), random.normal(0, 1, 6)

    def loss(table, own, sign):
        scores = [table.values[table.owners == i] @ own[table.features[table.owners == i]] + own[-1]
                  for i in range(len(table))]
        return np.mean([1 / (1 + np.exp(-sign * z)) for z in scores])

    for prior in (0.1, 0.95):
        start = np.append(weights, bias)
        negative = loss(unlabelled, start, 1) < prior * loss(positive, start, 1)

        def risk(own):
            clean = loss(unlabelled, own, 1) - prior * loss(positive, own, 1)
            return -clean if negative else prior * loss(positive, own, -1) + clean
        steps = np.eye(7) * 1e-6
        expected = [(risk(start + step) - risk(start - step)) / 2e-6 for step in steps]
        slope, lift = toxicity.risk_gradient(positive, unlabelled, prior, weights, bias)
        assert np.allclose([*slope, lift], expected, atol=1e-7)


def test_main_text_on_layouts_not_trained_on(spark):
    model = page_text.train_page_model(page_text.labelled_pages(300))
    right = 0
    for seed in range(5000, 5100):
        page = page_text.Page(labelled_page(seed))
        want = " ".join(text for node, text in page.texts() if page.labels[node])
        plain = page_text.Page(re.sub(r' data-main="\d"', "", labelled_page(seed)))
        right += model.main_texts([plain])[0] == want
    assert right >= 85
    odd = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>a &lt; b"), (4, "u", "<div")],
                                "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in page_text.extract_main_text(odd, model).collect()}[1] == 0


def test_head_without_end_tag_hides_no_text():
    head = "<html><head><title>Name</title><meta charset=utf-8><style>p {}</style>"
    for rest in ("<body><p>An article.</p></body>", "<p>An article.</p>", "An article.",
                 "<noscript><a href=x>no<body><p>An article.</p>"):
        assert [text for _, text in page_text.Page(head + rest).texts()] == ["An article."]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, _tokenizer("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, _tokenizer("word_bpe_49k.json")).count() == 0
    assert repeats.measure_repeats(none).count() == 0
    assert simhash.near_groups(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert mixing.mix(none.withColumn("size", F.lit(0).cast("long"))).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0


def test_pages_keep_formulas_and_bear_unended_tags():
    def text(source):
        return "".join(part for _, run in page_text.Page(source).runs for part in run)

    assert text("<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be</p>") == "Let x=2 be"
    assert text("<p>a</p> b <!-- c") == "a b " and text("<p>a <!-- x > y") == "a "
    assert text("<p>a <!-- x --> b") == "a  b" and text("a < b") == "a < b"
    assert text("<p>a</p>" + "<a x" * 200_000).startswith("a<a x<a x")  # quick, as no tag can end here


def test_large_batches_are_handed_on_in_slices():
    from paygrid.llm.workers import in_slices

    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(7))})
    slices = [part.column(0).to_pylist() for part in in_slices(iter([batch, batch.slice(0, 0)]), 3)]
    assert slices == [[0, 1, 2], [3, 4, 5], [6]]
