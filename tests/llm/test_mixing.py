"""How a mix spreads its sources over output shards."""

from collections import Counter

from paygrid.llm import mixing


def test_splitting_tree_hands_out_every_block_evenly(spark):
    blocks = {"a": 700, "b": 41, None: 300, "c": 0}
    quotas = spark.createDataFrame(list(blocks.items()), "source string, blocks long")
    rows = mixing.shard_quotas(quotas, 4, seed=3).collect()
    again = mixing.shard_quotas(quotas, 4, seed=3).collect()
    assert sorted(rows, key=repr) == sorted(again, key=repr)
    size, shares = Counter(), {}
    for r in sorted(rows, key=lambda r: r.shard):
        assert r["first"] == sum(shares.setdefault(r.source, []))  # ranges follow one another
        shares[r.source].append(r.blocks)
        size[r.shard] += r.blocks
    assert {source: sum(own) for source, own in shares.items()} == blocks
    assert len(size) == 16 and max(size.values()) - min(size.values()) <= 1
    # Drawn, not dealt: shares vary about their mean as draws without return do.
    mean = 700 / 16
    spread = sum((n - mean) ** 2 for n in shares["a"]) / 16
    assert 3 < spread < 40


def test_every_draw_of_a_mix_has_a_shard_of_the_tree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 4)
    docs = spark.createDataFrame(
        [(i, f"s{i % 3}" if i % 7 else None, 20 + i % 50) for i in range(3000)], "doc_id long, source string, size long")
    rows = mixing.mix(docs, block_words=2000).collect()
    words = Counter()
    for r in rows:
        for shard in r.copies:
            words[shard] += r["size"]
    shards = len(words)
    assert shards >= 16 and set(words) == set(range(shards))
    # Each shard holds about as many blocks as any other, from all sources.
    assert max(words.values()) < 2.5 * min(words.values())
    assert mixing.shuffled(mixing.mix(docs, block_words=2000)).count() == sum(len(r.copies) for r in rows)
