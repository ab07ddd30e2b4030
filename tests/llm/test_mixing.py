import random

import numpy as np

from enrichkit.llm import mixing


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(4)
    for _ in range(60):
        wanted = [rng.choice([0, 1, 5, 5, rng.random() * 100]) for _ in range(rng.randrange(1, 9))]
        most = [rng.randrange(40) for _ in wanted]
        seats, won = rng.randrange(120), [0] * len(wanted)
        for _ in range(seats):
            free = [(-w / (2 * n + 1), i) for i, (w, n, m) in enumerate(zip(wanted, won, most)) if n < m and w > 0]
            if free:
                won[min(free)[1]] += 1
        assert mixing.apportion(np.array(wanted), seats, np.array(most)).tolist() == won


def test_excess_is_shared_anew():
    assert np.allclose(mixing.capped_targets(np.array([100, 1, 199]), np.array([1, 1, 1])), [148.5, 3, 148.5])
    assert mixing.capped_targets(np.zeros(0), np.zeros(0)).tolist() == []


def made_up_docs(spark):
    rng = random.Random(6)
    rows = [(i, " ".join("x" * rng.choice([1, 1, 400])), rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(600)]
    rows += [(700, None, "a", 0), (701, "", "d", 0), (702, "  one\ttwo", "b", 0), (703, "w " * 30_000, "b", 0), (5, rows[5][1], rows[5][2], 0), (None, "x y", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")


def test_sources_come_near_their_targets(spark):
    docs = made_up_docs(spark)
    for shard_words in (3_000, 10**6):
        rows = mixing.mix_sources(docs, shard_words=shard_words).collect()
        assert len(rows) == docs.count()
        assert sum(r["size"] for r in rows) == sum(len([w for w in (r["text"] or "").replace("\t", " ").split(" ") if w]) for r in docs.collect())
        for source in ("a", "b", "c", "d", None):
            own = [r for r in rows if r["source"] == source]
            assert own[0]["source_size"] == sum(r["size"] for r in own)
            assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= mixing.BLOCK_WORDS
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
        assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3), shard_words=shard_words).collect()))


def test_tiny_sources_give_their_share(spark):
    docs = spark.createDataFrame([(1, "one two three four five", "tiny"), (2, "w " * 4_000, "large")], "doc_id long, text string, source string")
    taken = {r["doc_id"]: (r["target"], r["taken"]) for r in mixing.mix_sources(docs).collect()}
    assert taken[1] == (15, 15) and abs(taken[2][1] - taken[2][0]) <= mixing.BLOCK_WORDS


def test_documents_are_taken_whole(spark):
    docs = made_up_docs(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    known = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} <= known
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
