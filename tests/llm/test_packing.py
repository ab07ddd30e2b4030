import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from enrichkit.llm.packing import Schedule, pack_documents
from enrichkit.llm.pieces import piece_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def served_in_turn(tokens, weights, window, packet):
    """Deficit round-robin as it is written down: (source, packet) in the order they are sent."""
    shares = [max(1, -(-w * (1 << 24) // sum(weights))) for w in weights]
    queues, credit, order = [t // packet for t in tokens], [0] * len(tokens), []
    sent = [0] * len(tokens)
    while any(s < q for s, q in zip(sent, queues)):
        for s in range(len(tokens)):
            credit[s] += shares[s] * (window // packet)
            while credit[s] >= 1 << 24:
                credit[s] -= 1 << 24
                if sent[s] < queues[s]:
                    order.append((s, sent[s]))
                    sent[s] += 1
    return order


@pytest.mark.parametrize("seed", range(20))
def test_places_equal_deficit_round_robin_step_by_step(seed):
    draw = random.Random(seed)
    tokens = [draw.choice([0, 1, 63, 64, 700, draw.randrange(20_000)]) for _ in range(draw.randrange(1, 8))]
    weights = tokens if seed % 2 and sum(tokens) else [draw.randrange(1, 9) for _ in tokens]
    schedule = Schedule(tokens, weights, 512, 64)
    order = served_in_turn(tokens, weights, 512, 64)
    if order:
        assert schedule.place(*map(np.array, zip(*order))).tolist() == [64 * i for i in range(len(order))]


def packed(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(3)
    return [r.asDict() | {"ids": np.frombuffer(r["ids"], "<u4").tolist()} for r in pack_documents(docs, TOKENIZER, 2, **settings).collect()]


@pytest.mark.parametrize("weights", [None, lambda sources: [1 + i for i in range(len(sources))]])
def test_every_token_lies_in_one_gapless_sequence(spark, weights):
    draw = random.Random(3)
    words = ["river", "Stone", "is.", "blue,", "çà", "12", "<|endoftext|>", "\n"]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([0, 3, 40, 400]))), draw.choice(["a", "a", "a", "b", "ç", None]), "x") for i in range(300)]
    rows += [(300, None, "tiny", "x"), (301, "word " * 20_000, "a", "x")]
    pieces = packed(spark, rows, weights=weights)
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append(p)
    encoder = piece_encoder(TOKENIZER)
    for doc_id, text, *_ in rows:
        own = sorted(texts[doc_id], key=lambda p: p["start"])
        ids = sum((p["ids"] for p in own), [])
        assert ids == [*encoder.ids([text or ""])[0].tolist(), 2] and {p["doc_tokens"] for p in own} == {len(ids)}
        assert [p["start"] for p in own] == np.cumsum([0, *(len(p["ids"]) for p in own)])[:-1].tolist()
    lengths = []
    for i in range(len(sequences)):
        at = 0
        for p in sorted(sequences[i], key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += len(p["ids"])
        lengths.append(at)
    short = [n for n in lengths if n < 4096]
    assert lengths == [4096] * (len(lengths) - len(short)) + short and all(n & (n - 1) == 0 for n in short)


def test_windows_hold_the_target_mixture(spark):
    rows = [(i, "word " * (50 + i % 700), "big" if i % 5 else "small", "x") for i in range(1500)]
    sources = {i: s for i, _, s, _ in rows}
    totals, windows = Counter(), defaultdict(Counter)
    for p in packed(spark, rows):
        totals[sources[p["doc_id"]]] += len(p["ids"])
        windows[p["sequence_id"]][sources[p["doc_id"]]] += len(p["ids"])
    share = totals["small"] / totals.total()
    full = [w for w in windows.values() if w.total() == 4096]
    assert len(full) > 100
    # A window is off by two packets at most, and the error doesn't add up.
    assert all(abs(w["small"] - 4096 * share) <= 512 for w in full)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string"), TOKENIZER, 2).collect() == []
