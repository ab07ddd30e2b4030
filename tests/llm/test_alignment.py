import os
import random
from collections import Counter, defaultdict

from enrichkit.llm.alignment import align_tokens, token_bytes, with_link_counts

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = ["", None, " ", "  a  b ", "x<|endoftext|> </s>", "é ü  　z", "\U0001f600\U0001f600 日本語の文", "bar ▁ chart", "\x00 \x01\r\n\t", "0" * 3000]


def tokens(text):
    """(ids, byte ranges) of both sides by the libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    found = []
    for ids, names in (
        (tokenizer.encode(" " + text, add_special_tokens=False).ids, token_bytes(A)),
        (sentencepiece.SentencePieceProcessor(model_file=B).encode(text), token_bytes(B)),
    ):
        at, ranges = 0, []
        for i in ids:
            ranges.append((at, at + len(names[i])))
            at += len(names[i])
        found.append((ids, ranges, b"".join(names[i] for i in ids)))
    return found


def compared(text):
    """All pairs of tokens, compared one by one."""
    if not text:
        return None
    (a, at, whole_a), (b, bt, whole_b) = tokens(text)
    if not whole_a == whole_b == f" {text}".encode():
        return None
    links = [(i, j) for i, (s, e) in zip(a, at) for j, (t, f) in zip(b, bt) if max(s, t) < min(e, f)]
    groups, start = [], 0
    for end in sorted({e for _, e in at} & {f for _, f in bt}):
        sides = [",".join(str(i) for i, (s, e) in zip(ids, ranges) if start <= s and e <= end) for ids, ranges in ((a, at), (b, bt))]
        groups.append("|".join(sides))
        start = end
    return len(a), len(b), groups, links


def test_equals_a_comparison_of_all_tokens(spark):
    draw = random.Random(4)
    made = ["".join(draw.choice(["ing", "the", "é", " ", " ", ".", "Z", "12", "\n", "ß"]) for _ in range(draw.randrange(50))) for _ in range(150)]
    texts = ODD + made + made[:5]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    wanted = {i: compared(t) for i, t, _ in rows}
    documents, best = Counter(), defaultdict(int)
    for w in filter(None, wanted.values()):
        documents.update(set(w[3]))
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    found = {r["doc_id"]: r.asDict() for r in with_link_counts(align_tokens(docs, A, B)).collect()}
    assert found.keys() == wanted.keys()
    for i, w in wanted.items():
        n_a, n_b, groups, links = w or (0, 0, [], [])
        assert found[i] == {
            "doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": len(groups), "groups": ";".join(groups), "n_links": len(links),
            "n_best": sum(documents[x] == best[x[0]] for x in links), "count_sum": sum(documents[x] for x in links),
        }, texts[i]
    assert wanted[7] is None and wanted[4] and wanted[6]


def test_empty_table(spark):
    assert with_link_counts(align_tokens(spark.createDataFrame([], "doc_id long, text string"), A, B)).collect() == []
