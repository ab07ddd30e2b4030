import os
import random
import zlib

import numpy as np
import pytest

from enrichkit.llm import token_counts, token_files
from enrichkit.llm.pieces import PieceEncoder, piece_encoder
from enrichkit.session import run_folder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", None, " ", "  ", "a", " a", "a ", "a  ", "  a   b  ", "a\n b \n\n  c\t d", "x<|endoftext|> y </s> <s>", "é ü  　z", "don't  stop", "0" * 5000, "ab " * 4000, "\U0001f600 \x00 \x01"]


def texts():
    rng = random.Random(9)
    return ODD + ["".join(rng.choice("ab é.,'!1 \n  Z") for _ in range(rng.randrange(60))) for _ in range(300)]


def direct_ids(name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_whole_texts(spark, name):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    counted = token_counts.with_token_count(docs, os.path.join(FOLDER, name)).collect()
    encode = direct_ids(name)
    assert [(r["doc_id"], r["n_tokens"]) for r in counted] == [(i, len(encode(t or ""))) for i, t, _ in rows]
    assert token_counts.with_token_count(docs.limit(0), os.path.join(FOLDER, name)).count() == 0


def test_pieces_are_forgotten_when_there_are_many():
    encoder = PieceEncoder(piece_encoder(os.path.join(FOLDER, "byte_bpe_50k.json")).encode, kept=5)
    encode = direct_ids("byte_bpe_50k.json")
    for text in filter(None, texts()):
        assert encoder.ids([text])[0].tolist() == encode(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_low_blocks_beside_spaces_count_as_in_whole_texts(name):
    rng = random.Random(11)
    made = ["load \u2581 \u2581 \u2583"] + ["".join(rng.choice("ab  \u2581\u2581\u2583.") for _ in range(rng.randrange(1, 30))) for _ in range(2000)]
    encode = direct_ids(name)
    assert piece_encoder(os.path.join(FOLDER, name)).lengths(made).tolist() == [len(encode(text)) for text in made]


def test_any_id_is_read_directly():
    rng = random.Random(10)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = np.array([rng.choice([0, 255, 256, 65535, 65536, 2**32 - 1, rng.randrange(50000)]) for _ in range(n)], np.uint32)
        codes = token_files.DirectCodes.from_rows(token_files.DirectCodes.encode(ids).to_rows())
        assert len(codes) == n
        assert [codes[i] for i in range(n)] == ids.tolist()
        for _ in range(50):
            i, j = sorted((rng.randrange(n + 1), rng.randrange(n + 1)))
            assert codes.slice(i, j).tolist() == ids[i:j].tolist()


def test_files_give_back_every_document(spark):
    rows = [(i * 3 % 317, t) for i, t in enumerate(texts())] + [(None, "no id"), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    path, encode = run_folder(spark, "tokens"), direct_ids("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    found = sorted(map(tuple, token_files.stored_documents(spark, path).collect()), key=lambda r: r[1])
    crc = lambda text: zlib.crc32(np.array([*encode(text or ""), 2], "<u4"))
    assert sorted((r[0] or -1, r[3]) for r in found) == sorted((d or -1, crc(t)) for d, t in rows)
    assert [r[0] for r in found] == [None, *sorted(d for d, _ in rows if d is not None)]
    assert [r[1] for r in found] == [sum(r[2] for r in found[:i]) for i in range(len(found))]

    def read(start, end):
        parts = sorted(map(tuple, token_files.read_tokens(spark, path, start, end).collect()))
        return [i for _, ids in parts for i in ids]

    whole, size = read(0, 2**40), sum(r[2] for r in found)
    assert len(whole) == size
    assert all(zlib.crc32(np.array(whole[r[1] : r[1] + r[2]], "<u4")) == r[3] for r in found)
    for start, end in ((0, 1), (size // 3, size // 3 + 1), (size // 4, size // 2), (size - 1, size + 9), (5, 5), (size, size + 1)):
        assert read(start, end) == whole[start:end]

    empty = run_folder(spark, "tokens")
    token_files.write_token_files(docs.limit(0), empty, os.path.join(FOLDER, "byte_bpe_50k.json"), 2)
    assert token_files.stored_documents(spark, empty).count() == token_files.read_tokens(spark, empty, 0, 9).count() == 0
