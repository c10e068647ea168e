"""The codec against the sentencepiece library, and exact round trips."""

import os
import random

import sentencepiece

from adlens.llm.piece_codec import decode_pieces, encode_texts, read_vocabulary
from adlens.tables import read_table
from tests.conftest import tables_dir

ODD = ["", " ", "a  b", "   x", " " * 40 + "y" + " " * 17, "\n\n\t", "ﬁ Ａ １ é é", "漢字かな", "a" * 5000, "💩 ok",
       "don't — stop…", "1234567890 0.5", "\x00\x01", "hello" * 300, "Hello hello  HELLO\r\n"]


def test_same_ids_as_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choice("aehistn  .,é漢\n'") for _ in range(rng.randrange(300))) for _ in range(300)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(-1, None, 0)]
    vocabulary = read_vocabulary()
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, n_pieces long"), vocabulary)
    got = {r["doc_id"]: r for r in encoded.collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        assert got[i]["piece_ids"] == model.encode(t or "") and got[i]["n_pieces"] == len(got[i]["piece_ids"])
        assert got[i]["restored"]
    decoded = dict(map(tuple, decode_pieces(encoded, vocabulary).collect()))
    assert decoded == {i: t or "" for i, t, _ in rows}


def test_whole_table_round_trip(spark):
    docs = read_table(spark, tables_dir("odd"), "documents")
    encoded = encode_texts(docs, read_vocabulary())
    assert encoded.where("restored").count() == docs.count()
    assert encode_texts(docs.limit(0), read_vocabulary()).collect() == []
