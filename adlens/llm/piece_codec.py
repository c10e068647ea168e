"""SentencePiece encoding and decoding with an existing BPE vocabulary.

A text is cut before each run of spaces into words marked by their leading
space.  The distinct words of a batch are sorted, which makes them the leaves
of a trie in depth-first order.  A forward table holds, for every prefix, the
last piece of its best segmentation; the next word keeps the table of the
prefix that it shares with the word before.

In a BPE vocabulary the best segmentation is the one that merging the
best-ranked neighbours gives, not the one with the highest sum of scores.  It
has a local test: pieces a, b can follow each other only if merging the letters
of ab leaves exactly a and b.  So the forward step looks for the one piece that
ends here and can follow the last piece of the prefix before it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import id_and_text, text_slices

SPACE = "▁"
# Words and pairs of pieces whose result a Python process remembers, at most:
# some 120 MB of words.
REMEMBERED = 600_000
_MARKED = re.compile(f"{SPACE}+[^{SPACE}]*")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def read_vocabulary(path: str | None = None) -> tuple[tuple[str, float], ...]:
    """(piece, score) by id.  ``path``: a model file, or a folder with ``piece_bpe_32k.model``.

    The default is the folder in the environment variable TOKENIZER_DIR.  The
    file is read here, on the driver; tasks get the vocabulary.
    """
    path = path or os.environ["TOKENIZER_DIR"]
    file = os.path.join(path, "piece_bpe_32k.model") if os.path.isdir(path) else path
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()))


def _marked_words(text: str) -> list[str]:
    """The words of a text, each without its first mark."""
    if not text:
        return []
    words = text.split(" ")
    if "" in words or SPACE in text:  # runs of spaces belong to the next word
        words = [w[1:] for w in _MARKED.findall(SPACE + text.replace(" ", SPACE))]
    return words


class PieceCodec:
    """Encodes texts to piece ids and back."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        special = {i for i, (p, _) in enumerate(vocabulary) if i < 3 or _BYTE.fullmatch(p)}
        self.bytes = {int(_BYTE.fullmatch(p)[1], 16): i for i, (p, _) in enumerate(vocabulary) if _BYTE.fullmatch(p)}
        self.scores = {p: s for i, (p, s) in enumerate(vocabulary) if i not in special}
        # Ids are kept as the bytes of 32-bit numbers, which join fast.
        self.coded = {p: np.int32(i).tobytes() for i, (p, _) in enumerate(vocabulary) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("a piece spans the start of a word, so words can't be encoded one by one")
        self.endings = {p[i:] for p in self.scores for i in range(len(p))}
        self.spelled = [b"" if i < 3 else bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p))
                        else p.replace(SPACE, " ").encode() for i, (p, _) in enumerate(vocabulary)]
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbouring pieces, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _can_follow(self, left: str, right: str) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return known

    def segment_sorted(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each word of a sorted sequence with its pieces."""
        scores, endings, pairs = self.scores, self.endings, self.pairs
        before, sizes = "", [0]  # sizes[i]: length of the last piece of the first i letters
        for word in words:
            shared = len(commonprefix((before, word)))
            del sizes[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start, fitting = end - 1, [end - 1]
                while start and word[start - 1:end] in endings:
                    start -= 1
                    if word[start:end] in scores:
                        fitting.append(start)
                while True:
                    start = fitting.pop()
                    pair = word[start - sizes[start]:start], word[start:end]
                    known = pairs.get(pair)
                    if not fitting or (self._can_follow(*pair) if known is None else known):
                        break
                sizes.append(end - start)
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(word[end - sizes[end]:end])
                end -= sizes[end]
            yield word, pieces[::-1]

    def _spell(self, letter: str) -> bytes:
        """A letter without a piece of its own, as the ids of its bytes."""
        return np.array([self.bytes[b] for b in letter.encode()], np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        marked = list(map(_marked_words, texts))
        distinct = set(chain.from_iterable(marked))
        if len(self.words) + len(distinct) > REMEMBERED:
            self.words.clear()
        new, coded = sorted(distinct - self.words.keys()), self.coded
        for word, pieces in self.segment_sorted(SPACE + w for w in new):
            self.words[word[1:]] = b"".join([coded[p] if p in coded else self._spell(p) for p in pieces])
        return [np.frombuffer(b"".join(map(self.words.__getitem__, m)), np.int32) for m in marked]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that marks its first word."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(vocabulary: tuple[tuple[str, float], ...]) -> PieceCodec:
    """One codec per Python process, so that its memory serves later tasks too."""
    return PieceCodec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text: its id, ``piece_ids``, ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding gives the text back.  It is false only
    for texts that hold the mark itself (U+2581), which decodes to a space.  A
    NULL text counts as empty and has no pieces.
    """
    source = id_and_text(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for ids, raw in text_slices(batches):
            texts = [t.decode("utf-8", "replace") for t in raw]
            pieces = codec.encode(texts)
            sizes = np.array([len(p) for p in pieces], np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()),
                                             pa.array(np.concatenate(pieces), pa.int32()))
            same = [codec.decode(p.tolist()) == t for p, t in zip(pieces, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, lists, pa.array(sizes), pa.array(same)],
                                             [id_col, "piece_ids", "n_pieces", "restored"])

    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, piece_ids array<int>, n_pieces int, restored boolean")


def decode_pieces(encoded: DataFrame, vocabulary: tuple[tuple[str, float], ...], id_col: str = "doc_id",
                  pieces_col: str = "piece_ids") -> DataFrame:
    """Decode piece ids: the id and ``text``.  NULL ids decode to an empty text."""
    source = encoded.select(id_col, F.coalesce(F.col(pieces_col), F.array().cast("array<int>")).alias("pieces"))
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([codec.decode(p) for p in batch.column(1).to_pylist()], pa.string())],
                [id_col, "text"])

    return source.mapInArrow(run, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, text string")
