"""SentencePiece encoding and decoding by a Viterbi search that streams over the text.

The search keeps the best path to each position that a piece can still start
from.  As soon as all these paths run through one boundary, the ids before it
are final and are given out, so only a window around the longest piece is ever
held.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import log
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  # stands for a blank inside pieces
#: How much worse than the worst piece an unknown character is.
UNKNOWN_PENALTY = 10.0
#: Distinct words whose ids a Python worker remembers; the half used last outlives a clean-up.
REMEMBERED_WORDS = 240_000
#: Rows that a Python worker encodes at a time.
BATCH_ROWS = 500


class Pieces(NamedTuple):
    """A vocabulary: a tree of its pieces, texts by id and the ids of single bytes."""

    tree: dict[str, list[Any]]  # by character: id (-1 where no piece ends), score, and the tree of longer pieces
    texts: list[bytes]  # empty for control ids
    byte_ids: list[int]
    longest: int
    unknown: float
    words: str  # pattern of text parts that no piece reaches across


def _tree(scores: dict[str, tuple[int, float]]) -> dict[str, list[Any]]:
    root: dict[str, list[Any]] = {}
    for name, found in scores.items():
        branch = root
        for letter in name[:-1]:
            branch = branch.setdefault(letter, [-1, 0.0, {}])[2]
        branch.setdefault(name[-1], [-1, 0.0, {}])[:2] = found
    return root


def _word_pattern(names: list[str]) -> str:
    """Words with the blanks before them, and punctuation apart from letters as far as the pieces allow."""
    if any(SPACE in name.lstrip(SPACE) or "\n" in name for name in names):
        return "(?s).+"
    marks, more = set(), set(string.punctuation)
    while more:  # whatever shares a piece with a mark counts as a mark
        marks |= more
        more = {letter for name in names if not marks.isdisjoint(name) for letter in name} - marks - {SPACE}
    mark = re.escape("".join(sorted(marks)))
    return f" *[^{mark} \n]+| *[{mark}]+|\n| +"


def read_pieces(model: str) -> Pieces:
    """Read a SentencePiece model file.

    Models made by merging score each piece with its negative rank.  Ranks are
    not log probabilities, so they are turned into some by Zipf's law; scores
    of other models are used as they are.
    """
    file = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(file.get_piece_size())
    names = [file.id_to_piece(i) for i in ids]
    special = [file.is_control(i) or file.is_unknown(i) or file.is_unused(i) for i in ids]
    scores = {i: file.get_score(i) for i in ids if not special[i] and not file.is_byte(i)}
    if all(s == int(s) for s in scores.values()):
        whole = log(len(scores)) + 0.5772
        scores = {i: -log(1 - s) - log(whole) for i, s in scores.items()}
    known = {names[i]: (i, score) for i, score in scores.items()}
    texts = [bytes([int(names[i][3:5], 16)]) if file.is_byte(i) else b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in ids]
    byte_ids = [i for i in ids if file.is_byte(i)] or [file.unk_id()] * 256
    return Pieces(_tree(known), texts, byte_ids, max(map(len, known)), min(scores.values()) - UNKNOWN_PENALTY, _word_pattern(list(known)))


def encode_stream(text: str, pieces: Pieces) -> Iterator[int]:
    """Ids of the most probable split of ``text``; of equal ones, that with the longer last piece."""
    tree, unknown, size, window = pieces.tree, pieces.unknown, len(text), 4 * pieces.longest
    score: dict[int, float] = {0: 0.0}  # of the best path to each boundary still ahead
    back: dict[int, tuple[int, int]] = {}  # where its last piece starts, and the piece; -1 for an unknown character
    done = 0
    for start in range(size):
        here, end, branch = score.pop(start), start, tree
        for letter in text[start : start + pieces.longest]:
            if letter not in branch:
                break
            piece, gain, branch = branch[letter]
            end += 1
            if piece >= 0 and (end not in score or here + gain > score[end]):
                score[end], back[end] = here + gain, (start, piece)
        end = start + 1
        if (text[start] not in tree or tree[text[start]][0] < 0) and (end not in score or here + unknown > score[end]):
            score[end], back[end] = here + unknown, (start, -1)
        if end == size or end - done >= window:
            ends = set(score)
            while len(ends) > 1:
                last = max(ends)
                ends.discard(last)
                ends.add(back[last][0] if last > done else done)
            boundary = meet = ends.pop()
            if meet > done:
                ids: list[int] = []
                while boundary > done:
                    begin, piece = back[boundary]
                    ids += [piece] if piece >= 0 else [pieces.byte_ids[b] for b in reversed(text[begin:boundary].encode())]
                    boundary = begin
                yield from reversed(ids)
                back = {e: step for e, step in back.items() if e > meet}
                done = meet


class _WordIds(dict):
    """Ids of each word as packed 32-bit numbers, found once while remembered."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.words = re.compile(pieces.words).findall
        self.literal = [pieces.byte_ids[b] for b in SPACE.encode()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = packed = self.older.get(word) or self._search(word)
        return packed

    def _search(self, word: str) -> bytes:
        first, *rest = word.split(SPACE)
        found = array("i", encode_stream(first.replace(" ", SPACE), self.pieces))
        for part in rest:
            found.extend([*self.literal, *encode_stream(part.replace(" ", SPACE), self.pieces)])
        return found.tobytes()


@lru_cache(maxsize=1)
def _word_ids(shared: Broadcast) -> _WordIds:
    """The words that this Python worker remembers, from one task to the next."""
    return _WordIds(Pieces(*shared.value))


def _encoded(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """``(id, text, piece_ids)``, in batches of ``BATCH_ROWS`` at most."""
    ids = _word_ids(shared)
    for batch in (whole.slice(i, BATCH_ROWS) for whole in batches for i in range(0, len(whole), BATCH_ROWS)):
        found = [np.frombuffer(b"".join(map(ids.__getitem__, ids.words(" " + text))) if text else b"", np.int32)
                 for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), lists], names=["id", "text", "piece_ids"])


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, piece_ids)`` for every row.

    A blank is put before each text, as such models expect; NULL and empty
    texts have no ids.  Texts are not normalised.  A literal U+2581 is spelled in bytes, so
    that decoding gives back every text exactly.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model)))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _encoded(batches, shared), f"id {dict(rows.dtypes)['id']}, text string, piece_ids array<int>")


def decode(ids: list[int], texts: list[bytes]) -> str:
    """The text of a list of ids, without the blank before it."""
    return b"".join(map(texts.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def _decoded(column: pa.ListArray, texts: list[bytes]) -> list[str]:
    """The texts of an Arrow column of ids."""
    ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [decode(ids[a:b].tolist(), texts) for a, b in zip(ends, ends[1:])]


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of ``piece_ids``, empty for none."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(model).texts)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(_decoded(batch.column("piece_ids"), shared.value), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))


def encode_and_verify(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, piece_ids, exact)``: ids as ``encode_documents`` gives them, and whether they decode to the text.

    Each batch is decoded where it was encoded, so a task needs one Python
    worker and no text travels back to Spark.  A NULL text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model)))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _encoded(batches, shared):
            decoded = _decoded(batch.column("piece_ids"), _word_ids(shared).pieces.texts)
            exact = [a == (b or "") for a, b in zip(decoded, batch.column("text").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("piece_ids"), pa.array(exact, pa.bool_())], names=["id", "piece_ids", "exact"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(verified, f"id {dict(rows.dtypes)['id']}, piece_ids array<int>, exact boolean")
