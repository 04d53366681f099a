"""Token counts of whole texts by byte-pair merging, without making the tokens.

A piece of text is a linked list of symbols.  A heap holds the adjacent pairs
that the vocabulary can merge; the pair of lowest rank is merged first.  Each
merge takes one symbol away, so the count is the initial symbols less the
merges, and no identifier is ever looked up.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose counts a Python worker remembers.
REMEMBERED_PIECES = 300_000
Merges = dict[tuple[str, str], int]


def read_vocabulary(path: str) -> tuple[Merges, list[str]]:
    """Merge ranks and special strings of a byte-level tokenizer file in JSON format."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    merges = {tuple(pair): rank for rank, pair in enumerate(vocabulary["model"]["merges"])}
    return merges, [token["content"] for token in vocabulary["added_tokens"]]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in such files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def count_after_merges(symbols: list[str], merges: Merges) -> int:
    """Symbols left when the lowest-ranked adjacent pair, the leftmost first, is merged until none is known."""
    size = count = len(symbols)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(merges[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
    heapify(heap)
    while heap:
        _, left, one, two = heappop(heap)
        right = after[left]
        if symbols[left] != one or right >= size or symbols[right] != two:
            continue  # one of them has been merged meanwhile
        symbols[left], symbols[right] = one + two, ""
        after[left] = after[right]
        if after[right] < size:
            before[after[right]] = left
        count -= 1
        for i, j in ((before[left], left), (left, after[left])):
            if i >= 0 and j < size and (symbols[i], symbols[j]) in merges:
                heappush(heap, (merges[symbols[i], symbols[j]], i, symbols[i], symbols[j]))
    return count


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row.

    ``vocabulary`` is the tokenizer file, read by the driver.  Special strings
    inside a text are one token each; NULL and empty texts have none.  Repeated
    rows repeat, other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, special = known.value
        letters, split = byte_letters(), regex.compile(PIECES).findall
        parts = regex.compile("|".join(map(regex.escape, special)) or "(?!)").split

        class Counts(dict):
            def __missing__(self, piece: str) -> int:
                if len(self) >= REMEMBERED_PIECES:
                    self.clear()
                self[piece] = n = count_after_merges([letters[b] for b in piece.encode()], merges)
                return n

        counts = Counts()
        for batch in batches:
            totals = []
            for text in batch.column("text").to_pylist():
                between = parts(text)
                totals.append(len(between) - 1 + sum(sum(map(counts.__getitem__, split(part))) for part in between))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(totals, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
