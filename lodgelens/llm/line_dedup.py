"""Lines that many documents share, kept in one document only.

1. Each line becomes a 128-bit hash with its document and position; no text
   travels further.
2. The hashes are dealt to tasks by range and sorted by hash, document and
   position, so that a common line fills several tasks rather than one.  Each
   task streams its rows and marks the lines that an earlier document has.
   Whether an earlier task saw the hash that a task begins with is settled by
   a table of such hashes, at most two for each task.
3. The marks of a document become a compressed bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.tables import stored, utf8

#: Shorter lines may repeat freely.
MIN_CHARS = 10
#: Rows that a task hands on at a time.
ROWS = 100_000
#: The two halves of a line's hash.
HASH = ["high", "low"]

_Batches = Iterator[pa.RecordBatch]


def _line_hashes(min_chars: int) -> Callable[[_Batches], _Batches]:
    """Function from texts to the hashes of their lines that have ``min_chars`` code points or more."""

    def hashes(batches: _Batches) -> _Batches:
        for batch in batches:
            rows, positions, digests = [], [], []

            def packed() -> pa.RecordBatch:
                pair = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
                own = [batch.column(c).take(pa.array(rows, pa.int32())) for c in ("id", "text_key")]
                return pa.RecordBatch.from_arrays(
                    [*own, pa.array(positions, pa.int32()), *map(pa.array, pair.T.copy())], names=["id", "text_key", "position", *HASH])

            for row, text in enumerate(utf8(batch.column("text"))):
                # In bytes, lower case and white space are those of ASCII.
                for position, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip()
                    if len(key) >= 4 * min_chars or (len(key) >= min_chars and len(key.decode()) >= min_chars):
                        rows.append(row)
                        positions.append(position)
                        digests.append(xxhash.xxh3_128_digest(key))
                if len(rows) >= ROWS:
                    yield packed()
                    rows, positions, digests = [], [], []
            yield packed()

    return hashes


def _repeats(batches: _Batches) -> _Batches:
    """Lines that repeat one of an earlier document, from rows sorted by hash, document and position.

    All lines with the first hash come out, with their hash set, since the task
    before may have begun it.  A last row at position -1 names the last hash
    and the first document found with it.
    """
    names = ["id", "text_key", "position", *HASH]
    first = owner = None
    for batch in batches:
        if not batch.num_rows:
            continue
        pair = np.stack([batch.column(c).to_numpy() for c in HASH], axis=1)
        if first is None:
            first = before = pair[:1]
            owner = batch.column("id")[:1]
        # Row 0 stands for the run that the rows before this batch left open.
        pair, ids = np.concatenate([before, pair]), pa.concat_arrays([owner, batch.column("id")])
        place = np.arange(len(pair))
        begin = np.maximum.accumulate(np.where(np.append(True, (pair[1:] != pair[:-1]).any(axis=1)), place, 0))
        document = ids.dictionary_encode("encode").indices.to_numpy()
        opening = (pair == first).all(axis=1)
        wanted = pa.array(((document != document[begin]) | opening)[1:])
        halves = [pa.array(pair[1:, k], mask=~opening[1:]) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names[:3]), *halves], names=names).filter(wanted)
        before, owner = pair[-1:], pa.array(ids[begin[-1] : begin[-1] + 1].to_pylist(), ids.type)
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [owner, pa.nulls(1, pa.int64()), pa.array([-1], pa.int32()), *(pa.array(before[:, k]) for k in (0, 1))], names=names)


def _bitmaps(batches: _Batches) -> _Batches:
    for batch in batches:
        keep = []
        for n, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped"), strict=True):
            bits = np.ones(n, np.uint8)
            bits[dropped.values.to_numpy()] = 0
            keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        columns = [batch.column(c) for c in ("id", "text_key", "n_lines")]
        n_dropped = pa.compute.list_value_length(batch.column("dropped")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([*columns, n_dropped, pa.array(keep, pa.binary())], names=["id", "text_key", "n_lines", "n_dropped", "keep"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def shared_line_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(id, text_key, n_lines, n_dropped, keep)`` for every document: which of its lines to keep.

    Lines are compared in ASCII lower case and without the ASCII white space
    around them.  A line of ``min_chars`` code points or more is dropped
    wherever a document with a smaller id has it; repeats within the document
    that keeps it stay.  ``keep`` is a zlib-compressed bitmap, first line in
    the highest bit.  NULL and empty texts are one empty line.  Rows with the
    same id and text share one row here; rows that share an id only are one
    document when lines are compared, and ``text_key`` tells them apart.  A
    missing id counts as the smallest.  Other columns are ignored.
    """
    texts = _texts(docs, id_col, text_col)
    kind = dict(texts.dtypes)["id"]
    schema = f"id {kind}, text_key long, position int, high long, low long"
    order = [*HASH, "id", "position"]
    lines = texts.mapInArrow(_line_hashes(min_chars), schema)
    marks = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, schema), "line-repeats")
    at_edges = marks.filter("high is not null")
    owners = at_edges.groupBy(*HASH).agg(F.min(F.struct("id")).alias("owner"))
    settled = at_edges.join(F.broadcast(owners), HASH).filter(~F.col("id").eqNullSafe(F.col("owner.id")) & (F.col("position") >= 0))
    dropped = marks.filter("high is null").unionByName(settled.select(marks.columns)).select("id", "text_key", "position")

    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    counted = texts.select("id", "text_key", n_lines.cast("long").alias("n_lines"))
    marked = counted.unionByName(dropped, allowMissingColumns=True).groupBy("id", "text_key").agg(
        F.max("n_lines").alias("n_lines"), F.collect_set("position").alias("dropped"))
    return marked.mapInArrow(_bitmaps, f"id {kind}, text_key long, n_lines long, n_dropped long, keep binary")


def _kept(batches: _Batches) -> _Batches:
    for batch in batches:
        texts = []
        for text, n, dropped, keep in zip(*(batch.column(c).to_pylist() for c in ("text", "n_lines", "n_dropped", "keep")), strict=True):
            if dropped:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=n)
                text = "\n".join(compress(text.split("\n"), bits.tolist()))
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "n_lines", "n_dropped")), pa.array(texts, pa.string())], names=["id", "n_lines", "n_dropped", "text"])


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_lines, n_dropped, text)``: every row's text with the lines that its bitmap keeps.

    The bitmaps grow with the documents, so both are dealt by id at any size.
    """
    texts = _texts(docs, id_col, text_col)
    own = bitmaps.withColumnsRenamed({"id": "_id", "text_key": "_text_key"})
    matched = texts.join(own.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key")))
    kind = dict(texts.dtypes)["id"]
    return matched.select("id", "text", "n_lines", "n_dropped", "keep").mapInArrow(_kept, f"id {kind}, n_lines long, n_dropped long, text string")
