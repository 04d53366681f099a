"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document is the set of its distinct five-word shingles, as 64-bit hashes.
Two documents are linked when their sets' Jaccard similarity is at least 0.75,
and everything reachable by links forms one group.

1. Each text gets a sketch of 128 registers.  A register keeps only the number
   of leading zeros and ten mantissa bits of the smallest hash in its bucket.
2. Documents with equal sets collapse to one; the rest meet wherever four
   neighbouring registers agree.
3. In each such meeting the documents are compared with its smallest id, not
   with each other.  Documents still in different groups after that are then
   compared across the groups.
4. A pair is first judged by its sketches, corrected for registers that agree
   by chance, and then by the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.components import connected_components
from lodgelens.llm.tables import ROW_NUMBER, join_common_apart, rows_with_ids, stored, utf8, with_row_key

WORDS = 5
PERCENT = 75
REGISTERS = 128
#: Registers per band: two documents at similarity 0.75 share none of the 32 bands once in 190,000 times.
BAND = 4
MANTISSA_BITS = 10
#: Registers of the finer sketches that tell members of one family of copies apart.
FINE_REGISTERS = 512
#: An estimate this many standard deviations below the limit rules a pair out.
DEVIATIONS = 4
#: Documents of one meeting that a task compares at a time.
BLOCK = 2000
#: Distinct words whose hashes a Python worker remembers.
REMEMBERED_WORDS = 500_000

_TOP = np.uint64(2**64 - 1)


class _WordHashes(dict):
    """64-bit hash of each word, computed once while remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    span = min(WORDS, len(words))
    joined = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        joined = (joined ^ each[k : k + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(_mix(joined))


def sketch(hashes: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Registers of a non-empty set, packed by four into 64-bit bands; ``registers`` is a power of two.

    Each turn deals all hashes over the buckets anew and fills only buckets
    that are still empty; the last turns deal everything to one bucket each.
    So small sets fill all registers too, and alike for equal elements.
    """
    lowest, bits = np.full(registers, _TOP), registers.bit_length() - 1
    for turn in range(2 * registers):
        value = _mix(hashes ^ np.uint64((turn * 0x9E3779B97F4A7C15) % 2**64))
        found = np.full(registers, _TOP)
        if turn < registers:
            np.minimum.at(found, (value >> np.uint64(64 - bits)).astype(np.intp), value << np.uint64(bits))
        else:
            found[turn - registers] = value.min()
        empty = lowest == _TOP
        lowest[empty] = found[empty]
        if not (lowest == _TOP).any():
            break
    part, exponent = np.frexp((lowest.astype(np.float64) + 1) / 2.0**64)
    zeros = np.clip(-exponent, 0, 63).astype(np.uint16)
    mantissa = ((part - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.uint16)
    return (zeros << np.uint16(MANTISSA_BITS) | mantissa).view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate of sketch pairs (rows of bands), less the agreement that chance explains.

    With ``n`` hashes in a bucket the smallest is nearly exponential with rate
    ``n``; integrating both densities over each exponent's cells gives the
    chance that independent buckets leave equal registers.
    """
    same = a.view(np.uint16) == b.view(np.uint16)
    agree, registers = same.mean(axis=1), same.shape[1]
    x, y = (np.maximum(n / registers, 1.0)[:, None] for n in (n_a, n_b))
    upper = 0.5 ** np.arange(64)[None, :]
    cell = upper / 2 ** (MANTISSA_BITS + 1)
    chance = (cell * x * y / (x + y) * (np.exp(-(x + y) * upper / 2) - np.exp(-(x + y) * upper))).sum(axis=1)
    return (agree - chance) / (1 - chance)


def _least_estimate(registers: int) -> float:
    """Sketch estimates below this do not come from a pair at the wanted similarity."""
    limit = PERCENT / 100
    return limit - DEVIATIONS * (limit * (1 - limit) / registers) ** 0.5


def _bands(column: pa.Array) -> np.ndarray:
    """An Arrow column of sketches as one row of bands each."""
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False)).reshape(len(column), -1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in utf8(batch.column("text")):
            hashes = shingles(text)
            sizes.append(len(hashes))
            sets.append(xxhash.xxh3_128_digest(hashes) if len(hashes) else None)
            bands.append(sketch(hashes) if len(hashes) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "set_id", "bands"],
        )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches allow a link."""
    for batch in batches:
        sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
        fits = estimated_similarity(_bands(batch.column("bands_a")), _bands(batch.column("bands_b")), *sizes)
        fits = fits >= _least_estimate(REGISTERS)
        yield batch.select(["a", "b"]).filter(pa.array(fits))


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole texts reach the similarity; neighbours in a batch often share a text."""
    recent = lru_cache(maxsize=8)(shingles)
    for batch in batches:
        fits = []
        for one, two in zip(utf8(batch.column("text_a")), utf8(batch.column("text_b")), strict=True):
            a, b = recent(one), shingles(two)
            both = len(a) + len(b) - len(np.union1d(a, b))
            fits.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))


def _across_groups(meeting: pa.Table) -> pa.Table:
    """Likely pairs between different groups among the documents of one meeting.

    Each pair is left to the first band that both documents share.
    """
    meeting = meeting.combine_chunks()
    ids, groups = (meeting.column(c).to_numpy() for c in ("rep", "component_id"))
    n, shared = (meeting.column(c).to_numpy().astype(float) for c in ("n", "n_shared"))
    coarse, fine = (_bands(meeting.column(c).combine_chunks()) for c in ("bands", "fine"))
    band, a, b = meeting.column("band")[0].as_py(), [], []
    for k in range(len(ids) - 1):
        most = np.minimum(shared[k], shared[k + 1 :])
        other = k + 1 + np.flatnonzero((groups[k + 1 :] != groups[k]) & (100 * most >= PERCENT * (n[k] + n[k + 1 :] - most)))
        if len(other):
            other = other[(coarse[other] == coarse[k]).argmax(axis=1) == band]
        for sketches in (coarse, fine):
            if not len(other):
                break
            estimate = estimated_similarity(sketches[other], sketches[k : k + 1], n[other], n[k : k + 1])
            other = other[estimate >= _least_estimate(4 * sketches.shape[1])]
        a += [ids[k]] * len(other)
        b += list(ids[other])
    kind = meeting.schema.field("rep").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _confirm(likely: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts are similar enough."""
    kind = dict(texts.dtypes)["id"]
    text = [texts.toDF(x, f"text_{x}") for x in "ab"]
    return stored(likely.join(text[1], "b").join(text[0], "a").mapInArrow(_confirmed, f"a {kind}, b {kind}").distinct(), "similar")


def _in_split_meetings(labelled: DataFrame) -> DataFrame:
    """The rows of meetings whose documents are in more than one group so far."""
    split = labelled.groupBy("band", "registers").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y"))
    return labelled.join(split.filter("x != y").select("band", "registers"), ["band", "registers"])


def _profiles(texts: DataFrame) -> DataFrame:
    """``(rep, n, n_shared, fine)``: set size, shingles that another of these texts has too, finer sketch.

    No pair can have more shingles in common than either side shares at all,
    which rules out most pairs of heavily edited copies at once.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text) for text in utf8(batch.column("text"))]
            columns = [found, [sketch(x, FINE_REGISTERS) for x in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([x.view(np.int64) for x in c], pa.list_(pa.int64())) for c in columns)],
                names=["rep", "found", "fine"])

    kind = dict(texts.dtypes)["id"]
    held = stored(texts.dropDuplicates(["id"]).mapInArrow(sets, f"rep {kind}, found array<long>, fine array<long>"), "sets")
    by_shingle = held.select("rep", F.explode("found").alias("shingle")).groupBy("shingle")
    lone = by_shingle.agg(F.min("rep").alias("rep"), F.count("*").alias("n")).filter("n = 1").groupBy("rep").agg(F.count("*").alias("lone"))
    n = F.size("found")
    return held.join(lone, "rep", "left").select("rep", n.alias("n"), (n - F.coalesce("lone", F.lit(0))).alias("n_shared"), "fine")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the smallest id that links reach and ``kept`` marks the
    document with that id.  ASCII letters count as lower case.  NULL and blank
    texts have no shingles and stay alone.  Rows that share an id count as one
    document when groups form; a row without an id joins only texts equal to
    its own.  Other columns are ignored, and an empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    sketched = stored(
        texts.mapInArrow(_sketches, f"id {kind}, n_shingles long, set_id binary, bands array<long>"), "sketches"
    )
    reps = sketched.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("rep"))
    members = sketched.select("id", "n_shingles", "set_id").join(reps, "set_id", "left")
    classes = sketched.join(reps.toDF("set_id", "id"), ["set_id", "id"]).select(
        F.col("id").alias("rep"), "n_shingles", "bands").dropDuplicates(["rep", "n_shingles"])

    banded = classes.select("rep", F.posexplode("bands").alias("band", "registers"))
    crowded = stored(banded.groupBy("band", "registers").agg(F.min("rep").alias("first"), F.count("*").alias("n")).filter("n > 1"), "crowded")
    meetings = stored(join_common_apart(banded, crowded, ["band", "registers"], "n").drop("n"), "meetings")
    texts = stored(rows_with_ids(texts, "id", meetings.select("rep").distinct()), "texts")

    starred = meetings.filter("first != rep").select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct()
    side = [classes.select(F.col("rep").alias(x), F.col("bands").alias(f"bands_{x}"), F.col("n_shingles").alias(f"n_{x}")) for x in "ab"]
    likely = starred.join(side[0], "a").join(side[1], "b").mapInArrow(_likely, f"a {kind}, b {kind}")
    links = _confirm(likely, texts)
    groups = stored(connected_components(links), "groups")

    labelled = meetings.select("band", "registers", "rep").join(groups.withColumnRenamed("id", "rep"), "rep", "left").withColumn(
        "component_id", F.coalesce("component_id", "rep"))
    apart = stored(_in_split_meetings(labelled), "apart")
    profiles = stored(_profiles(rows_with_ids(texts, "id", apart.select("rep").distinct())), "profiles").filter(
        f"100 * n_shared >= {PERCENT} * n")
    apart = _in_split_meetings(apart.join(profiles.select("rep"), "rep", "left_semi"))
    blocks = F.ceil(F.col("n_docs") / BLOCK).cast("int")
    sized = apart.join(apart.groupBy("band", "registers").agg(F.count("*").alias("n_docs")), ["band", "registers"])
    blocked = sized.withColumn("mine", F.pmod(F.xxhash64("rep"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    compared = blocked.join(profiles, "rep").join(classes.select("rep", "bands"), "rep").groupBy(
        "band", "registers", F.least("mine", "other"), F.greatest("mine", "other"))
    more = _confirm(compared.applyInArrow(_across_groups, f"a {kind}, b {kind}").distinct(), texts)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    return (
        members.join(groups.toDF("rep", "component_id"), "rep", "left")
        .select("id", "n_shingles", F.coalesce("component_id", "rep", "id").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns included, less all but one of each near-duplicate group.

    Each row is a document of its own, also where rows share an id or have none.
    """
    docs, key = with_row_key(docs, id_col)
    copies = stored(group_near_duplicates(docs, key, text_col).filter("not kept").select("id"), "copies")
    return rows_with_ids(docs, key, copies, "left_anti").drop(ROW_NUMBER)
