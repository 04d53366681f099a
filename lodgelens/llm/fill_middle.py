"""Fill-in-the-middle training texts: a document's units moved so that its middle comes last.

Each text is cut into lines.  Two seeded draws choose where the prefix and the
middle end, and the three pieces are written out behind marks, so that a model
learns to fill a gap from both sides.  All texts of an Arrow batch are cut,
sorted into pieces and joined again by column operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Order of the pieces by form: prefix, suffix, middle; or suffix first.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Bytes of text that are taken apart at a time.
SLICE_BYTES = 32 << 20


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All lines with their line ends in one array, the text that each is from, and its ordinal there."""
    split = pc.split_pattern(texts, "\n")
    parts, parent = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    last = np.append(parent[1:] != parent[:-1], True) if len(parent) else np.empty(0, bool)
    lines = pc.binary_join_element_wise(parts, pc.if_else(pa.array(last), "", "\n"), "")
    filled = pc.not_equal(lines, "")
    lines, parent = lines.filter(filled), parent[filled.to_numpy(zero_copy_only=False)]
    starts = np.searchsorted(parent, np.arange(len(texts)))
    return lines, parent, np.arange(len(parent)) - starts[parent]


def _pieces(lines: pa.Array, parent: np.ndarray, chosen: np.ndarray, n_texts: int) -> pa.Array:
    """The chosen lines of each text, joined."""
    offsets = np.searchsorted(parent[chosen], np.arange(n_texts + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), lines.filter(pa.array(chosen))), "")


def _rearranged(batch: pa.RecordBatch, percent: int, suffix_first_percent: int) -> pa.RecordBatch:
    texts = batch.column("text")
    draws = [batch.column(f"draw{k}").to_numpy() for k in range(1, 5)]
    lines, parent, ordinal = _lines(texts)
    n = np.bincount(parent, minlength=len(texts)).astype(np.int64)
    ends = np.sort([draws[0] % (n + 1), draws[1] % (n + 1)], axis=0)
    first, last = ordinal < ends[0][parent], ordinal >= ends[1][parent]
    piece = {PREFIX: first, MIDDLE: ~first & ~last, SUFFIX: last}
    piece = {mark: _pieces(lines, parent, chosen, len(texts)) for mark, chosen in piece.items()}
    marked = pc.match_substring_regex(texts, "|".join(piece)).to_numpy(zero_copy_only=False)
    plain = pa.array((n == 0) | marked | (draws[2] % 100 >= percent))
    suffix_first = pa.array(draws[3] % 100 < suffix_first_percent)
    moved = {
        form: pc.binary_join_element_wise(*(part for mark in order for part in (pa.scalar(mark), piece[mark])), "")
        for form, order in ORDERS.items()
    }
    none = pa.scalar(None, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            batch.column("id"), pa.array(n),
            pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
            *(pc.if_else(plain, none, pc.utf8_length(piece[mark]).cast(pa.int64())) for mark in (PREFIX, MIDDLE)),
            pc.if_else(plain, texts, pc.if_else(suffix_first, moved["spm"], moved["psm"])),
        ],
        names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
    )


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with some ``SLICE_BYTES`` of text each; one row at least."""
    sizes = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)
    run = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.append(np.flatnonzero(np.append(True, run[1:] != run[:-1])), len(run))
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        yield batch.slice(start, end - start)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100,
                   suffix_first_percent: int = 50) -> DataFrame:
    """``(id, n_units, form, prefix_chars, middle_chars, output)`` for every row.

    ``form`` is ``psm`` or ``spm`` by the order of the pieces in ``output``, or
    ``plain`` where the text stays as it is: ``100 - percent`` percent of the
    texts, empty ones, and those that hold a mark themselves.  The draws
    depend on the seed and the id alone, so a rerun gives the same pieces and
    rows that share an id are cut alike, as far as their lengths allow.  A
    NULL text counts as empty, a NULL id as the text ``null``.  Other columns
    are ignored; an empty table gives an empty one.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *(F.conv(F.substring(draws, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k + 1}") for k in range(4)))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from (_rearranged(part, percent, suffix_first_percent) for part in _slices(batch))

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(rearranged, f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    pieces = F.split(output, "|".join(ORDERS["psm"]))
    original = {
        form: F.concat(*(F.get(pieces, F.lit(1 + order.index(mark))) for mark in (PREFIX, MIDDLE, SUFFIX)))
        for form, order in ORDERS.items()
    }
    return F.when(form == "psm", original["psm"]).when(form == "spm", original["spm"]).otherwise(output)
