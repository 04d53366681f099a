"""The ready-made corpus queries return their columns in the stated order, one row for each row they read."""

from __future__ import annotations

import pytest

from lodgelens.llm import queries

COLUMNS = {
    "url_verdicts": ("pages", ["page_id", "host", "path", "rule", "verdict"]),
    "source_mix": ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    "fill_in_middle": ("documents", ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]),
    "shared_lines": ("documents", ["doc_id", "n_lines", "n_dropped", "kept_sha256"]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, data_root, name):
    table, columns = COLUMNS[name]
    folder = f"{data_root}/sf0.001"
    result = getattr(queries, name)(spark, folder)
    assert result.columns[: len(columns)] == columns
    assert result.count() == spark.read.parquet(f"{folder}/{table}.parquet").count()
