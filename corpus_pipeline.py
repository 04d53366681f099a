"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes the session, the documents that the stage before kept and the
data folder, and returns the documents it keeps; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import host_rules, mixing, near_text, queries, site_quality
from lodgelens.llm.tables import discard_stored, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def after_the_last(stage: Stage) -> Stage:
    """The stage, which first removes what earlier ones stored on their way.

    Results of earlier stages must be written out before, unless ``docs`` reads them.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        discard_stored(docs)
        return stage(spark, docs, sf_dir)

    return run_stage


@after_the_last
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or come from a source that mostly fails."""
    return host_rules.keep_sound_documents(docs)


@after_the_last
def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted to the folder's labels, finds poor."""
    return site_quality.keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


@after_the_last
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_text.keep_one_of_each_group(docs)


@after_the_last
def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them twice."""
    mixed, _ = mixing.mix_sources(docs, queries.word_count(), F.array("source"))
    return mixing.repeat_documents(mixed)


@after_the_last
def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return queries.encoded_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near-duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each starts from the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
