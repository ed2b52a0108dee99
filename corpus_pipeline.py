"""Prepare a training corpus from a table of documents.

    from corpus_pipeline import run
    run(spark, "/data/tables")        # reads documents and benchmark

Each stage works on all that the one before kept. Its result is written to the
shared folder before the next stage reads it, so a lost executor costs at most
a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessel.llm.common import file_order, stored
from tessel.llm.decontaminate import drop_leaking_documents
from tessel.llm.mix import mix_documents
from tessel.llm.quality import keep_good_documents
from tessel.llm.simhash import drop_near_copies
from tessel.llm.tokens import default_tokenizer, encode_documents
from tessel.sources.tables import load_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking_documents(docs, load_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mix_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids in its own shuffled order; return each
    document's place in the store."""
    return encode_documents(docs, default_tokenizer(), order=file_order(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
