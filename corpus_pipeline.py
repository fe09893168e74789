"""Corpus preprocessing pipeline: quality filtering, toxicity filtering, deduplication and packing.

Each stage takes ``(spark, docs, data_dir)``. Its output is written to the shared checkpoint directory
and read back by the next stage, so losing an executor never recomputes an earlier stage.

The filters leave retained rows unchanged, including any extra columns, and return an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemart.llm.cli import run_standalone
from titlemart.llm.near_duplicates import drop_near_duplicates
from titlemart.llm.quality import drop_low_quality
from titlemart.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    read_corpus_table,
    train_toxicity_model,
)
from titlemart.llm.toxicity import drop_toxic
from titlemart.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, using thresholds certified against their labels.

    Null and empty texts are dropped. A null language is its own stratum, and duplicates are kept
    or dropped together.
    """
    return drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a model on the confirmed toxic examples and drop the documents it flags.

    Documents scoring at or above the threshold are dropped. Null and empty texts get the lowest
    score. If there are no confirmed examples, all documents are kept.
    """
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null IDs sort last, null and empty texts form one group, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_standalone(run)
