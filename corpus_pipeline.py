"""From raw documents to training tokens, stage by stage.

Every stage takes what the stage before it kept. Between stages the documents
are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftwood.llm import bpe, exact_dedup, mixing, quality, simhash
from driftwood.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops what the rules learned from the table ``labels`` reject."""
    return quality.without_low_quality(docs, read_table(spark, folder, "labels"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of linked SimHash fingerprints."""
    return simhash.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and drops documents so that the sources meet their weights."""
    return mixing.repeated_to_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix as token ids, with digests of the ids and of the decoded text."""
    return bpe.token_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_duplicates),
    ("near-duplicates", near_duplicates),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
