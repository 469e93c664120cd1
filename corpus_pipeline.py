"""Prepare a corpus for training: reject poor documents, drop near duplicates
and benchmark leaks, mix the sources, and write token-id files.

Every stage takes ``(spark, docs, source_dir)`` and returns a table that is
written as Parquet and read again as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.corpus import read_table
from martforge.llm.decontamination import drop_contaminated
from martforge.llm.near_duplicates import drop_near_duplicates
from martforge.llm.quality_rules import keep_good
from martforge.llm.source_mixing import mix
from martforge.llm.token_files import token_digests
from martforge.session import stage


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a leaked benchmark passage."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as its source's target asks for."""
    return mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token-id files and list what they hold of each document."""
    return token_digests(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's table."""
    docs = read_table(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
