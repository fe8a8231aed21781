"""Corpus reports: one function per operator, (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postcast.llm import (
    collocations, decontamination, language_id, language_model, licences, mixing, near_text, near_vectors, personal_data, shards, toxicity,
    url_filter,
)
from postcast.sources.tables import read_table


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document and whether it is kept."""
    return near_text.near_duplicate_report(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a backoff automaton and a word model."""
    return language_model.language_model_report(read_table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shards.shard_report(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifiers in every document."""
    return licences.licence_report(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mixture_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language_id.language_report(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations.collocation_report(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of each page is to be read."""
    return url_filter.url_report(read_table(spark, data_dir, "pages"))
