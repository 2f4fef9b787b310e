"""Readers for the corpus tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.sources.tables import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(get_table_path(data_dir, "pages"))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``doc_id`` of each document marked as high-quality and non-toxic in ``labels``."""
    labels = spark.read.parquet(get_table_path(data_dir, "labels"))
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")
