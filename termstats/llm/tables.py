"""Reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termstats.sources.tables import read_table


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of tables: ``doc_id`` and ``text``."""
    return read_table(spark, folder, "documents", ["doc_id", "text"])
