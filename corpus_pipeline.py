"""From raw documents to token ids for language-model training, in five stages.

Each stage is a function of (spark, docs, sf_dir) that returns the documents it keeps; each
result is written as Parquet and read again by the next stage. All stages but the last return
the columns of ``documents``. Rows without doc_id pass through the filters.

``run(spark, sf_dir)`` applies them to the ``documents`` table of a folder of tables, which
also holds ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.bpe import encode_documents
from termstats.llm.decontamination import benchmark_overlaps, plain_text, whole_line_matches
from termstats.llm.language_id import UNDETERMINED, held_out, identify_language
from termstats.llm.near_duplicates import near_duplicates
from termstats.llm.secret_scan import redact, scan_versions
from termstats.sinks.steps import keep, new_folder
from termstats.sources.tables import read_table

#: Texts whose likeliest language is less probable than this are rejected.
MIN_LANGUAGE_SCORE = 0.5

#: Texts are rejected whose bytes are this many times as surprising, in their likeliest language,
#: as those of the median labelled text of that language.
MAX_SURPRISE = 2

#: Benchmark items of fewer words tell nothing inside a sentence; they count as a line of their own.
MIN_ITEM_WORDS = 8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter, and those that no language explains well.

    If no document has a language, there is nothing to compare with and only the former go.
    """
    found = keep(identify_language(docs, docs.where(~held_out())), "languages")
    usual = (
        found.join(docs.select("doc_id", "lang"), "doc_id")
        .where("lang = lang_pred")
        .groupBy("lang_pred")
        .agg(F.percentile_approx("fit", 0.5).alias("usual"))
    )
    rejected = found.join(F.broadcast(usual), "lang_pred", "left").where(
        (F.col("lang_pred") != UNDETERMINED)
        & ((F.col("score") < MIN_LANGUAGE_SCORE) | (F.col("fit") < MAX_SURPRISE * F.col("usual")))
    )
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) | F.col("doc_id").isNull()
    return docs.where(written).join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    copies = near_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items, or a line that is a very short item."""
    items = read_table(spark, sf_dir, "benchmark", ["item_id", "text"])
    short = F.coalesce(F.size(F.split(plain_text("text"), " ")) < MIN_ITEM_WORDS, F.lit(False))
    leaks = benchmark_overlaps(docs, items.where(~short)).select("doc_id")
    leaks = leaks.unionByName(whole_line_matches(docs, items.where(short)).select("doc_id"))
    return docs.join(leaks.distinct(), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    found = scan_versions(docs, ["doc_id"], new_folder(spark, "secret-ledger")).where(F.size("spans") > 0)
    found = found.groupBy("blob").agg(F.first("spans").alias("spans"))
    text = redact(F.col("docs.text"), F.col("found.spans"))
    cleaned = F.when(F.col("found.blob").isNull(), F.col("docs.text")).otherwise(text)
    return (
        docs.alias("docs")
        .join(found.alias("found"), F.sha2(F.coalesce("docs.text", F.lit("")), 256) == F.col("found.blob"), "left")
        .select(*[cleaned.alias("text") if name == "text" else F.col(f"docs.`{name}`") for name in docs.columns])
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers."""
    return encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
