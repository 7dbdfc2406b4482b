"""Scanning every version of every file for secrets, each distinct content once.

Versions are addressed by the SHA-256 of their content (a blob). A ledger in shared storage
holds one row for each blob and rule set that has been scanned, with what was found. A run
scans only the pairs that the ledger lacks, adds them to it, and joins the findings back to
all paths and versions with that content. Changed rules have a new version, so that all blobs
are scanned again for them.

Only Spark expressions run here. Where a match lies follows from the texts between matches
(``split``) and the matches themselves (``regexp_extract_all``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.session import work_dir


class Rule(NamedTuple):
    """A kind of secret: its pattern (Java syntax), and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: The first three are the base rules.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    # The whole key, or all that follows its first line if the last one is missing.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[\s\S]*?(?:-----END [A-Z ]{0,30}PRIVATE KEY-----|\z)"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"
_LEDGER = f"blob string, spans {_SPANS}, rules string"


def rules_version(rules: Sequence[Rule]) -> str:
    """A short name for a set of rules that changes whenever one of them does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """Where a rule matches, in code points, leftmost first and without overlaps."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("checked"),
    )
    nothing = F.array().cast(_SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["before"]
        end = start + piece["size"]
        span = F.struct(
            start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        found = F.when(piece["checked"] >= rule.min_length, F.concat(state["spans"], F.array(span)))
        return F.struct(F.coalesce(end, start).alias("at"), F.coalesce(found, state["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """All spans of a text that a rule matches, by start, then in the order of the rules."""
    return F.array_sort(F.concat(*(_rule_spans(text, rule, k) for k, rule in enumerate(rules))))


def scan_versions(
    versions: DataFrame, keys: Sequence[str], ledger: str, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Findings in every version of ``versions``, scanning only content that ``ledger`` lacks.

    ``keys`` are the columns that name a version (a path, a commit); other columns but the
    text are ignored. Returns for each row the keys, ``blob`` and ``spans``, an array of
    ``start, place, end, kind`` (code points, end exclusive; place is that of the rule). A
    null text is empty. Rows with equal content share one scan; repeated rows stay.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(*keys, F.sha2(content, 256).alias("blob"), content.alias("content"))
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules") == version)
    (
        addressed.groupBy("blob")
        .agg(F.first("content").alias("content"))
        .join(known.select("blob"), "blob", "left_anti")
        .select("blob", find_secrets(F.col("content"), rules).alias("spans"), F.lit(version).alias("rules"))
        .write.mode("append")
        .parquet(ledger)
    )
    found = (
        spark.read.schema(_LEDGER)
        .parquet(ledger)
        .where((F.col("rules") == version) & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.first("spans").alias("spans"))
    )
    return (
        addressed.drop("content")
        .join(found, "blob", "left")
        .select(*keys, "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of each span; spans that overlap are replaced together."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] < state["at"], "").otherwise(F.concat(between, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], added).alias("text"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def _of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document of a folder of tables: counts, a digest of the base findings, and all spans.

    The ledger stays in the shared folder, so that another run scans only texts that are new.
    """
    found = scan_versions(read_documents(spark, folder), ["doc_id"], work_dir(spark, "secret-ledger"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
