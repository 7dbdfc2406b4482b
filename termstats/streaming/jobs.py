"""Streaming versions of the feed ingest, word counts, watch-list ranking and hourly hashtags.

Sources are Parquet files or folders read as file streams (``maxBytesPerTrigger`` bounds
a micro-batch); a job run with ``available_now=True`` processes everything present
and stops with the final results in place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termstats.functions.text import hour_start, is_hashtag, tokens
from termstats.operators.counts import split_words
from termstats.operators.joins import bounded_broadcast
from termstats.operators.matching import match_phrases
from termstats.operators.ranking import top_n, top_n_per_group
from termstats.plans._common import input_key
from termstats.session import work_dir
from termstats.sinks import fs
from termstats.sources.feed import parse_feed
from termstats.sources.tables import POST_LINES_SCHEMA, POSTS_SCHEMA, read_watch_terms, table_path


#: Size of the files that one micro-batch takes on.
BATCH_BYTES = 4_000_000_000


def stream_table(
    spark: SparkSession, path: str, schema: str, max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """The Parquet files at ``path`` (a folder or a glob) as a stream of rows.

    New files that arrive there are picked up by later micro-batches;
    ``max_bytes_per_trigger`` bounds the size of one batch.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def _stream_of(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    """A table as a stream, whether it is one file or a folder of files.

    File streams take a single file only as a glob, so the last letter is written as one.
    """
    path = table_path(base_dir, name)
    return stream_table(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# Ingestion ---------------------------------------------------------------------


def start_feed_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed feed lines into ``out/outcome=post`` and ``out/outcome=rejected``.

    The Parquet file sink commits each batch's files in its own log, so with the
    checkpoint every line lands exactly once, in exactly one of the two folders.
    """
    parsed = parse_feed(lines.select("line_id", "value"))
    rows = parsed.select(
        "line_id",
        "id",
        "text",
        F.when(~F.col("accepted"), F.col("value")).alias("value"),
        F.when(F.col("accepted"), F.lit("post")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    writer = rows.writeStream.format("parquet").partitionBy("outcome").option("path", out).outputMode("append")
    return _run(writer, checkpoint, available_now)


def streamed_posts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "post").select("line_id", "id", "text")


def streamed_rejects(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "rejected").select("line_id", "value")


# Running aggregates ----------------------------------------------------------------


# Every this many micro-batches the update sink folds all updates into a snapshot.
COMPACT_EVERY = 50


def _update_sink(
    out: str,
    keys: Sequence[str],
    values: Sequence[str],
    after: Callable[[SparkSession], None] | None = None,
    compact_every: int = COMPACT_EVERY,
):
    """foreachBatch function storing a batch's updated rows under ``out/updates/batch=<id>``.

    A replayed batch rewrites its own folder, so the sink is idempotent. Every
    ``compact_every`` batches the current table is saved as
    ``out/snapshots/upto=<id>``, so readers need only the latest snapshot and the
    batches after it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id:012d}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            spark = batch.sparkSession
            current_table(spark, out, keys, values, None).write.mode("overwrite").parquet(
                f"{out}/snapshots/upto={batch_id:012d}"
            )
        if after is not None:
            after(batch.sparkSession)

    return write


def _latest_snapshot(spark: SparkSession, out: str) -> int | None:
    names = [d for d in fs.child_dirs(spark, f"{out}/snapshots") if d.startswith("upto=")]
    done = [int(d.split("=", 1)[1]) for d in names if fs.exists(spark, f"{out}/snapshots/{d}/_SUCCESS")]
    return max(done) if done else None


def current_table(
    spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str], empty_schema: str | None
) -> DataFrame:
    """The current value of each key: its row from the latest batch that updated it.

    Reads the latest complete snapshot and only the update batches after it
    (partition pruning on ``batch``).
    """
    path = f"{out}/updates"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    updates = spark.read.parquet(path)
    upto = _latest_snapshot(spark, out)
    if upto is not None:
        snapshot = spark.read.parquet(f"{out}/snapshots/upto={upto:012d}").withColumn("batch", F.lit(upto))
        updates = updates.where(F.col("batch") > F.lit(upto)).unionByName(snapshot.select(*updates.columns))
    latest = F.max_by(F.struct(*values), F.col("batch")).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def start_word_counts(
    posts: DataFrame, out: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Running occurrences of each token, updated as posts arrive."""
    counts = split_words(posts.select("text")).groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))
    sink = _update_sink(out, ["term"], ["cnt"], compact_every=compact_every)
    writer = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(writer, checkpoint, available_now)


def start_hourly_hashtags(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running hashtag counts per UTC hour of writing; late posts still update their hour.

    No watermark is set, so no window is ever closed and nothing is dropped; the
    state holds one entry per (hour, hashtag).
    """
    hour = F.window("created_at", "1 hour").start
    rows = posts.select(hour.alias("window_start"), F.explode(tokens("text")).alias("term"))
    counts = rows.where(is_hashtag("term")).groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("cnt"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_update_sink(out, ["window_start", "term"], ["cnt"]))
    return _run(writer, checkpoint, available_now)


def start_top_phrases(
    posts: DataFrame, watch_terms: DataFrame, out: str, checkpoint: str, n: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Running counts of watch-listed tokens, with the top ``n`` entries re-ranked after every batch.

    Tokens are cut to watch-listed terms by a stream-static semi-join against the
    distinct entries (broadcast once counted small), so the state holds one count per
    watch term.
    After each batch the ranking is recomputed from the current counts and written
    to ``out/ranking`` (replacing the previous one).
    """
    distinct_terms = bounded_broadcast(watch_terms.select("term").distinct(), bounded_by=watch_terms)
    words = split_words(posts.select("text")).join(distinct_terms, "term", "left_semi")
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("cnt"))

    def rerank(spark: SparkSession) -> None:
        current = current_table(spark, out, ["term"], ["cnt"], "term STRING, cnt BIGINT")
        ranked = top_n(match_phrases(current, watch_terms).select("term", "cnt"), n)
        ranked.write.mode("overwrite").parquet(f"{out}/ranking")

    writer = counts.writeStream.outputMode("update").foreachBatch(_update_sink(out, ["term"], ["cnt"], after=rerank))
    return _run(writer, checkpoint, available_now)


def start_top_phrases_per_hour(
    posts: DataFrame, watch_terms: DataFrame, out: str, checkpoint: str, n: int = 10, available_now: bool = True
) -> StreamingQuery:
    """Running counts of watch-listed tokens per UTC hour, with each hour's top ``n`` re-ranked after every batch.

    Late posts still update their hour: no watermark is set, and the state holds one count
    per hour and watch term used in it. The rankings are written to ``out/ranking``
    (replacing the previous ones).
    """
    distinct_terms = bounded_broadcast(watch_terms.select("term").distinct(), bounded_by=watch_terms)
    hourly = posts.select("text", hour_start("created_at").alias("window_start"))
    words = split_words(hourly, keep=["window_start"]).join(distinct_terms, "term", "left_semi")
    keys = ["window_start", "term"]
    counts = words.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))

    def rerank(spark: SparkSession) -> None:
        current = current_table(spark, out, keys, ["cnt"], "window_start TIMESTAMP, term STRING, cnt BIGINT")
        matched = match_phrases(current, watch_terms, by=["window_start"]).select("window_start", "term", "cnt")
        top_n_per_group(matched, ["window_start"], n).write.mode("overwrite").parquet(f"{out}/ranking")

    writer = counts.writeStream.outputMode("update").foreachBatch(_update_sink(out, keys, ["cnt"], after=rerank))
    return _run(writer, checkpoint, available_now)


# Jobs over a folder of tables ------------------------------------------------------


def _dirs(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    root = work_dir(spark, "streams", job, input_key(base_dir))
    return f"{root}/out", f"{root}/checkpoint"


def streaming_ingest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the feed lines into posts and rejects; return the posts sink."""
    out, checkpoint = _dirs(spark, "ingest_posts", base_dir)
    lines = _stream_of(spark, base_dir, "post_lines", POST_LINES_SCHEMA)
    start_feed_ingest(lines, out, checkpoint)
    return streamed_posts(spark, out)


def streaming_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archive and keep running word counts; return the current counts."""
    out, checkpoint = _dirs(spark, "word_counts", base_dir)
    start_word_counts(_stream_of(spark, base_dir, "posts", POSTS_SCHEMA), out, checkpoint)
    return current_table(spark, out, ["term"], ["cnt"], "term STRING, cnt BIGINT")


def streaming_hourly_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archive and keep hourly hashtag counts; return the current counts."""
    out, checkpoint = _dirs(spark, "hourly_hashtags", base_dir)
    start_hourly_hashtags(_stream_of(spark, base_dir, "posts", POSTS_SCHEMA), out, checkpoint)
    return current_table(spark, out, ["window_start", "term"], ["cnt"], "window_start TIMESTAMP, term STRING, cnt BIGINT")


def streaming_top_phrases(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Stream the archive and keep the top ten watch entries current; return the ranking."""
    out, checkpoint = _dirs(spark, "top_phrases", base_dir)
    watch = read_watch_terms(spark, base_dir)
    start_top_phrases(_stream_of(spark, base_dir, "posts", POSTS_SCHEMA), watch, out, checkpoint, n)
    return spark.read.parquet(f"{out}/ranking")


def streaming_top_phrases_per_hour(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Stream the archive and keep each hour's top ten watch entries current; return the rankings."""
    out, checkpoint = _dirs(spark, "top_phrases_per_hour", base_dir)
    watch = read_watch_terms(spark, base_dir)
    start_top_phrases_per_hour(_stream_of(spark, base_dir, "posts", POSTS_SCHEMA), watch, out, checkpoint, n)
    return spark.read.parquet(f"{out}/ranking")
