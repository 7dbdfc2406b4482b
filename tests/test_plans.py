"""Plan shape: pruned scans, JVM-only expressions, broadcast watch-lists, bounded top-k."""

from __future__ import annotations

from termstats.plans import corpus, watchlist


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_word_counts_reads_only_text_and_stays_in_the_jvm(spark, sf001):
    df = corpus.word_counts(spark, sf001)
    plan = _physical(df)
    assert "ReadSchema: struct<text:string>" in df._jdf.queryExecution().toString() or "struct<text:string>" in plan
    assert "EvalPython" not in plan
    assert _optimized(df).count("split(") == 1
    assert "partial_count" in plan


def test_watch_list_is_broadcast_and_top_is_bounded(spark, sf001):
    df = watchlist.top_phrase_ranking(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in final or "TakeOrderedAndProject" in plan


def test_top_per_group_limits_before_the_shuffle(spark, sf001):
    plan = _physical(corpus.top_terms_per_user(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
