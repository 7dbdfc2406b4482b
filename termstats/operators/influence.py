"""Ranking accounts by who mentions whom (PageRank over mentions)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termstats.sinks.steps import keep

#: Share of its score that an account passes on to the accounts it mentions.
DAMPING = 0.85

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def mentioned_accounts(text: Column | str) -> Column:
    """Distinct accounts that tokens of a text begin with: ``@`` and ASCII letters, digits, underscores."""
    found = F.regexp_extract_all(text, F.lit(r"(?<![^ \t\n\x0B\f\r])@[A-Za-z0-9_]+"), F.lit(0))
    return F.array_distinct(F.transform(found, lambda name: F.translate(name, _UPPER, _LOWER)))


def mention_links(posts: DataFrame) -> DataFrame:
    """Each pair of an author and another account that they mention anywhere, once: ``author, account``."""
    author = F.translate("handle", _UPPER, _LOWER)
    return (
        posts.where("handle IS NOT NULL AND text IS NOT NULL")
        .select(author.alias("author"), F.explode(mentioned_accounts("text")).alias("account"))
        .where("author != account")
        .distinct()
    )


def account_influence(posts: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """How much the conversation turns to each account: ``handle, mentioned_by, score``.

    ``posts`` has ``handle`` and ``text``. A reader who follows mentions from account to account,
    and starts anew at any account with probability 0.15 or where an account mentions nobody,
    is at an account with probability ``score``. Scores sum to 1 and are within ``tolerance`` of
    the exact ones, relative. Accounts that neither mention nor are mentioned have no row.

    Starting anew reaches all accounts alike, so scores are in proportion to the visits
    of readers who set out once from each account and stop at dead ends. Each round moves these
    readers one mention on; few are left after some rounds, as most accounts mention nobody.

    Every join is by sorted parts: each side has a row for each account, and in every round a
    broadcast would collect them all in one place.
    """
    links = mention_links(posts)
    out = links.groupBy("author").agg((DAMPING / F.count("*")).alias("share"))
    links = keep(links.join(out.hint("merge"), "author"), "mentions")
    accounts = links.groupBy(F.col("account").alias("handle")).agg(F.count("*").alias("mentioned_by"))
    accounts = accounts.unionByName(links.select(F.col("author").alias("handle"), F.lit(0).cast("bigint").alias("mentioned_by")).distinct())
    accounts = keep(accounts.groupBy("handle").agg(F.max("mentioned_by").alias("mentioned_by")), "accounts")

    moving = accounts.select("handle", F.lit(1.0).alias("visits"))
    rounds = [moving]
    # An account has one visit at least, and those who move on decay by DAMPING a round.
    while (moving.agg(F.max("visits")).first()[0] or 0.0) * DAMPING / (1 - DAMPING) > tolerance / 2:
        passed = links.join(moving.withColumnRenamed("handle", "author").hint("merge"), "author")
        moving = keep(passed.groupBy(F.col("account").alias("handle")).agg(F.sum(F.col("share") * F.col("visits")).alias("visits")), "visits")
        rounds.append(moving)
    visits = keep(reduce(DataFrame.unionByName, rounds).groupBy("handle").agg(F.sum("visits").alias("visits")), "influence")
    total = visits.agg(F.sum("visits")).first()[0] or 1.0
    return accounts.join(visits.hint("merge"), "handle").select("handle", "mentioned_by", (F.col("visits") / total).alias("score"))
