"""Influence, phrases, bursts, topics, sessions and periods against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from text_oracle import tokens

from termstats.operators import influence, topics
from termstats.operators.bursts import hashtag_bursts
from termstats.operators.influence import account_influence
from termstats.operators.counts import ngram_counts
from termstats.operators.phrases import multiword_phrase_counts
from termstats.operators.search import search, write_search_index
from termstats.operators.sessions import author_sessions
from termstats.operators.topics import assign_topics
from termstats.plans import conversations, discovery, estimates, watchlist
from termstats.sources.tables import read_posts, read_watch_terms


def _scores(rows):
    """Exact scores, from the linear equations that they solve."""
    links = defaultdict(set)
    for handle, text in rows:
        for token in tokens(text) if handle is not None else []:
            found = re.match(r"@[A-Za-z0-9_]+", token)
            if found and found[0].lower() != handle.lower():
                links[handle.lower()].add(found[0].lower())
    names = sorted({*links, *itertools.chain.from_iterable(links.values())})
    place = {name: k for k, name in enumerate(names)}
    matrix = np.zeros((len(names), len(names)))
    for author, accounts in links.items():
        matrix[[place[a] for a in accounts], place[author]] = 1 / len(accounts)
    matrix[:, [place[name] for name in names if name not in links]] = 1 / max(len(names), 1)
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15 / max(len(names), 1)))
    return {name: (sum(name in a for a in links.values()), score) for name, score in zip(names, solved)}


def _assert_scores(df, rows):
    got, want = {r.handle: (r.mentioned_by, r.score) for r in df.collect()}, _scores(rows)
    assert got.keys() == want.keys()
    for name, (mentioned_by, score) in want.items():
        assert got[name] == (mentioned_by, pytest.approx(score, rel=1e-3)), name


def test_influence_of_accounts(spark, sf0001):
    # Mentions made up for the test: a circle, a chain to a dead end, oneself, and repeats.
    rows = [("@A", "@b hi\t@C!"), ("@a", "@B again"), ("@b", "@a"), ("@c", "@d"), ("@d", "@D me"), ("@e", "x@a no"), (None, "@a"), ("@f", None), ("@g", "@h,@i")]
    _assert_scores(account_influence(spark.createDataFrame(rows, "handle string, text string")), rows)
    assert account_influence(spark.createDataFrame([], "handle string, text string")).collect() == []
    posts = [tuple(r) for r in read_posts(spark, sf0001, ["handle", "text"]).collect()]
    _assert_scores(conversations.account_influence(spark, sf0001), posts)


def test_influence_collects_no_accounts(spark, monkeypatch):
    rows = [("@a", "@b"), ("@b", "@c @a"), ("@c", "@a")]
    plans, keep = [], influence.keep
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(influence, "keep", lambda df, name: plans.append(plan(df)) or keep(df, name))
    scores = account_influence(spark.createDataFrame(rows, "handle string, text string"))
    assert len(plans) > 3 and not any("Broadcast" in p for p in [*plans, plan(scores)])
    _assert_scores(scores, rows)


def _phrase_counts(texts, entries):
    split = [tokens(text) for text in texts]
    out = []
    for number, term in entries:
        words = [word for word in tokens(term) if word]
        if words:
            out.append((number, term, sum(t[k : k + len(words)] == words for t in split for k in range(len(t)))))
    return sorted(out)


def test_phrases_of_several_words(spark, sf0001):
    texts = ["a b a b a", " a  b\na", "", None, "  ", "b", "c d e f g"]
    entries = list(enumerate(["a b a", "a", "b\t a", "", " ", "d e f g h", "c d e f", "g", "a b a", "x y"]))
    got = multiword_phrase_counts(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame(entries, "entry_no long, term string"))
    assert sorted(tuple(r) for r in got.collect()) == _phrase_counts(texts, entries)
    posts = [r.text for r in read_posts(spark, sf0001, ["text"]).collect()]
    watch = [tuple(r) for r in read_watch_terms(spark, sf0001).select("entry_no", "term").collect()]
    assert sorted(tuple(r) for r in watchlist.multiword_phrase_counts(spark, sf0001).collect()) == _phrase_counts(posts, watch)


def _bursts(rows):
    """The cheapest of all ways to name the days, each tried."""
    days = sorted({day for day, _ in rows})
    posts = Counter(day for day, _ in rows)
    used = Counter((tag, day) for day, text in rows for tag in set(tokens(text)) if tag.startswith("#") and len(tag) > 1)
    out = []
    for tag in {tag for tag, _ in used}:
        usual = sum(used[tag, d] for d in days) / len(rows)
        if 2 * usual >= 1:
            continue
        cost = lambda day, q: -(used[tag, day] * math.log(q) + (posts[day] - used[tag, day]) * math.log(1 - q))
        gain = [cost(day, usual) - cost(day, 2 * usual) for day in days]
        ways = []
        for way in itertools.product((0, 1), repeat=len(days)):
            enter = sum(b > a for a, b in zip((0, *way), way))
            ways.append((round(enter * math.log(len(days)) - sum(g for g, w in zip(gain, way) if w), 9), sum(way), way))
        best = min(ways)[2]
        for burst, run in itertools.groupby(range(len(days)), key=lambda k: best[k]):
            run = list(run)
            if burst:
                out.append((tag, days[run[0]], days[run[-1]], sum(used[tag, days[k]] for k in run), round(sum(gain[k] for k in run), 6)))
    return sorted(out)


def test_bursts_are_the_cheapest_explanation(spark):
    draw, rows = random.Random(12), []
    for k in range(9):
        busy = "#goal" if k in (3, 4) else "#calm"
        for _ in range(40):
            rows.append((date(2026, 6, 11 + k + (k > 5)), " ".join(draw.choice([busy, "#a", "#b #b", "x", "y", "#", "z"]) for _ in range(2))))
    timed = [(datetime(d.year, d.month, d.day, 12, tzinfo=timezone.utc), text) for d, text in rows]
    got = [(r.term, r.first_day, r.last_day, r.posts, round(r.weight, 6)) for r in hashtag_bursts(spark.createDataFrame(timed, "created_at timestamp, text string")).collect()]
    assert sorted(got) == _bursts(rows) and any(r[:3] == ("#goal", date(2026, 6, 14), date(2026, 6, 15)) for r in got)
    assert hashtag_bursts(spark.createDataFrame([], "created_at timestamp, text string")).collect() == []


def test_sessions_join_over_hours_and_late_posts(spark):
    start = datetime(2026, 6, 11, 23, 50, tzinfo=timezone.utc)
    minutes = [0, 30, 60, 90, 121, 121, 500, 529, 560]
    rows = [(1, 100 + k, start + timedelta(minutes=m)) for k, m in enumerate(minutes)]
    rows += [rows[0], (1, 100, start), (None, 5, start), (2, 7, start)]
    got = author_sessions(spark.createDataFrame(rows[::-1], "user_id long, post_id long, created_at timestamp")).collect()
    spans = sorted((r.user_id, (r.session_start.astimezone(timezone.utc) - start) // timedelta(minutes=1), (r.session_end - r.session_start) // timedelta(minutes=1), r.posts) for r in got)
    assert spans == [(1, 0, 90, 4), (1, 121, 0, 2), (1, 500, 29, 2), (1, 560, 0, 1), (2, 0, 0, 1)]


def test_topics_share_words(spark, sf001):
    posts = {r.post_id: r.topic for r in discovery.post_topics(spark, sf001).collect()}
    rows = read_posts(spark, sf001, ["post_id", "received_at", "text"]).collect()
    latest = {}
    for row in rows:
        latest[row.post_id] = max(latest.get(row.post_id, (row.received_at, False, "")), (row.received_at, row.text is not None, row.text or ""))
    texts = {post_id: text if known else None for post_id, (_, known, text) in latest.items()}
    assert posts.keys() == texts.keys() and all((posts[k] is None) == (not (t or "").strip(" \t\n\x0b\f\r")) for k, t in texts.items())
    pairs = Counter((posts[k], token) for k, t in texts.items() if posts[k] is not None for token in set(tokens(t)))
    held = Counter()
    for (_, token), n in pairs.items():
        held[token] += n
    pairs = {key: n for key, n in pairs.items() if held[key[1]] >= 20}
    total, by_topic = sum(pairs.values()), Counter()
    for (topic, _), n in pairs.items():
        by_topic[topic] += n
    assert sum(n / total * math.log(n * total / (by_topic[topic] * held[token])) for (topic, token), n in pairs.items()) >= 0.2


def test_topics_are_learnt_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(topics, "PART_POSTS", 100, raising=False)
    posts = spark.range(0, 1000, 1, 1).selectExpr("id AS post_id", "concat('w', id % 7, ' v', id % 5) AS text")
    sizes, fit = [], topics.Pipeline.fit
    seen = lambda self, df: sizes.extend(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) or fit(self, df)
    monkeypatch.setattr(topics.Pipeline, "fit", seen)
    assert assign_topics(posts).where("topic BETWEEN 0 AND 9").count() == 1000
    assert sum(sizes) == 1000 and max(sizes) <= 150


def test_topics_of_few_posts(spark):
    few = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "one two")], "post_id long, text string")
    assert [r.post_id for r in assign_topics(few).where("topic IS NOT NULL").collect()] == [4]
    assert assign_topics(few.limit(0)).count() == 0


def test_authors_of_any_period(spark, sf001):
    users = defaultdict(set)
    for row in read_posts(spark, sf001, ["user_id", "created_at"]).collect():
        if row.user_id is not None:
            users[row.created_at.astimezone(timezone.utc).date()].add(row.user_id)
    got = {(r.first_day, r.last_day): r.users for r in estimates.unique_authors_any_period(spark, sf001).collect()}
    days = sorted(users)
    assert got.keys() == {(a, b) for a in days for b in days if a <= b}
    for (first, last), n in got.items():
        assert n == pytest.approx(len(set().union(*(users[d] for d in days if first <= d <= last))), rel=0.02)


@pytest.fixture()
def one_part(spark):
    """A session that puts all shuffled rows into one part, unless told how many."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_search_index_has_parts_of_bounded_size(one_part, scratch):
    text = "array_join(transform(sequence(1, 100), k -> concat('w', (id * 7 + k * k) % 5000)), ' ')"
    posts = one_part.range(0, 25_000, 1, 1).selectExpr("id AS post_id", f"{text} AS text")
    write_search_index(posts, scratch)
    words = one_part.read.parquet(f"{scratch}/words")
    sizes = [r["count"] for r in words.groupBy(words["_metadata.file_path"]).count().collect()]
    assert words.agg({"uses": "sum"}).first()[0] == 2_500_000 and max(sizes) <= 1_200_000
    found = search(one_part, scratch, one_part.createDataFrame([("w1",), ("none",)], "term string"), 3).collect()
    assert sorted((r.term, r.rank) for r in found) == [("w1", 1), ("w1", 2), ("w1", 3)]


def test_ngrams_are_counted_in_parts_of_bounded_size(one_part):
    # One text in many copies: they must not meet in one part either.
    posts = one_part.range(0, 20_000, 1, 1).selectExpr("repeat('ab cd ', 200) AS text")
    counts = ngram_counts(posts, 2)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert int(re.search(r"RepartitionByExpression \[_row#\d+L?\], (\d+)", plan)[1]) == 4
    assert {r.term: r.cnt for r in counts.collect()} == {"ab cd": 4_000_000, "cd ab": 3_980_000}
