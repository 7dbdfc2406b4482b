"""The typed archive equals one built line by line in plain Python."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pytest
from feed_oracle import Reject, _Reader, parse_line

from termstats.operators.feed_archive import archive_feed
from termstats.plans.archive import build_post_archive
from termstats.sources.tables import read_post_lines


def _whole(kind, text):
    if kind not in ("string", "number") or not re.fullmatch("[0-9]+", text) or int(text) >= 2**63:
        return None
    return int(text)


def _time(text):
    try:
        return datetime.strptime(text, "%a %b %d %H:%M:%S %z %Y").astimezone(timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def _archive(lines):
    posts, deleted = {}, set()
    for _, value in sorted(lines):
        if parse_line(value) is None:
            continue
        reader = _Reader(value)
        reader.skip_ws()
        fields = reader.obj()
        get = lambda table, key: table.get(key, ("null", None))
        inner = lambda table, key: get(table, key)[1] if get(table, key)[0] == "object" else {}
        gone = _whole(*get(inner(inner(fields, "delete"), "status"), "id"))
        if gone is not None:
            deleted.add(gone)
        post_id, author = _whole(*get(fields, "id")), inner(fields, "user")
        if post_id is not None:
            word = lambda table, key: get(table, key)[1] if get(table, key)[0] != "object" else None
            name = word(author, "screen_name")
            written = _time(word(fields, "created_at"))
            posts[post_id] = (_whole(*get(author, "id")), name and f"@{name}", get(fields, "text")[1], word(fields, "lang"), written)
    return sorted((key, *post) for key, post in posts.items() if key not in deleted)


def _got(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted((*r[:5], r[5] and r[5].astimezone(timezone.utc).replace(tzinfo=None)) for r in rows)


def test_notices_and_odd_fields(spark, scratch):
    # Posts and notices made up for the test.
    values = [
        '{"delete":{"status":{"id":7,"user_id":1}}}',
        '{"id":7,"text":"deleted before it came"}',
        '{"id":8,"text":"deleted later"}',
        '{"delete":{"status":{"id_str":"8","id":"8"}}}',
        '{"id":9,"text":"old","lang":"en","user":{"id":5,"screen_name":"a"}}',
        '{"id":"9","text":null,"user":{"id":"6","screen_name":"b","id":7},"created_at":"Thu Jun 11 00:11:18 +0200 2026"}',
        '{"id":10,"text":"t","user":"none","lang":["x"],"created_at":"yesterday"}',
        '{"id":11,"user":{"id":{"a":1},"screen_name":null},"created_at":{"a":1}}',
        '{"id":1.5,"text":"x"}',
        '{"id":99999999999999999999,"text":"x"}',
        '{"id":-3,"text":"x"}',
        '{"delete":{"status":null}}',
        '{"delete":5,"id":12,"text":"t"}',
        "{id:13,'text':'t',\"user\":{screen_name:'c'}}",
        "broken {",
        '{"limit":{"track":5}}',
    ]
    lines = list(enumerate(values))
    df = spark.createDataFrame(lines, "line_id long, value string").repartition(3)
    for _ in range(2):  # a second run replaces the first
        assert _got(archive_feed(df, f"{scratch}/archive")) == _archive(lines)
    aside = spark.read.parquet(f"{scratch}/archive/lines").where("outcome = 'rejected'").select("line_id", "value").collect()
    assert [tuple(r) for r in aside] == [(14, "broken {")]
    assert archive_feed(df.limit(0), f"{scratch}/empty").collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_feed(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    lines = [tuple(r) for r in read_post_lines(spark, base, ["line_id", "value"]).collect()]
    assert _got(build_post_archive(spark, base)) == _archive(lines)


def test_the_reader_refuses_half_objects():
    with pytest.raises(Reject):
        _Reader('{"a":').obj()
