"""Recommendations against a plain version of the popular list, and their promises."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from meterline.operators import recommend
from meterline.operators.recommend import popular_unread, recommend_articles
from meterline.plans import monitors
from meterline.schemas import MESSAGE_SCHEMA
from meterline.sources.tables import stored

SCHEMA = "user_id string, session_id string, article_id string, event_time timestamp"


def test_popular_unread_articles_match_a_plain_version(spark):
    rng = random.Random(3)
    pairs = {(f"u{rng.randrange(60)}", f"a{int(rng.random() ** 3 * 80)}") for _ in range(900)}
    pairs |= {("keen", article) for _, article in pairs} | {("nearly", article) for _, article in sorted(pairs)[3:9]}
    found = defaultdict(set)
    for r in popular_unread(spark.createDataFrame(sorted(pairs), "user_id string, article_id string"), 5).collect():
        found[r["user_id"]].add(r["article_id"])
    ranked = sorted(Counter(a for _, a in pairs).items(), key=lambda x: (-x[1], x[0]))
    for user in {u for u, _ in pairs}:
        assert found[user] == set([a for a, _ in ranked if (user, a) not in pairs][:5]), user


def test_lists_are_full_unread_and_blind_to_the_day(spark):
    rng = random.Random(4)
    day = dt.datetime(2025, 11, 9)
    rows = []
    for _ in range(1500):
        user = rng.randrange(40)
        rows.append((f"u{user}", f"s{user}-{rng.randrange(4)}", f"a{int(rng.random() ** 2 * 50)}", day + dt.timedelta(hours=rng.randrange(-90, 30))))
    rows += [(None, "s", "a1", day), ("u1", "s", None, day), ("u1", None, "a49", None), ("new", "s", "a1", day)] + rows[:20]
    views = spark.createDataFrame(rows, SCHEMA)
    found = recommend_articles(views, "2025-11-09").collect()
    past = {(u, a) for u, _, a, t in rows if u and a and t and t < day}
    that_day = {(u, a) for u, _, a, t in rows if u and a and t and day <= t < day + dt.timedelta(days=1)}
    lists = defaultdict(dict)
    for r in found:
        assert (r["user_id"], r["article_id"]) not in past
        assert r["read_that_day"] == ((r["user_id"], r["article_id"]) in that_day)
        lists[r["user_id"]][r["rank"]] = r["article_id"]
    articles = {a for _, a in past}
    for user in {u for u, _ in past}:
        size = min(10, len(articles) - len({a for u, a in past if u == user}))
        assert sorted(lists[user]) == list(range(1, size + 1)) and len(set(lists[user].values())) == size
    assert "new" not in lists
    blind = recommend_articles(views.where("event_time < '2025-11-09'"), "2025-11-09").collect()
    assert {(r["user_id"], r["rank"], r["article_id"]) for r in blind} == {(r["user_id"], r["rank"], r["article_id"]) for r in found}
    assert recommend_articles(views.limit(0), "2025-11-09").count() == 0


def test_views_are_stored_once_and_without_unused_fields(spark, tmp_path, monkeypatch):
    # Views made up for the test; the first message is delivered twice.
    read = [("u1", "a1", 7), ("u1", "a1", 7), ("u2", "a1", 7), ("u2", "a2", 8), ("u1", "a2", 9)]
    times = [f"2025-11-{day:02d}T10:00:00" for _, _, day in read]
    values = [json.dumps({"user_id": u, "article_id": a, "session_id": u, "timestamp": t, "category": "news"}) for (u, a, _), t in zip(read, times)]
    rows = [{"value": bytearray(v, "utf-8"), "topic": "news", "partition": 0, "offset": i} for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "news_messages.parquet"))
    kept = {}

    def noted(df, purpose):
        kept[purpose] = df.columns
        return stored(df, purpose)

    monkeypatch.setattr(monitors, "stored", noted)
    monkeypatch.setattr(recommend, "stored", noted)
    found = monitors.reader_recommendations(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("u1", 1, "a2", True)]
    assert kept["views"] == ["user_id", "session_id", "article_id", "event_time"]
    assert set(kept) == {"views", "readers-articles", "similar-articles", "popular-articles"}
