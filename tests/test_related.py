"""Related articles against a plain version, with one session of thousands of articles."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

from meterline.operators.related import related_articles


def plain(rows, best):
    sessions = defaultdict(set)
    for session, article in rows:
        if session is not None and article is not None:
            sessions[article].add(session)
    partners = defaultdict(list)
    for a, b in combinations(sessions, 2):
        shared = len(sessions[a] & sessions[b])
        if shared > 1:
            similarity = shared / len(sessions[a] | sessions[b])
            partners[a].append((-similarity, b, shared))
            partners[b].append((-similarity, a, shared))
    return {(a, rank + 1, b, shared, -similarity) for a, found in partners.items()
            for rank, (similarity, b, shared) in enumerate(sorted(found)[:best])}


def test_long_sessions_are_paired_in_blocks(spark):
    rng = random.Random(1)
    rows = [("endless", f"a{i}") for i in range(3000)]
    rows += [(f"s{i}", f"a{rng.randrange(3500)}") for i in range(400) for _ in range(rng.randrange(1, 30))]
    rows += [("again", f"a{i}") for i in range(0, 3000, 17)] + [(None, "a1"), ("s1", None)] * 3 + rows[:50]
    events = spark.createDataFrame(rows, "session_id string, article_id string").repartition(5)
    found = related_articles(events, best=4, block=128)
    assert {tuple(row) for row in found.collect()} == plain(rows, 4)
    assert related_articles(events.limit(0)).count() == 0


def test_block_size_does_not_change_the_result(spark):
    rng = random.Random(2)
    rows = [(f"s{rng.randrange(9)}", f"a{rng.randrange(40)}") for _ in range(300)]
    events = spark.createDataFrame(rows, "session_id string, article_id string")
    results = [{tuple(row) for row in related_articles(events, block=block).collect()} for block in (1, 7, 1000)]
    assert results[0] == results[1] == results[2] == plain(rows, 10)
