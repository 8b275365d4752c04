"""Earliest arrival over timed links, and the last event before a time, against plain loops."""

import random

from eventlens.operators.reach import earliest_arrival, latest_before


def plain_arrival(starts, links):
    known = {}
    for node, since in starts:
        if node is not None and since is not None:
            known[node] = min(since, known.get(node, since))
    changed = True
    while changed:
        changed = False
        for source, target, until, arrives in links:
            if None not in (source, target, until) and source in known and known[source] <= until and arrives < known.get(target, 1e9):
                known[target] = arrives
                changed = True
    return known


def found_arrival(spark, starts, links):
    rows = earliest_arrival(spark.createDataFrame(starts, "node string, since double"),
                            spark.createDataFrame(links, "source string, target string, until long, arrives long")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.since for r in rows}


def test_chains_cycles_and_repeated_links(spark):
    links = [("a", "b", 5, 6), ("b", "c", 6, 6), ("c", "d", 5, 9), ("c", "e", 7, 8), ("e", "a", 8, 9), ("e", "b", 20, 21)] * 2
    links += [(None, "x", 9, 9), ("a", None, 9, 9), ("a", "y", None, 9), ("a", "a", 9, 1)]
    assert found_arrival(spark, [("a", 5.0), ("a", 7.0), ("z", 1.0), (None, 1.0)], links) == {"a": 5, "b": 6, "c": 6, "e": 8, "z": 1}
    assert found_arrival(spark, [], links) == {} and found_arrival(spark, [("a", 1.0)], []) == {"a": 1}


def test_random_links(spark):
    rng = random.Random(1)
    for _ in range(3):
        links = []
        for _ in range(150):
            until = rng.randrange(100)
            links.append((f"n{rng.randrange(40)}", f"n{rng.randrange(40)}", until, until + rng.randrange(3)))
        starts = [(f"n{rng.randrange(40)}", float(rng.randrange(40))) for _ in range(3)]
        assert found_arrival(spark, starts, links) == plain_arrival(starts, links)


def test_latest_event_before_a_time(spark):
    rng = random.Random(2)
    events = [(rng.choice("ab"), rng.randrange(200)) for _ in range(60)] + [("c", 50), (None, 3), ("a", None)]
    probes = [(rng.choice("abcd"), rng.randrange(220), k) for k in range(80)]
    want = {}
    for key, time, k in probes:
        before = [t for e, t in events if e == key and t is not None and t <= time]
        if before:
            want[k] = max(before)
    rows = latest_before(spark.createDataFrame(probes, "key string, time long, k int"), spark.createDataFrame(events, "key string, time long"),
                         ["key"], bucket=17).collect()
    assert {r.k: r.latest for r in rows} == want and len(rows) == len(want)
