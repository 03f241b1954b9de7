"""Shortest rare sequences against counting every sequence of every length."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from logsift.operators.rare_sequences import COLUMNS, common_lengths, device_events, rankings, rare_sequences
from logsift.plans import hits
from tests.conftest import data_root

START = dt.datetime(2024, 3, 5)
SCHEMA = "hit_key string, ts timestamp, device_id string, tpl_id int"


def by_counting(rows, most=5, gap=dt.timedelta(minutes=30)):
    sessions, last = [], None
    for key, ts, device, template in sorted((r for r in rows if r[2] not in (None, "", "Unknown")), key=lambda r: (r[2], r[1], r[0])):
        if last is None or device != last[0] or ts - last[1] >= gap:
            sessions.append([])
        sessions[-1].append((template, ts, device))
        last = device, ts
    found, size, counts = {}, 1, {(): None}
    while True:
        places = defaultdict(list)
        for session in sessions:
            for i in range(len(session) - size + 1):
                places[tuple(e[0] for e in session[i:i + size])].append(session[i + size - 1])
        counts.update({s: len(p) for s, p in places.items()})
        for s, p in places.items():
            if size >= 3 and len(p) <= most and counts[s[1:]] > most and counts[s[:-1]] > most:
                found["->".join(map(str, s))] = (size, len(p), len({e[2] for e in p}),
                                                 counts[s[1:]] * counts[s[:-1]] / counts[s[1:-1]], max(e[1] for e in p))
        if not any(len(p) > most for p in places.values()):
            return found
        size += 1


def as_found(frame):
    rows = frame.collect()
    assert frame.columns == COLUMNS and len({r.sequence for r in rows}) == len(rows)
    return {r.sequence: tuple(r)[1:] for r in rows}


def made_up_hits():
    """Random events, a routine of 11 steps that breaks off now and then, and a long heartbeat."""
    draw = random.Random(3)
    rows, now = [], START
    for device in ["a", "b", "c", "Unknown", "", None]:
        for _ in range(12):
            templates = [draw.choice([0, 0, 1, 2]) for _ in range(draw.randrange(1, 12))]
            templates += [5, 6, 7, 5, 6, 8, 5, 6, 7, 9, 10][:draw.choice([11, 11, 11, 7])] + [draw.choice([1, 2])]
            for template in templates:
                rows.append((f"k{draw.random()}", now, device, template))
                now += dt.timedelta(seconds=draw.choice([0, 1, 1799]))
            now += dt.timedelta(seconds=1800)
    return rows + [(f"h{i:03}", now + dt.timedelta(minutes=i // 2), "beat", 3 if i != 45 else 4) for i in range(90)]


def test_sequences_equal_a_count_of_all_lengths(spark):
    rows = made_up_hits()
    for most in (5, 2):
        want = by_counting(rows, most)
        assert max(row[0] for row in want.values()) > 30
        assert as_found(rare_sequences(spark.createDataFrame(rows, SCHEMA), most)) == want


def test_only_places_with_a_common_pair_are_compared(spark):
    events = device_events(spark.createDataFrame(made_up_hits(), SCHEMA))
    at = {r.pos: r for r in events.collect()}
    pair = {pos: (r.tpl_id, at[pos + 1].tpl_id) for pos, r in at.items() if r.open}
    uses = Counter(pair.values())
    levels = rankings(events, 5)
    assert {r.pos: r.n for r in levels[1].where("n IS NOT NULL").collect()} == {pos: uses[p] for pos, p in pair.items() if uses[p] > 5}
    lengths = {r.pos: r.common for r in common_lengths(levels, 5).collect()}
    assert set(lengths) == {pos for pos, p in pair.items() if uses[p] > 5} and min(lengths.values()) == 2


def test_few_events_hold_no_rare_sequence(spark):
    for rows in ([], made_up_hits()[:5]):
        assert as_found(rare_sequences(spark.createDataFrame(rows, SCHEMA))) == {}


def test_sequences_of_all_devices(spark):
    # Smaller tables hold no rare sequence with common parts.
    tables = os.path.join(data_root(), "sf0.1")
    rows = [tuple(r) for r in hits.with_template_ids(
        hits.cleaned_hits(spark, tables)).select("hit_key", "ts", "device_id", "tpl_id").collect()]
    want = by_counting(rows)
    assert want and as_found(hits.rare_device_sequences(spark, tables)) == want
