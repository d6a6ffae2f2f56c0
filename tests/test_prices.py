"""Price bars against plain Python, in any order of loads and after stops."""

import json
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from eventloom.streaming import prices


def expected(*events, bar_slots=prices.BAR_SLOTS):
    bars, seen = defaultdict(list), {}
    for r in (r for e in events for r in e.filter("event_name = 'px_PriceUpdate' AND decode_error IS NULL").collect()):
        seen[r.id] = json.loads(r.data)
    for key, d in seen.items():
        slot = int(d["publish_slot"])
        price = float(Fraction(int(d["price"])) * Fraction(10) ** d["expo"])
        bars[d["feed"], slot - slot % bar_slots].append((slot, key, price))
    return {k: (min(v)[2], max(p for *_, p in v), min(p for *_, p in v), max(v)[2], len(v)) for k, v in bars.items()}


def found(df):
    rows = df.collect()
    assert len({(r.feed, r.bar_start) for r in rows}) == len(rows)
    return {(r.feed, int(r.bar_start)): (r.open, r.high, r.low, r.close, r.updates) for r in rows}


def test_order_of_loads_and_stops(spark, scratch, monkeypatch):
    # Made-up updates: late and repeated ones, equal slots, negative prices, and slots above 63 bits.
    rows = [(f"{i:03d}", f"feed-{i % 3}", Decimal((i * 7919) % 40 + (1 << 63) * (i % 5 == 0)), (i * 31) % 17 - 8.0) for i in range(90)]
    updates = spark.createDataFrame(rows, "id string, feed string, publish_slot decimal(20,0), price double").checkpoint()
    bars = defaultdict(list)
    for key, feed, slot, price in rows:
        bars[feed, slot - slot % 10].append((slot, key, price))
    want = {k: (min(v)[2], max(p for *_, p in v), min(p for *_, p in v), max(v)[2], len(v)) for k, v in bars.items()}
    parts = [updates.filter(F.col("id").between(a, b)) for a, b in (("060", "089"), ("000", "039"), ("030", "070"))]

    for i, order in enumerate([parts, parts[::-1]]):
        table = prices.PriceBars(spark, f"{scratch}/{i}", 10)
        assert found(table.read()) == {}
        with monkeypatch.context() as m:  # the first load stops between its two tables
            m.setattr(table.bars, "add", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                table.add(order[0], "first")
        for part, name in zip(order, ["first", "second", None]):
            table.add(part, name)
        table.add(updates.limit(0))
        assert found(table.read()) == want
