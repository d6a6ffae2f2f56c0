"""Tracing funds and the account history index, against plain Python."""

import os
import random

import pytest

from eventloom.functions.keys import holds_keys, key_finder
from eventloom.operators.tracing import reachable_accounts
from eventloom.plans import queries


def all_chains(transfers, source):
    """Follows every chain: states are (account, slot), so cycles end as slots only grow."""
    best, level, seen, hops = {}, {(source, float("-inf"))}, set(), 0
    while level:
        hops += 1
        level = {(to, slot) for a, at in level for frm, to, slot in transfers if frm == a and slot > at} - seen
        seen |= level
        for account, slot in level:
            if account != source:
                h, s = best.get(account, (hops, slot))
                best[account] = min(h, hops), min(s, slot)
    return best


@pytest.mark.parametrize("seed", range(4))
def test_reachable_accounts_equal_all_chains(spark, seed):
    rng = random.Random(seed)
    names = "abcdefghijklmnop"[:6 + 3 * seed]
    transfers = [(rng.choice(names), rng.choice(names), rng.randrange(12)) for _ in range(10 + 8 * seed)]
    rows = spark.createDataFrame(transfers * 2, "`from` string, `to` string, slot long")
    got = {r.account: (r.hops, r.first_slot) for r in reachable_accounts(rows, "a").collect()}
    assert got == all_chains(set(transfers), "a")


def test_shortest_and_earliest_chain_may_differ(spark):
    rows = [("s", "x", 9), ("s", "y", 1), ("y", "x", 2), ("x", "z", 5), ("x", "s", 10), ("s", "late", 11), ("z", "w", 5)]
    got = {tuple(r) for r in reachable_accounts(spark.createDataFrame(rows, "`from` string, `to` string, slot long"), "s").collect()}
    assert got == {("x", 1, 2), ("y", 1, 1), ("z", 3, 5), ("late", 1, 11)}


# The fields of the test tables' schemas that hold an account, by event.
NAMED = {"Transfer": ["from", "to"], "SwapExecuted": ["pool", "user"], "PoolCreated": ["pool", "mint_a", "mint_b"],
         "Settlement": ["payer", "merchant"], "Listed": ["mint", "seller"], "Sold": ["mint", "buyer", "seller"],
         "BidPlaced": ["bidder", "mint"], "VoteCast": ["voter"], "PriceUpdate": ["feed"], "FeedStale": ["feed"],
         "Deposit": ["reserve", "owner"], "Liquidation": ["liquidator", "borrower"], "Withdrawn": ["owner"]}


def test_keys_at_any_depth():
    types = [
        {"name": "Leg", "type": {"kind": "struct", "fields": [
            {"name": "owner", "type": "pubkey"}, {"name": "next", "type": {"option": {"defined": "Leg"}}}]}},
        {"name": "Way", "type": {"kind": "enum", "variants": [
            {"name": "None"}, {"name": "Via", "fields": [{"name": "by", "type": "[Pubkey; 2]"}, {"name": "note", "type": "string"}]}]}}]
    fields = [{"name": "legs", "type": {"vec": {"defined": {"name": "Leg"}}}}, {"name": "way", "type": {"defined": "Way"}},
              {"name": "payer", "type": "option<publicKey>"}, {"name": "text", "type": "string"}, {"name": "raw", "type": "vec<u8>"}]
    find = key_finder(fields, types)
    data = {"legs": [{"owner": "A", "next": {"owner": "B", "next": None}}, {"owner": "A", "next": None}],
            "way": {"variant": "Via", "by": ["C", "D"], "note": "A"}, "payer": None, "text": "A", "raw": [1]}
    assert find(data) == {("A", "legs.owner"), ("B", "legs.next.owner"), ("C", "way.by"), ("D", "way.by")}
    assert find(data | {"legs": [], "way": {"variant": "None"}, "payer": "E"}) == {("E", "payer")}
    assert holds_keys(fields, types) and not holds_keys(fields[3:], types)
    deep = {"owner": "Z", "next": None}
    for _ in range(3000):
        deep = {"owner": "Z", "next": deep}
    assert len(find(data | {"legs": [deep]})) == 3003
