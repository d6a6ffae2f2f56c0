import random

from eventloom.llm import near_duplicates


def test_pairs_in_crowded_or_very_large_nodes_are_found(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 300)  # less than one of these sets
    r, rows = random.Random(4), []
    shared = [f"shared{i}" for i in range(250)]
    for pair in range(40):
        own = [f"own{pair}x{i}" for i in range(150)]
        for copy in range(2):
            rows.append((2 * pair + copy, " ".join([*shared, *own, *(f"end{r.random()}" for _ in range(40))]), "s"))
    found = near_duplicates.duplicate_classes(table("doc_id long, text string, source string", *rows), width=2)
    paired = sum(r.doc_id % 2 == 1 and r["first"].doc_id == r.doc_id - 1 for r in found.collect())
    assert paired >= 38


def test_two_sets_larger_than_a_node_are_compared(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 1)
    r, rows = random.Random(5), []
    for i in range(24):
        own = [f"own{i // 2}x{k}" for k in range(400)]
        rows.append((i, " ".join([*own, *(f"end{r.random()}" for _ in range(40))]), "s"))
    found = near_duplicates.duplicate_classes(table("doc_id long, text string, source string", *rows), width=2)
    assert {r["first"].doc_id for r in found.collect()} == set(range(0, 24, 2))
