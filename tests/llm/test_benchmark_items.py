"""The benchmark items are made up for the tests."""

from eventloom.llm import decontamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def found(table, items, docs):
    rows = decontamination.contaminated(table(DOCS, *docs), table(ITEMS, *items)).collect()
    return {r.doc_id: r.item_ids for r in rows}


def test_items_of_numbers_and_names_are_found_word_for_word(table):
    sums, other = "add 12 7 31 5 88 41 9 60 3 27 14", "add 13 7 32 5 89 41 8 60 2 27 15"
    names = "the Anna Omar Lucia Piotr Wei Ines Jonas Amina Karl Rosa"
    docs = [(1, f"see {sums} here"), (2, f"see {other} here"), (3, f"we met {names} today"), (4, names.replace("Wei", "Bo"))]
    assert found(table, [(1, sums), (2, names)], docs) == {1: [1], 3: [2]}


def test_short_items_are_found_only_as_whole_lines(table):
    docs = [(1, "yes we know what is it about"), (2, "first line\nWhat is it?\nlast line"), (3, "Yes"), (4, "oh yes")]
    assert found(table, [(1, "Yes"), (2, "What is it?")], docs) == {2: [2], 3: [1]}
