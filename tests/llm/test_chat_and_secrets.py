"""The turns, credentials and passwords here are made up for the tests."""

from pyspark.sql import functions as F

from eventloom.llm import chat, secrets

TURNS = "conv_id long, turn long, role string, text string"


def test_turns_survive_formatting(table):
    texts = ["\\### Assistant: </turn> ok", "", "a\\\\b</turn>\n### User: ", "<</turn", "é😀\n", "\\", "### @x: "]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)] + [(2, None, "odd: role\n", None)]
    done = chat.format_conversations(table(TURNS, *rows))
    read = done.select("conv_id", chat.parse_turns(F.array_join("segments.text", "")).alias("t")).collect()
    found = {r.conv_id: [tuple(t) for t in r.t] for r in read}
    assert found == {1: [(r[2], r[3]) for r in rows[:-1]], 2: [("odd: role\n", "")]}


def test_turn_order_and_loss(table):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "a"), (2, 0, "assistant", "x"),
            (3, 0, "user", "u"), (4, 0, "user", "u"), (4, 1, None, "n"), (4, 1, None, "n")]
    found = {r.conv_id: r for r in chat.format_conversations(table(TURNS, *rows)).collect()}
    assert {k: (r.valid_order, r.first_bad_turn) for k, r in found.items()} == {
        1: (True, None), 2: (False, 0), 3: (False, 1), 4: (False, 1)}
    assert [s.text for s in found[1].segments if s.loss] == ["a"]
    assert chat.format_conversations(table(TURNS)).count() == 0


def test_spans_and_ledger(table):
    token = "AKIA" + "Q" * 16
    rows = [(1, f"é password: 'abcdefgh1' {token} " + "0f" * 20), (2, "secret=short token=token:abcdefghij"), (3, None),
            (4, "x" * 100_000), (5, f"é password: 'abcdefgh1' {token} " + "0f" * 20), (5, "")]
    docs = secrets.with_blob(table("doc_id long, text string", *rows))
    ledger = secrets.scan_blobs(docs).checkpoint()
    assert ledger.count() == 4  # copies and empty texts are one blob each
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
             for r in secrets.join_findings(docs, ledger).filter("text != ''").collect()}
    whole = [("assign", 2, 22), ("access", 24, 44), ("hex", 45, 85)]
    assert spans == {1: whole, 2: [], 4: [], 5: whole}
    assert secrets.scan_blobs(docs, ledger).count() == 0
    changed = secrets.RULES[:1]
    assert secrets.scan_blobs(docs, ledger, changed).count() == 4
