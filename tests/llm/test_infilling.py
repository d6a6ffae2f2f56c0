"""Fill-in-the-middle against a plain version with a regular expression, on rows made up for the test."""

import hashlib
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from eventloom.llm import infilling

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 10**6), st.text(st.sampled_from("ab é😀\t\n　\x85<PSM>"), max_size=80))
def test_equals_plain_version(doc_id, text):
    assert infilling.rearranged(doc_id, text) == plain_version(doc_id, text)


def test_skip_list_finds_every_rank():
    widths = infilling.token_widths("one  two\nthree " * 2000)
    places, tokens = [0, *widths.cumsum().tolist()], infilling.SkipList(widths)
    assert len(tokens.lanes) > 2
    assert [tokens.place(i) for i in range(len(widths) + 1)] == places


def test_texts_are_restored(spark):
    texts = [None, "", " ", "one", "a <P> mark", "<S", "word " * 200_000, "Grüße 😀 an\nalle ", "x<", "same text", "same text"]
    rows = [(i // 4, t, "x") for i, t in enumerate(texts * 4)] + [(None, "no id at all", "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    done = infilling.fill_in_middle(docs)
    back = done.select("doc_id", "form", infilling.restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert {r.form for r in back} == {"plain", "psm", "spm"}
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted([(r.doc_id, r.text) for r in back], key=key) == sorted([(i, t or "") for i, t, _ in rows], key=key)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
