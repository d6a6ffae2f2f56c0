"""Clashing columns, first runs and unclosed markup. Texts and secrets are made up for the test."""

import time

from eventloom.llm import decontamination, mixing, pages, secrets, toxicity


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, f"some words {i}", "a", 0.5, 7) for i in range(20)],
                                 "doc_id long, text string, source string, score double, _copy int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    kept = toxicity.drop_toxic(docs, labels, reject_at=2.0)
    for rows in (kept, mixing.mix_documents(docs), decontamination.drop_contaminated(docs, benchmark)):
        assert sorted(rows.collect()) == sorted(docs.collect())
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_new_ledger_and_second_run(spark, scratch):
    key = "AKIA" + "Z" * 16
    spark.createDataFrame([(1, f"x {key}"), (2, None), (3, f"x {key}")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for _ in range(2):
        found = {r.doc_id: r.spans for r in secrets.secret_report(spark, scratch, f"{scratch}/ledger").collect()}
        assert found == {1: "access:2:22", 2: "", 3: "access:2:22"}
        assert spark.read.parquet(f"{scratch}/ledger").count() == 2


def test_unclosed_markup_ends_soon():
    began = time.monotonic()
    for part in ("<!--", "<a ", "<script>", "<style", "<p>", "</", "<div class='x'>"):
        lines = pages.page_lines("<p>Text</p>" + part * (1_000_000 // len(part)))
        assert lines[0] == (pages.OPEN, "Text")
    assert time.monotonic() - began < 60


def test_neighbours_decide_where_markup_only_hints(spark, scratch):
    frame = "<article><p class='search-results'>{}</p><p class='notice'>House rules</p><p>{}</p></article>"
    rows = [(i, f"http://h/{i:03}", frame.format(f"Table {i}", f"Body {i}")) for i in range(60)]
    rows.append((99, "http://other/", frame.format("Table", "Body")))
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in (1, 12):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            pages.SAMPLED, sampled = 3, pages.SAMPLED
            results.append({r.page_id: r.text for r in pages.extract_text(table).collect()})
            pages.SAMPLED = sampled
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == {i: f"Table {i} Body {i}" for i in range(60)} | {99: "Table House rules Body"}
