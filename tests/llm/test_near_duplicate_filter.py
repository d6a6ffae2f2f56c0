from eventloom.llm.near_duplicates import drop_near_duplicates


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "a b c d e f", "y"), (2, None, "z"), (None, None, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id_text string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[3], rows[4]}
