"""Corpus operations on small tables. Toxic words and passages are made up for the tests."""

import random

from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from eventloom.llm import decontamination, mixing, near_duplicates, tokens, toxicity

DOCS = "doc_id long, text string, source string"


def words(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n)]


def test_near_duplicate_classes_equal_all_pairs(table):
    texts = []
    for i in range(25):
        base = words(i, 60)
        texts += [" ".join(base), " ".join(base).upper()]
        for k in range(1, 6):
            copy = list(base)
            for at in random.Random(k).sample(range(60), k):
                copy[at] = "zz"
            texts.append("\t".join(copy))
    texts += ["", None, None, "one", "ONE", "two words", " "]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s"), (None, "lonely text", "s")]
    sets = [set(near_duplicates.shingle_set(t, 2).tolist()) for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
        if all(first[f] == f for f in first):
            break
    found = near_duplicates.duplicate_classes(table(DOCS, *rows), width=2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r["first"].doc_id for r in found if r.doc_id is not None} == dict(enumerate(first))
    kept = near_duplicates.drop_near_duplicates(table(DOCS, *rows), width=2)
    assert kept.columns == ["doc_id", "text", "source", "n"] and kept.count() == len(set(first)) + 1


def test_large_nodes_branch_until_small(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "NODE_SHINGLES", 300)
    monkeypatch.setattr(near_duplicates, "LAST_DEPTH", 6)
    base = words(1, 300)
    rows = [(i, " ".join([*base, f"end{i}"]), "s") for i in range(12)]
    found = near_duplicates.duplicate_classes(table(DOCS, *rows), width=2)
    assert {r["first"].doc_id for r in found.collect()} == {0}


def test_nothing_to_deduplicate(table):
    assert near_duplicates.drop_near_duplicates(table(DOCS)).count() == 0


def test_mix_reaches_targets(table):
    rows = [(i, " ".join(words(i, 20 + i % 7)), s) for s, start, n in (("a", 0, 90), ("b", 90, 400), ("c", 490, 30),
                                                                     (None, 520, 60)) for i in range(start, start + n)]
    rows += [(600, None, "a"), (601, "", "z"), rows[0]]
    plan = mixing.plan_mix(table(DOCS, *rows)).join(table(DOCS, *rows).dropDuplicates(["doc_id"]), "doc_id")
    found = plan.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                       F.first("source_size").alias("s")).collect()
    assert abs(sum(r.t for r in found) - sum(r.s for r in found)) < 1e-6
    assert all(r.t <= 3 * r.s and abs(r.taken - r.t) <= 60 for r in found)
    mixed = mixing.mix_documents(table(DOCS, *rows))
    assert mixed.columns == ["doc_id", "text", "source", "n"]
    again = mixing.mix_documents(table(DOCS, *rows).repartition(3))
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, again.collect()))
    assert mixing.mix_documents(table(DOCS)).count() == 0


def test_changed_questions_are_found(table):
    question = "At noon the baker {} sells {} kg of bread to {} and keeps {} loaves for the evening market in town"
    asked = table("item_id long, text string", (1, question.format("Anna", 12, "Omar", 5)), (2, None), (3, ""))
    filler = " ".join(words(5, 40))
    rows = [(1, f"{filler}. " + question.format("Lucia", 80, "Piotr", 31) + f". {filler}", "s"),
            (2, filler, "s"), (3, None, "s"), (4, "", "s"), (5, "the baker sells bread and keeps loaves", "s")]
    found = decontamination.contaminated(table(DOCS, *rows), asked).collect()
    assert {r.doc_id: r.item_ids for r in found} == {1: [1]}
    left = decontamination.drop_contaminated(table(DOCS, *rows), asked)
    assert {2, 3, 4} <= {r.doc_id for r in left.collect()} and left.columns == ["doc_id", "text", "source", "n"]


def test_slots_must_fit_together(spark):
    rows = [(["a", "b", "a"], ["x", "y", "x"]), (["a", "b", "a"], ["x", "y", "z"]), (["a", "b"], ["x", "x"]), ([], [])]
    frame = spark.createDataFrame(rows, "a array<string>, b array<string>")
    got = [r[0] for r in frame.select(decontamination.consistent(F.col("a"), F.col("b"))).collect()]
    assert got == [True, False, False, True]


def test_toxic_words_are_learned(table):
    rows, labels = [], []
    for i in range(1800):
        text, toxic = words(i, 50), i % 4 == 0
        if toxic:
            text[i % 50], text[(i * 7) % 50] = "vukrxo" + "ab"[i % 2], "vukrxo"
        rows.append((i, " ".join(text), "s"))
        labels.append((i, int(toxic)))
    rows += [(1900, None, "s"), (1901, "", "s"), (1902, rows[4][1], "s"), (1903, "a" * 200_000, "s")]
    labels.append((1901, None))
    scores = toxicity.score_documents(table(DOCS, *rows), table("doc_id long, toxic int", *labels))
    found = {r.doc_id: r for r in scores.withColumn("fold", toxicity.fold(F.col("doc_id"))).collect()}
    held = [r for r in found.values() if r.fold == toxicity.HELD_OUT and r.doc_id < 1800]
    wrong = [r for r in held if (r.score >= 0.7) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 0.05 * len(held)
    assert found[1900].score == found[1901].score and found[1902].score == found[4].score
    nothing = toxicity.drop_toxic(table(DOCS, *rows[:3]), table("doc_id long, toxic int"))
    assert nothing.count() == 3


def test_scores_are_joined_without_their_texts(spark, table, capsys):
    docs = table(DOCS, *((i, " ".join(words(i, 20)), "s") for i in range(30)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scores = toxicity.score_documents(docs, table("doc_id long, toxic int", *((i, i % 2) for i in range(30))))
        scores.select("doc_id", "score").explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part and "Input" in part]
    assert shuffled and not any("text#" in part for part in shuffled)


def test_suspicious_words_are_scored_in_separate_turns(spark):
    listed = sorted(set(words(5, 400)))
    counted = spark.createDataFrame(
        [(w.encode(), 2000, 1000, 0, 1000, 0) for w in listed] + [(f"{w}x".encode(), 2000, 0, 1000, 0, 1000) for w in listed],
        "word binary, " + ", ".join(f"{c} long" for c in toxicity.COUNTS))
    ratios = toxicity.log_ratios(toxicity.count_grams(counted)).checkpoint()
    turns = [[r.word for r in turn.collect()] for turn in toxicity.suspicious_words(counted, ratios)]
    assert all(0 < len(turn) < len(listed) / 2 for turn in turns)
    assert {h % (1 << 64) for turn in turns for h in turn} == {xxh3_64_intdigest(f"{w}x".encode()) for w in listed}


def test_grams_stay_apart_in_a_large_vocabulary(spark):
    listed = sorted({w for w in words(3, 60_000, "abcdefghijklmnopqrstuvwxyz")})
    rows = [(w.upper().encode(), 1, 0, 0, 0, 0) for w in listed]
    counts = toxicity.count_grams(spark.createDataFrame(
        rows, "word binary, " + ", ".join(f"{c} long" for c in toxicity.COUNTS)))
    expected = {(w[max(0, i - 8):i], w[i:i + 1]) for w in listed for i in range(len(w) + 1)}
    assert len({context for context, _ in expected}) > 1 << 16
    assert counts.count() == len(expected)


def test_token_files_read_back(spark, table, scratch):
    import os
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    texts = ["It's a test, isn't it?  Two  spaces\n\n tabs\t\tend ", "", None, "###, a#, x², 3.5 _, \x1c! naïve wide", "é" * 5000,
             "word.Next;last !! <|endoftext|>"]
    rows = [(9 - i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s"), (9, texts[0], "s")]
    tokens.write_tokens(table(DOCS, *rows), f"{scratch}/ids", path)
    plain = Tokenizer.from_file(path)
    start, expected = 0, []
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [tokens.END_ID]
        expected.append((key, start, len(ids), ids))
        start += len(ids)
    found = [tuple(r) for r in tokens.place_documents(spark, f"{scratch}/ids").collect()]
    assert sorted(found, key=lambda r: r[1]) == expected
