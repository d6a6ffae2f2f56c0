from eventloom.llm import fingerprints


def test_a_very_frequent_word_pair_keeps_texts_alike():
    text, edited = "same " * 40_000, "same " * 30_000 + "other words " * 5_000
    assert fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(edited)) > 0.6
