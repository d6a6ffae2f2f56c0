"""Archives, pages and fingerprints. The damage to archives is made for the tests."""

import gzip

from eventloom.llm import fingerprints, pages, warc


def plain_record(payload: bytes) -> bytes:
    return b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)


def test_reader_goes_on_after_damage():
    good = [plain_record(b"payload %d WARC/1.1\r\n" % i) for i in range(5)]
    members = [gzip.compress(r) for r in good]
    broken = bytearray(members[1])
    broken[15] ^= 255
    data = b"junk" + members[0] + bytes(broken) + members[2] + good[3][:-9] + good[4] + members[0][:20]
    found = list(warc.salvage(data))
    assert [f[4] for f in found if f[2] is None] == [b"payload %d WARC/1.1\r\n" % i for i in (0, 2, 4)]
    assert sum(f[1] for f in found) == len(data)
    assert [f[1] for f in found if f[2]] == [4, len(broken), len(good[3]) - 9, 20]
    assert list(warc.salvage(b"")) == []


def test_archives_round_trip(spark, table, scratch):
    long = "é" * 600
    rows = [(1, "http://a/ x\r\n", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "z" * 300_000)]
    warc.write_archives(table("record_id long, target_uri string, payload string", *rows), f"{scratch}/a")
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    read = {int(k[12:-1]): (r.record_type, r.payload_bytes, r.refers_to) for k, r in found.items()}
    assert read == {1: ("revisit", 1200, "<urn:record:2>"), 2: ("response", 1200, None), 3: ("response", 5, None),
                    4: ("response", 5, None), 5: ("response", 0, None), 6: ("response", 300_000, None)}
    assert bytes(found["<urn:record:2>"].payload).decode() == long


def test_main_text(table):
    frame = "<nav>Menu</nav><div>Site motto</div>{}<p>All rights</p><div class='comments'><p>Nice</p></div>"
    page = lambda body: frame.format(body)
    rows = [(1, "http://h/a/1", page("<p>One &amp; <b>on</b>ly</p>")), (2, "http://h/a/2", page("<p>Two<br>lines</p>")),
            (3, "http://h/b", page("<article><h1>T</h1><p>All rights</p></article>")), (4, None, None), (5, "http://x/", ""),
            (6, "http://y/", "<script>var a='</p>'</script><p>Alone")]
    found = {r.page_id: r.text for r in pages.extract_text(table("page_id long, url string, html string", *rows).coalesce(1)).collect()}
    assert found == {1: "One & only", 2: "Two lines", 3: "T All rights", 4: "", 5: "", 6: "Alone"}
    assert pages.extract_text(table("page_id long, url string, html string")).count() == 0


def test_shared_lines_are_a_longest_common_subsequence():
    assert pages.shared_lines(list("abcbdab"), list("bdcaba")) and len(pages.shared_lines(list("abcbdab"), list("bdcaba"))) == 4
    assert pages.shared_lines([], ["a"]) == set()


def test_fingerprints_add_up():
    one, two, both = (fingerprints.fingerprint(t) for t in ("first line here", "second one", "second one\nfirst line here"))
    assert fingerprints.add(one, two) == both and fingerprints.add(both, two, -1) == one
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    text = " ".join(f"word{i}" for i in range(400))
    near = fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(text[: len(text) * 3 // 4] + " other end"))
    assert near > 0.6 and fingerprints.likeness(one, one) == 1 and fingerprints.likeness(one, fingerprints.fingerprint("")) == 0
