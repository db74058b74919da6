"""Archives give back every payload, and their index is in order."""

import hashlib
import random

from tableworks.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, first int"


def make(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def test_round_trip_and_revisits(spark, scratch):
    tricky = "\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n\x00é𝄞\n"
    long = "<p>é</p>" * 200
    rows = [
        (1, "http://b.example/x", long), (5, "http://a.example/", long), (3, "http://a.example/?q=1", long), (2, None, None),
        (9, "http://a.example/\r\nX: 1", tricky), (4, "http://[bad", "short"), (6, "u", "short"), (7, "http://c.example", "x" * 3_000_000),
        (None, "http://a.example/", "no id"), (6, "u", "short"),
    ]
    warc.write_archives(make(spark, rows).repartition(3), f"{scratch}/archive")
    got = warc.capture_index(spark, f"{scratch}/archive").collect()
    assert len(got) == len(rows)
    bodies = {i: (h or "").encode() for i, _, h in rows}
    for r in got:
        assert r.payload_bytes == len(bodies[r.page_id]) and r.payload_digest == hashlib.sha1(bodies[r.page_id]).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 5) if r.page_id in (1, 3) else ("response", None))
    order = [(r.url_key, r.captured_at, r.page_id or -1) for r in got]
    assert order == sorted(order)


def test_empty_table(spark, scratch):
    warc.write_archives(make(spark, []), f"{scratch}/archive")
    assert warc.capture_index(spark, f"{scratch}/archive").count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(((rng.choice("abc"), "t", rng.randrange(50)) for _ in range(rng.randrange(20))), key=warc._order) for _ in range(k)]
        merged = list(warc.LoserTree([iter(r) for r in runs]))
        assert merged == sorted((c for r in runs for c in r), key=warc._order)


def test_url_keys():
    assert warc.url_key("https://www.Blog.Example.com:80/A?b=1#c") == "com,example,blog)/a?b=1"
    assert warc.url_key(None) == ")/"
