"""Exact de-duplication against reference SQL and on small made-up tables."""

from tableworks.llm import exact_dedup
from tests.oracle import assert_same

SCHEMA = "doc_id bigint, text string, lang string, digest string, row string, bucket_0 string"


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", None, "y") for i, t in rows], SCHEMA)


def test_matches_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert assert_same(exact_dedup.copies_report(spark, folder), folder, exact_dedup.COPIES_SQL) > 0


def test_white_space_nulls_and_repeated_rows(spark):
    docs = make(spark, [(3, "a  b"), (1, "a\tb"), (7, "a\n b"), (7, "a\n b"), (4, None), (5, ""), (6, "a\u2003b"), (None, "a b"), (None, "only")])
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect()}
    assert got == {
        (3, 1, 4, False), (1, 1, 4, True), (7, 1, 4, False), (None, 1, 4, False),
        (4, 4, 2, True), (5, 4, 2, False), (6, 6, 1, True), (None, None, 1, True),
    }
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "a\tb"), (4, None), (6, "a\u2003b"), (None, "only")}


def test_a_text_that_fills_a_third_of_the_table(spark):
    docs = make(spark, [(i, "same" if i % 3 == 0 else f"text {i}") for i in range(3000)])
    assert exact_dedup.drop_copies(docs).count() == 2001
    assert exact_dedup.find_copies(docs).where("kept").count() == 2001


def test_empty_table_and_long_text(spark):
    assert exact_dedup.find_copies(make(spark, []).where("false")).count() == 0
    assert exact_dedup.drop_copies(make(spark, []).where("false")).count() == 0
    long = "word " * 400_000
    assert exact_dedup.drop_copies(make(spark, [(1, long), (2, long + " ")])).count() == 1


def test_runs_without_python(spark, sf0001):
    plan = exact_dedup.copies_report(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
