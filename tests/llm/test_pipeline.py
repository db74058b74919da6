"""The stages keep the documents' columns and drop or change only what they should."""

import corpus_pipeline
from tableworks.llm import bpe, packing, secret_scan
from tableworks.llm.common import table


def test_stages_on_a_small_corpus(spark, sf0001):
    docs = table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns, name
        assert before * 0.5 < docs.count() <= before, name
    assert secret_scan.find_secrets(docs).where("spans != ''").count() == 0
    assert docs.where("n_chars != length(text)").count() == 0
    packed = packing.pack_texts(docs, bpe.rank_path())
    tokens = bpe.encode_texts(docs, bpe.rank_path()).selectExpr("sum(length(ids) / 4)").first()[0]
    assert packed.agg({"length": "sum"}).first()[0] == tokens
    run = corpus_pipeline.run(spark, sf0001)
    assert run.count() == packed.count() and run.agg({"length": "sum"}).first()[0] == tokens


def test_stages_take_empty_tables(spark, sf0001):
    none = table(spark, sf0001, "documents").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, sf0001).count() == 0, name
