"""Held-out accuracy of the quality and toxicity models, and odd rows."""

import numpy as np
import pytest

from tableworks.llm import quality, toxicity
from tableworks.llm.common import table

DOCS, LABELS = "doc_id long, text string, score string, id int", "doc_id long, quality int, toxic int"


def ranked_right(scores, labels):
    """The share of pairs of a 1 and a 0 that the scores put in order."""
    ones, zeros = scores[labels == 1], scores[labels == 0]
    return (ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2


@pytest.mark.parametrize(("report", "label", "least"), [(quality.quality_report, "quality", 0.97), (toxicity.toxicity_report, "toxic", 0.85)])
def test_held_out_documents(spark, sf001, report, label, least):
    rows = report(spark, sf001)
    assert rows.count() == table(spark, sf001, "documents").count()
    seen = rows.where("held_out").join(table(spark, sf001, "labels"), "doc_id").toPandas()
    assert ranked_right(seen["score"].to_numpy(), seen[label].to_numpy()) > least
    assert (seen["predicted"] == seen[label]).mean() > 0.9


@pytest.mark.parametrize("model", [quality, toxicity])
def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (2, "", "x", 1), (None, "word " * 300_000, None, None)], DOCS)
    for labels in ([], [(2, 1, 1)], [(None, None, None), (1, 0, 1), (2, 1, 0), (77, 1, 1)]):
        fitted = model.train(docs, spark.createDataFrame(labels, LABELS))
        rows = model.score_texts(docs, fitted).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in rows)
        assert len({r.score for r in rows if r.doc_id}) == 1
        assert model.score_texts(docs.where("false"), fitted).count() == 0


def test_toxic_documents_go(spark):
    docs = spark.createDataFrame([(1, "you worthless idiot, pathetic scum", "a", 1), (2, None, "b", 1), (3, "a fine day", "c", 1)], DOCS)
    fitted = toxicity.train(docs, spark.createDataFrame([], LABELS))
    kept = toxicity.drop_toxic(docs, fitted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3}


def test_label_model_discounts_voters_that_repeat_each_other():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    noisy = lambda wrong: truth ^ (rng.random(4000) < wrong)
    good = [noisy(0.15) for _ in range(3)]
    bad = noisy(0.4)
    known = noisy(0.1)
    once, nine_times = (
        toxicity.label_posterior(np.column_stack([*good, *[bad] * n]), known.astype(int)) > 0.5 for n in (1, 9)
    )
    assert (nine_times == truth).mean() > (known == truth).mean()
    assert (nine_times == once).mean() > 0.98


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    fitted = quality.fit(x, y)
    assert ((fitted.score(x) > 0.5) == y).mean() > 0.95


def test_short_forms_of_threats_count():
    # Threats made up for the test.
    voters = toxicity.Voters([])
    threat = voters.names.index("threat")
    for text in ("I'll kill you", "we’ll find you.", "I will hurt you"):
        assert voters.counts(text)[threat] == 1, text
    assert voters.counts("I'll call you")[threat] == 0
