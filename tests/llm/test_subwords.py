"""Learned quality scores on held-out documents and on made-up odd rows."""

import zlib

import numpy as np
import pytest

from driftwood.llm import subwords


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.doc_id: r for r in subwords.good_documents(spark, folder).collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert len(got) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in got.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    tested = [(r.score, labels[k]) for k, r in got.items() if r.held_out and labels.get(k) is not None]
    good, bad = ([score for score, label in tested if label == kind] for kind in (1, 0))
    assert len(bad) > 3
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([g >= 0.3 for g in good]) > 0.97


def test_features_are_shares_of_the_text():
    buckets, shares = subwords.features("so so it goes")
    assert shares.sum() == pytest.approx(1)
    assert subwords.tokens("so so it goes") == ["so", "so", "it", "goes", subwords.REPEATED, subwords.END]
    assert subwords.tokens(None) == subwords.tokens(" \n") == [subwords.END]


def test_scores_follow_the_learned_vectors(texts):
    """A text's score is the softmax of its averaged vector."""
    rows = [(k, ("plain words here " if k % 2 else "n01se!! ###x ") * (1 + k % 5), "s") for k in range(60)]
    rows += [(100, None, "s"), (101, "", None), (102, "plain " * 50_000, "s"), (None, "plain", "s"), (1, "plain", "s")]
    docs = texts(*rows)
    labels = docs.sparkSession.createDataFrame([(k, k % 2, None) for k in range(60)] + [(61, None, 1), (3, 1, 0)],
                                               "doc_id long, quality int, text string")
    model = subwords.fit(docs, labels)
    got = subwords.scored(docs, model).collect()
    assert len(got) == len(rows)
    for (key, text, _), row in zip(rows, got):
        buckets, shares = subwords.features(text)
        lead = shares @ model.vectors[buckets] @ model.outputs
        assert row.doc_id == key
        assert row.score == pytest.approx(np.exp(lead[1]) / np.exp(lead).sum(), abs=1e-4)
    assert all(row.score > 0.5 if row.doc_id % 2 else row.score < 0.5 for row in got[:60])


def test_without_rows_or_labels(texts):
    docs = texts((1, "a text", "s"))
    none = docs.sparkSession.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [row.score for row in subwords.scored(docs, subwords.fit(docs, none)).collect()] == [0.5]
    assert subwords.scored(texts(), subwords.fit(texts(), none)).collect() == []
