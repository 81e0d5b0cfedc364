"""Quality scores agree with labels that no view was fitted on."""

from __future__ import annotations

from netgauge.llm.quality import fit_quality, quality_scores


def test_held_out_labels(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    seen = labels.where("doc_id % 3 > 0")
    got = {r.doc_id: r for r in quality_scores(docs, fit_quality(docs, seen)).collect()}
    assert len(got) == docs.count()
    judged = [(got[r.doc_id].score >= 0.5, r.quality == 1) for r in labels.where("doc_id % 3 = 0").collect()]
    good = sum(p for p, y in judged if y) / sum(y for _, y in judged)
    bad = sum(not p for p, y in judged if not y) / sum(not y for _, y in judged)
    assert good > 0.95 and bad > 0.7, (good, bad)


def test_missing_data(spark):
    schema = "doc_id long, text string, lang string, source string, score string"
    docs = spark.createDataFrame([(1, None, None, None, "x"), (1, "", "en", "a", "x"), (None, "text", "en", "a", "x")], schema)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs, fit_quality(docs, none)).collect()] == [None] * 3
    labelled = spark.createDataFrame([(i, "good plain words here" if i % 3 else "%%% $$$ ###", "en", "a", "x") for i in range(300)], schema)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (250, None)], "doc_id long, quality int")
    model = fit_quality(labelled, labels)
    assert all(0 <= r.score <= 1 for r in quality_scores(docs, model).collect())
    assert all((r.score > 0.5) == (r.doc_id % 3 > 0) for r in quality_scores(labelled, model).collect())
    assert quality_scores(docs.limit(0), model).collect() == []
