"""Each stage's decisions take effect, and clean documents come through whole."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_the_whole_pipeline(spark, scratch_dir, tokenizer_dir):
    r = random.Random(8)
    vocabulary = ["".join(r.choices("abcdefghijklm", k=r.randint(3, 8))) for _ in range(4000)]
    text = lambda n: " ".join(r.choices(vocabulary, k=n))
    clean = {i: text(150) for i in range(400)}
    # Invented toxic texts, told by a made-up insult.
    toxic = {1000 + i: " ".join(f"{w} zorkface" if j % 20 == 0 else w for j, w in enumerate(text(120).split())) for i in range(90)}
    item, passage = text(40), text(80)
    copy = {2000: clean[5] + " end", 2001: clean[5]}
    leaking = {2002: f"{text(60)} {item} {text(60)}"}
    sharing = {2003: f"{text(90)} {passage} {text(90)}", 2004: f"{text(90)} {passage} {text(90)}"}
    docs = clean | toxic | copy | leaking | sharing | {2005: "", 2006: None}
    tables = f"{scratch_dir}/tables"
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in docs.items()], COLUMNS).write.parquet(f"{tables}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")

    stage, sizes = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, function in corpus_pipeline.STAGES:
        path = f"{scratch_dir}/{name}"
        function(spark, stage, tables).write.parquet(path)
        stage = spark.read.parquet(path)
        sizes[name] = {x.doc_id for x in stage.select("doc_id").collect()}
        if name == "repeated_passages":
            cut = {x.doc_id: x for x in stage.collect()}
            assert passage in cut[2003].text and passage.split()[40] not in cut[2004].text.split()[85:95]
            assert cut[2004].n_chars == len(cut[2004].text) and cut[7].text == clean[7]
    assert sizes["toxicity"] == set(docs) - set(toxic)
    # Two texts that are empty or null link with nothing.
    assert sizes["near_copies"] == sizes["toxicity"] - set(copy)
    assert sizes["repeated_passages"] == sizes["near_copies"]
    assert sizes["benchmark_leaks"] == sizes["near_copies"] - set(leaking)
    assert sizes["token_ids"] == sizes["benchmark_leaks"]
