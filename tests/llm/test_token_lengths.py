"""The histogram's totals equal sums over single documents."""

from __future__ import annotations

from tokenizers import Tokenizer

from netgauge.llm.bpe import tokenizer_file
from netgauge.llm.token_lengths import length_histogram, rank_file, token_counts, tokens_within


def test_totals_for_every_limit(spark, small_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "doc_id")
    texts = [r.text for r in docs.collect()] + [None, "", "word " * 20_000]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n_tokens long")
    tokenizer = Tokenizer.from_str(tokenizer_file())
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    histogram = length_histogram(token_counts(df, rank_file()))
    rows = histogram.collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        n = r.n_tokens
        assert r.n_documents == lengths.count(n)
        assert r.n_longer == sum(x > n for x in lengths)
        assert r.total_tokens == sum(x for x in lengths if x <= n)
        assert r.truncated_tokens == sum(min(x, n) for x in lengths)
        assert abs(r.quantile - sum(x <= n for x in lengths) / len(lengths)) < 1e-12
    for limit in (0, 1, 777, 10**6):
        assert tokens_within(histogram, limit).first()[0] == sum(min(x, limit) for x in lengths)


def test_empty_table(spark, tokenizer_dir):
    none = spark.createDataFrame([], "text string")
    assert length_histogram(token_counts(none, rank_file())).collect() == []
