"""Ids equal those of the tokenizer run on whole texts, and decode to the text."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from netgauge.llm.bpe import decode, encode, tokenizer_file

SCHEMA = "doc_id long, text string, id string, token_ids string"


def made_up_texts():
    """Invented texts with every kind of white space and sign next to words."""
    r = random.Random(5)
    signs = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " \xa0", " ", " ", "  ", " ",
             "　", "​", "﻿", "'s", "'LL", "'", "é", "ß ", "日本", "42", "²", "😀", "<|endoftext|>", "á", "ſ", "!!", "x", "the"]
    texts = ["".join(r.choices(signs, k=r.randint(1, 60))) for _ in range(400)]
    return [None, "", " ", "   ", "\n\n", " a", "a ", "ab" * 30_000, "word " * 50_000, *texts, *texts[:20]]


def check(spark, rows):
    spec = tokenizer_file()
    tokenizer = Tokenizer.from_str(spec)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in decode(encode(df, spec), spec).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == ids, repr(text)[:200]
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")


def test_odd_texts(spark, tokenizer_dir):
    check(spark, list(enumerate(made_up_texts())))


def test_documents(spark, small_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    check(spark, [tuple(r) for r in docs.collect()])


def test_empty_table_and_repeated_ids(spark, tokenizer_dir):
    spec = tokenizer_file()
    assert decode(encode(spark.createDataFrame([], SCHEMA), spec), spec).collect() == []
    rows = encode(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string"), spec).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids)) for r in rows) == [(0, 4), (1, 8), (1, 8)]


def test_cut_off_characters_decode_to_the_replacement_sign(spark, tokenizer_dir):
    spec = tokenizer_file()
    ids = Tokenizer.from_str(spec).encode("日", add_special_tokens=False).ids[:1]
    row = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "doc_id long, token_ids binary")
    got = dict((r.doc_id, r.decoded) for r in decode(row, spec).collect())
    assert got == {1: Tokenizer.from_str(spec).decode(ids), 2: None}
