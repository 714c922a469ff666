"""Operators on tables with nulls, repeated rows and columns named like those that they make."""

import numpy as np
from pyspark.sql import functions as F

from macroframe.llm import bpe, chat_format, decontamination, near_duplicates, nearest, ordinal_quality, secret_scan, token_counts, warc
from macroframe.llm.url_filter import Rule, judge

#: Names that operators use for their own columns.
CLASHING = ["row", "copy", "words", "bands", "doc", "group", "band", "first", "word", "bit", "n_hit", "matches", "__words",
            "expected_grade", "top_grade_probability", "needed_probability", "token_ids", "spans", "grade", "features"]
TEXT = "plain words that go on for a while without any end"


def with_clashes(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING})


def test_filters_keep_all_columns(spark, documents):
    rows = spark.createDataFrame([(None, TEXT), (1, TEXT), (1, TEXT), (2, None), (None, None)], "doc_id long, text string")
    docs = with_clashes(rows)
    benchmark = with_clashes(spark.createDataFrame([(1, "no such words here")], "item_id long, text string"))
    model = ordinal_quality.OrdinalModel(np.zeros(1 << ordinal_quality.FEATURE_BITS, dtype=np.float32), np.array([-5.0]))
    kept = {
        "near-duplicates": (near_duplicates.one_of_each_group(docs), [None, None, 1, 2]),
        "benchmark": (decontamination.remove_contaminated(docs, benchmark), [None, None, 1, 1, 2]),
        "quality": (ordinal_quality.select_good(docs, model), [None, 1, 1]),
        "secrets": (secret_scan.redact(docs), [None, None, 1, 1, 2]),
    }
    for name, (df, ids) in kept.items():
        assert df.schema.names == docs.columns, name
        found = df.collect()
        assert sorted((r.doc_id for r in found), key=lambda i: i or 0) == ids, name
        assert {r[c] for r in found for c in CLASHING} == {"extra"}, name


def test_results_ignore_other_columns(spark, vocabulary):
    docs = with_clashes(spark.createDataFrame([(None, TEXT), (1, None)], "doc_id long, text string"))
    names = {"n_bytes": F.lit("extra"), "n_tokens": F.lit("extra")}
    counts = token_counts.count_tokens(docs.withColumns(names), vocabulary("byte_bpe_50k.json").decode())
    assert {(r.doc_id, r.n_bytes) for r in counts.collect()} == {(None, len(TEXT)), (1, 0)}
    tokens = bpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))
    assert {(r.doc_id, len(r.token_ids) > 0) for r in tokens.collect()} == {(None, True), (1, False)}

    pages = with_clashes(spark.createDataFrame([(1, "http://a.org/", None), (None, None, "x")], "page_id long, url string, html string"))
    pages = pages.withColumns({name: F.lit("extra") for name in ("host", "path", "rule", "label", "suffix", "payload", "digest", "stored")})
    assert {(r.page_id, r.rule) for r in judge(pages, [Rule("org", "/", "allow")]).collect()} == {(1, "org/"), (None, None)}
    assert {(r.page_id, r.refers_to) for r in warc.with_revisits(pages).collect()} == {(1, None), (None, None)}

    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None)], "vec_id long, embedding array<double>")
    vectors = vectors.withColumns({name: F.lit("extra") for name in ("vector", "norm", "cells", "cell", "query_id", "rank", "score")})
    assert {(r.query_id, r.vec_id) for r in nearest.search(vectors, vectors).collect()} == {(1, 2), (2, 1)}

    turns = spark.createDataFrame([(1, 0, "user", "a", "extra", "extra")], "conv_id long, turn long, role string, text string, turns string, spans string")
    assert chat_format.format_chats(turns).first().n_turns == 1
    assert chat_format.format_turns(turns).first().piece == "<|im_start|>user\na<|im_end|>\n"
