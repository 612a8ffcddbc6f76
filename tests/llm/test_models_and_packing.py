"""Packing as an exact round trip, and the classifiers by their held-out accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_classifier import fit_quality, score_quality
from marketlens.llm.toxicity import fit_toxicity, score_toxicity


def test_packed_pieces_join_to_the_tokens_of_each_text(spark, sf001):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    texts += ["", None, " lead", "two  blanks ", "tab\t x\n\n y", "it's  odd", "　x 12ab"]
    # Made-up texts that hold the vocabulary's end-of-text marker.
    texts += ["<|endoftext|>", "a <|endoftext|> b", "a<|endoftext|>\n b  <|endoftext|><|endoftext|",
              "x \n<|endoftext|>"]
    # Made-up pages of almost nothing but white space.
    texts += [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b c", "x \u3000" + " \n" * 500_000 + " y  z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0]
        assert list(own.start) == [0, *own.length.cumsum()[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert pieces.length.sum() > 0.97 * 1024 * pieces.sequence_id.nunique()
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def _tables(spark, root):
    docs, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "labels"))
    return docs, labels, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def test_toxicity_on_held_out_documents(spark):
    """Made-up insults stand in for toxic words; each sits in one sentence."""
    text = lambda i: "All is well here. " + ("You utter fool again. " if i % 4 == 0 else "") + f"Bye n{i}."
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = docs.filter("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((rows[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert rows[900].score == rows[901].score == 0
    spans = [text(300)[s.start:s.end] for s in rows[300].offending]
    assert spans == ["You utter fool again"]
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).filter("score > 0.5").count() == 0


def test_quality_on_held_out_documents(spark, sf01):
    docs, labels, held = _tables(spark, sf01)
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held)))
    both = scored.join(labels.filter(held), "doc_id").select("score", "quality").toPandas()
    assert ((both.score >= 0.5) == (both.quality == 1)).mean() > 0.95
    empty = fit_quality(docs.limit(0), labels.limit(0))
    assert score_quality(docs, empty).filter("score < 0.5").count() == 0
