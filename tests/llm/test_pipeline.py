"""The corpus pipeline from the documents table to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_keeps_one_of_equal_texts_and_makes_nothing_up(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").collect()}
    assert kept <= texts.keys() and len(kept) > len(texts) / 4
    assert len({texts[i] for i in kept}) == len(kept)
