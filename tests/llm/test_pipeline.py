"""All stages together, on sample tables with enough labels to learn from."""

import os

import corpus_pipeline


def test_stages_leave_whole_clean_documents(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    encoded = corpus_pipeline.run(spark, tables_dir).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").where("toxic = 1").collect()}
    kept = {r["doc_id"]: r["decoded"] for r in encoded}
    assert len(kept) == len(encoded) > len(texts) / 4
    assert all(texts[doc_id] == text for doc_id, text in kept.items())
    # some fifty toxic labels teach only the plainest marks, so a few such documents get through
    assert len(toxic & kept.keys()) / len(toxic) < len(kept.keys() - toxic) / len(texts.keys() - toxic) / 2
    assert len(set(kept.values())) == len(kept)
