"""The whole pipeline and the registered corpus results on small and odd tables."""

import os

import corpus_pipeline
from reelsight.llm import queries
from reelsight.session import new_workspace

COLUMNS = {
    "near_duplicate_documents": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "simhash_groups": "doc_id bigint, fingerprint string, component_id bigint",
    "document_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "token_count_report": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
}


def test_stages_drop_what_they_should(spark, odd):
    docs = queries.documents(spark, odd)
    given = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        assert out.columns == docs.columns, name
        path = f"{new_workspace(spark, 'stages')}/out"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        kept = [row.doc_id for row in docs.select("doc_id").collect()]
        assert 0 < len(kept) and set(kept) <= given, name
        given = set(kept)
        if name != "language identification":
            assert len(kept) == len(given), name
    assert docs.where("text is null or trim(text) = ''").count() == 0
    assert queries.packed(docs).select("doc_id").distinct().count() == len(given)


def test_results_have_their_columns_and_every_document(spark, odd):
    n = queries.documents(spark, odd).count()
    for name, columns in COLUMNS.items():
        found = getattr(queries, name)(spark, odd)
        assert ", ".join(f"{column} {kind}" for column, kind in found.dtypes) == columns
        assert found.count() == n, name
    assert os.environ["TOKENIZER_DIR"]
