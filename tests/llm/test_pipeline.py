from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import queries


def test_stages_keep_the_columns_and_act(spark, small_folder):
    docs = queries.read(spark, small_folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_folder).checkpoint()
        assert docs.columns == columns, name
        assert 0 < docs.count() <= left, name
        left = docs.count()
    assert queries.read(spark, small_folder, "documents").count() > left


def test_quality_filter_judges_rows_without_an_id(spark, small_folder):
    docs = queries.read(spark, small_folder, "documents")
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.keep_good_quality(spark, docs.union(nameless), small_folder)
    assert 0 < kept.where("doc_id is null").count() == kept.where("doc_id is not null").count() < docs.count()


def test_result_is_packed(spark, small_folder):
    rows = corpus_pipeline.run(spark, small_folder)
    assert rows.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
    assert rows.count() > 0
