import os

import corpus_pipeline


def test_stages_on_odd_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    coded = corpus_pipeline.encode_tokens(spark, docs, tables)
    assert coded.count() == left and coded.where("size(ids) = 0").count() == 0
    assert coded.where("decoded is null or decoded = ''").count() == 0
