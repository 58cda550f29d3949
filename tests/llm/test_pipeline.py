import corpus_pipeline
from strata.sources.tables import read_table


def test_stages_keep_columns_and_end_in_whole_sequences(spark, small):
    docs = read_table(spark, small, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, small)
        assert left.columns == docs.columns
    texts = [r.text for r in left.collect()]
    assert len(texts) == len(set(texts)) > 0.7 * docs.count()
    pieces = corpus_pipeline.run(spark, small).groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert all(0 < r[1] <= 1024 for r in pieces)
