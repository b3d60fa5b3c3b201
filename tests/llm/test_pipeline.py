import os

import corpus_pipeline
from paylake.llm import jobs


def test_every_stage_hands_on_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = jobs.read_table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0


def test_whole_run(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.selectExpr("max(offset + length) <= 4096").first()[0]


def test_odd_and_empty_tables(spark, odd_documents, no_documents, tmp_path):
    extra = spark.createDataFrame([(i, f"This made-up text number {i} has enough different words to be kept by every rule.", None, None, None) for i in (50, 50, None)], odd_documents.schema)
    for name, docs in (("odd", odd_documents.union(extra)), ("empty", no_documents)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert (len(packed) > 0) == (name == "odd")
        assert all(0 <= r.offset and r.offset + r.length <= 4096 for r in packed)
