"""The corpus pipeline on the stored tables with nulls and on an empty table."""

import os

import pytest

import corpus_pipeline

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_stages_keep_columns_and_take_effect(spark, scratch):
    docs = spark.read.parquet(f"{ODD}/documents.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, columns = docs.count(), docs.columns
        stage(spark, docs, ODD).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        if n < 4:
            assert docs.columns == columns
        if n < 2:
            assert 0.8 * before < docs.count() < before
        if n == 2:
            assert docs.count() == before and docs.where("text rlike '[0-9a-f]{16,}'").count() == 0
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_empty_table(spark, scratch):
    spark.read.parquet(f"{ODD}/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize(
    "stage, step",
    [(corpus_pipeline.keep_one_of_each, "find_near_duplicates"), (corpus_pipeline.weigh_sources, "mix_sources")],
)
def test_rows_stay_themselves_when_files_are_split_anew(spark, scratch, monkeypatch, stage, step):
    texts = [(i, f"s{i % 3}", " ".join(f"w{i}x{k}" for k in range(5 + i % 7))) for i in range(160)]
    spark.createDataFrame(texts, "doc_id long, source string, text string").repartition(8).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    want = sorted(r.doc_id for r in stage(spark, docs, scratch).collect())
    assert len(set(want)) > 80
    whole, most = getattr(corpus_pipeline, step), "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(most)

    def then_split_anew(*args, **options):
        found = corpus_pipeline.stored(whole(*args, **options), "found")
        spark.conf.set(most, "1k")
        return found

    monkeypatch.setattr(corpus_pipeline, step, then_split_anew)
    try:
        assert sorted(r.doc_id for r in stage(spark, docs, scratch).collect()) == want
    finally:
        spark.conf.set(most, before)
