"""The corpus pipeline, stage by stage, and on odd rows (made up for the test)."""

from pyspark.sql import functions as F

import corpus_pipeline
from shelfscope.llm.decontamination import find_passages
from shelfscope.llm.private_data import find_private_data
from shelfscope.sources.tables import read_table

from test_documents import DOCUMENT, ODD_TEXTS


def test_every_stage_takes_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs, results = read_table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns or name == "tokens"
    texts = results["personal data"]
    assert texts.where("n_chars != length(text)").count() == 0
    assert find_private_data(texts).where(F.size("found") > 0).count() == 0
    assert find_passages(texts, read_table(spark, folder, "benchmark")).where("n_hit > 0").count() == 0
    assert docs.count() == texts.count() == corpus_pipeline.run(spark, folder).count()
    assert 0.5 * read_table(spark, folder, "documents").count() < docs.count() and docs.where("not restored").count() == 0


def test_odd_documents_pass_all_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    odd = spark.createDataFrame([(i if i != 5 else None, t, None, None, None) for i, t in enumerate(ODD_TEXTS)], DOCUMENT)
    for extra in (read_table(spark, folder, "documents"), odd.where("false")):
        docs = odd.union(extra.select(odd.columns))
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
        assert docs.count() == docs.select("doc_id").distinct().count()
