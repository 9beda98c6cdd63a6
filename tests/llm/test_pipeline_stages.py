import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from zoneflow.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with nulls, repeated rows, copies, insults and a secret."""
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, f"text number {k} with words {k * 7} and {k * 13} more {k * 17} of them", "en", f"src{k % 3}") for k in range(120)]
    rows += [(k, f"you vile vilest person {k} {k * 3} vile words {k * 5}", "en", "src1") for k in range(200, 260)]
    rows += [(300, "the key is password=abcdef1234567890xyz and nothing else here", "en", "src2")]
    rows += [(400 + k, "copied text that stands here many times over", None, None) for k in range(30)]
    rows += [(500, None, "en", "src0"), (500, None, "en", "src0"), (None, "no id for this text at all", "en", "src0"), (501, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{root}/documents.parquet")
    labels = docs.where("doc_id is not null").select("doc_id", F.lit(1).alias("quality"), F.col("doc_id").between(200, 259).cast("int").alias("toxic"))
    labels.write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_take_effect(spark, folder):
    docs = jobs.read(spark, folder, "documents")
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.where("text like '%vile%'").count() == 0 and kept.count() == docs.count() - 60

    single = pipeline.drop_near_duplicates(spark, kept, folder)
    assert single.where("text like 'copied%'").select("doc_id").collect() == [(400,)]
    assert single.where("text is null or text = ''").count() == 1
    assert single.where("text like 'no id%'").count() == 1

    clean = pipeline.redact_secrets(spark, single, folder)
    assert clean.count() == single.count() and clean.where("text like '%abcdef%'").count() == 0
    assert clean.where("doc_id = 300 and n_chars = length(text)").count() == 1
    assert clean.where("doc_id <> 300").exceptAll(single.where("doc_id <> 300")).count() == 0

    mixed = pipeline.mix_sources(spark, clean, folder)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert kept.columns == single.columns == clean.columns == mixed.columns == docs.columns


def test_whole_run_gives_tokens(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert rows and all(len(np.frombuffer(r["token_ids"], "<u4")) > 0 or r["n_chars"] in (0, None) for r in rows)


def test_stages_take_an_empty_table(spark, folder):
    docs = jobs.read(spark, folder, "documents").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
