import numpy as np
import pytest
from pyspark.sql import functions as F

from sample_data import data_dir
from zoneflow.llm import jobs, toxicity


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    scored = jobs.score_toxicity(spark, folder)
    truth = jobs.read(spark, folder, "labels").select("doc_id", "toxic")
    rows = scored.where("held_out").join(truth, "doc_id").groupBy("toxic", "predicted").count().collect()
    count = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    caught, missed, false = count.get((1, 1), 0), count.get((1, 0), 0), count.get((0, 1), 0)
    assert caught / (caught + missed) >= 0.9, count
    assert caught / (caught + false) >= 0.95, count


def test_labels_of_the_held_out_fold_are_not_used(spark, small, tmp_path):
    docs = jobs.read(spark, small, "documents")
    labels = jobs.read(spark, small, "labels")
    flipped = labels.withColumn("toxic", F.when(jobs.held_out(3, 1), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    flipped.write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.toxicity_model(spark, docs, small) == jobs.toxicity_model(spark, docs, str(tmp_path))


def test_label_model_outvotes_a_wrong_annotation():
    pick = np.random.default_rng(5)
    truth = np.arange(600) % 4 == 0
    spoken = (pick.random((600, 8)) < np.where(truth, 0.8, 0)[:, None]).astype(np.float32)
    annotated = truth.astype(int)
    annotated[:40:4] = 0  # toxic documents that the annotators missed
    posterior = toxicity.label_model(spoken, annotated, np.ones(600))
    assert ((posterior > 0.5) == truth).all()


def test_odd_rows(documents, spark):
    docs = documents([(1, None, None), (1, "", None), (None, "vile words", None), (2, "fine", None), (2, "fine", None)], extra="SCORE string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.limit(0)):
        found = toxicity.score(docs, toxicity.fit(docs, known)).collect()
        assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    assert toxicity.score(docs.limit(0), toxicity.Model(0.0, {})).count() == 0
    assert found[0]["score"] == pytest.approx(0, abs=1e-9)


def test_without_telling_terms_the_share_of_toxic_labels_counts(spark):
    docs = spark.createDataFrame([(k, f"word{k}") for k in range(8)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 2)) for k in range(8)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert [r["score"] for r in found] == pytest.approx([0.25] * 8)
