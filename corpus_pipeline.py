"""Preparing a corpus for training: clean, deduplicate, redact, mix and tokenise.

``run(spark, folder)`` takes the folder's ``documents`` through all stages. Each
stage is a function of ``(spark, docs, folder)``; its result is written to shared
storage and read back as the next one's input. All but the last return documents
with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import bpe, jobs, mixing, secrets, simhash, toxicity
from zoneflow.llm.storage import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability to be toxic stays below the threshold."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, docs, folder), name="__toxic")
    return scored.where(F.col("__toxic") < jobs.TOXIC_FROM).drop("__toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id.

    Rows get numbers in a written copy, so that repeated ids stay apart and
    numbers hold if tasks run again.
    """
    rows = materialise(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("doc_id"), "text"), shingle=4, max_bits=4)
    firsts = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias("__row"))
    return rows.join(firsts, "__row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.scan(docs, spans="__secrets")
    text = F.when(F.size("__secrets") > 0, secrets.redact(F.col("text"))).otherwise(F.col("text"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size("__secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: each document as often as it is taken, up to three times or not at all."""
    mixed = mixing.mix(docs.select(F.struct(*docs.columns).alias("__doc"), "doc_id", "text", "source"))
    return mixed.where("copies > 0").select("__doc", F.explode(F.sequence(F.lit(1), "copies"))).select("__doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their tokens in place of their texts."""
    return bpe.encode(docs, jobs.tokenizer_json()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenised corpus of ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"corpus-{name}")
    return docs
