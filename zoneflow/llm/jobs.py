"""The operators applied to a folder of tables, each over whole tables.

Every job is a function of ``(spark, folder)``. Results carry ids and digests
instead of texts, so two runs can be compared without moving the corpus.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import bpe, centroids, embedding_dedup, language_model, mixing, neighbours, secrets, simhash, substrings, toxicity
from zoneflow.llm.storage import materialise
from zoneflow.sources.catalog import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file (default: the byte-level one in ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens and what they decode to, as digests."""
    tokenizer = tokenizer_json()
    encoded = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(read(spark, folder, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the secrets found: counts of the three main kinds, and all places."""
    found = secrets.scan(read(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


TOXIC_FROM = 0.7


def held_out(folds: int, fold: int):
    """Whether a row belongs to the fold of ids that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.Model:
    """Learned from the labelled documents outside the held-out third."""
    labels = read(spark, folder, "labels").where(~held_out(3, 1)).select("doc_id", "toxic")
    return toxicity.fit(docs.select("doc_id", "text"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability to be toxic."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, folder)).drop("text")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of four-word shingles link at four bits or fewer."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors that link at a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"), least=0.9)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere, too."""
    left = substrings.remove_repeats(read(spark, folder, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a model of the documents outside the held-out seventh."""
    scored = language_model.score(read(spark, folder, "documents"), learn=~held_out(7, 2))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cluster_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster of eight, with its squared distance, the sums of these and the centroid's digest."""
    found, middles = centroids.cluster(read(spark, folder, "embeddings"), k=8, rounds=10, seed=3)
    found = materialise(found, "clusters")
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # eight at most
    about = [
        (number, total, sum(sums.values()), hashlib.sha256(",".join(map(str, middles[number])).encode()).hexdigest())
        for number, total in sums.items()
    ]
    told = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
