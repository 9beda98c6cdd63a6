"""Toxicity scores learned by weak supervision.

Terms stand for lexicon entries (whole words) and patterns (beginnings of words,
with a star for each of up to three different words that begin so). Those that
toxic documents use far more often than clean ones become voters: each says
something about a document by occurring in it. The annotation is one more voter,
as annotators err too.

A generative label model estimates by expectation-maximisation how often each
voter speaks in toxic and in clean documents. Voters that tend to speak together
beyond what the class explains (a word and its beginning) are correlated, and
share one vote. The model's posterior labels then train a logistic regression on
the same terms, which scores any text by a few sums.

The fit sees at most ``sample`` annotated documents of either class, those with
the least hashes of their ids, weighted back to the classes' true shares; scores
come from whole texts. A text without any known term, such as an empty one, gets
the score of the intercept. Null texts count as empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.llm.columns import keep_except, schema_with
from zoneflow.llm.storage import materialise

WORD = re.compile(r"\w+")
STEMS = (3, 4, 5)
SAMPLE = 5000
VOTERS = 1000
LEAST_LOG_ODDS = 1.5


def terms(words: set[str]) -> set[str]:
    """The words, and their beginnings with a star for one, two, three or more words that share it."""
    begun = Counter(w[:n] + "*" for w in words for n in STEMS if len(w) >= n)
    return words | begun.keys() | {b + "*" * k for b, n in begun.items() for k in range(1, min(n, 3))}


@dataclass(frozen=True)
class Model:
    """Log-odds of being toxic: ``intercept`` plus the weights of the terms that occur."""

    intercept: float
    weights: dict[str, float]

    def score(self, text: str, stems: set[str]) -> float:
        """``stems``: see ``stems_of``; most words are dismissed by their first letters."""
        held = {w for w in WORD.findall(text.lower()) if w[: STEMS[0]] in stems}
        total = self.intercept + sum(self.weights.get(t, 0.0) for t in sorted(terms(held))) if held else self.intercept
        return float(1 / (1 + np.exp(-total)))

    def stems_of(self) -> set[str]:
        return {t.rstrip("*")[: STEMS[0]] for t in self.weights}


def training_sample(df: DataFrame, labels: DataFrame, sample: int) -> tuple[DataFrame, dict[int, float]]:
    """The texts to learn from with their class (text, toxic), and each class's weight.

    ``labels`` has doc_id and toxic (0 or 1). Contradicting labels of one
    document count as toxic; null labels and ids are left out.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = materialise(known, "toxicity-labels")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(sample) for c in (0, 1)]
    picked = materialise(chosen[0].union(chosen[1]).select(F.col("doc_id").alias("of"), "toxic"), "toxicity-sample")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    weights = {c: n / min(n, sample) for c, n in sizes.items()}
    texts = df.join(picked, F.col("doc_id") == F.col("of")).select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    return materialise(texts, "toxicity-texts"), weights


def pick_voters(texts: DataFrame, most: int = VOTERS) -> list[str]:
    """The terms that speak most surely for toxic documents.

    They are ranked by their log odds ratio less its standard error, which
    must reach LEAST_LOG_ODDS.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                seen[toxic.as_py()].update(terms(set(WORD.findall(text.as_py().lower()))))
            names = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([c[t] for t in names], pa.int64()) for c in seen)], ["term", "clean", "toxic"])

    totals = {r["toxic"]: float(r["count"]) for r in texts.groupBy("toxic").count().collect()}
    counts = texts.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = lambda c, k: F.log((F.col(c) + 0.5) / (totals.get(k, 0.0) - F.col(c) + 0.5))
    spread = F.sqrt(1 / (F.col("clean") + 0.5) + 1 / (F.col("toxic") + 0.5))
    surely = odds("toxic", 1) - odds("clean", 0) - spread
    ranked = counts.where("toxic >= 3").withColumn("surely", surely).where(F.col("surely") >= LEAST_LOG_ODDS)
    return [r["term"] for r in ranked.orderBy(F.desc("surely"), "term").limit(most).collect()]


def votes(texts: DataFrame, voters: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Who speaks where: a matrix of documents by voters, and the documents' annotations."""
    place = {t: k for k, t in enumerate(voters)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(place[t] for t in terms(set(WORD.findall(x.as_py().lower()))) & place.keys()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1)], ["held", "toxic"])

    rows = texts.mapInArrow(run, "held array<int>, toxic int").collect()  # at most two samples of short lists
    matrix = np.zeros((len(rows), len(voters)), np.float32)
    for k, row in enumerate(rows):
        matrix[k, row["held"]] = 1
    return matrix, np.array([r["toxic"] for r in rows])


def label_model(spoken: np.ndarray, annotated: np.ndarray, weight: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The posterior probability of each document to be toxic.

    Silence is no vote: insults of one language say nothing about another's.
    Only that nobody speaks, and what the annotation says, are votes of their own.
    """
    silent = spoken.sum(1) == 0
    x = np.column_stack([spoken, silent, annotated == 1, annotated == 0]).astype(np.float32)
    weight = weight.astype(np.float32)
    together = x.T @ (x * weight[:, None])
    posterior = np.where(annotated == 1, 0.95, 0.05)
    for _ in range(rounds):
        classes = np.column_stack([1 - posterior, posterior]).astype(np.float32)
        spoke, size = x.T @ (classes * weight[:, None]), classes.T @ (classes * weight[:, None])
        by_class = (classes * weight[:, None]).sum(0)
        rate = (spoke + 0.1) / (by_class + 0.2)
        # what two voters have in common beyond the class; correlated voters share one vote
        explained = spoke @ rate.T
        covariance = together - explained - explained.T + rate @ size @ rate.T
        scale = np.sqrt(np.maximum(np.diag(covariance), 0)) + 1e-3
        shared = np.abs(covariance / np.outer(scale, scale))
        shared[-3:] = shared[:, -3:] = 0
        np.fill_diagonal(shared, 1)
        vote = 1 / np.where(shared > 0.2, shared, 0).sum(0)
        odds = np.log(by_class[1] / by_class[0]) + x @ (vote * np.log(rate[:, 1] / rate[:, 0])).astype(np.float32)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def train(spoken: np.ndarray, posterior: np.ndarray, weight: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last, by Newton's method."""
    x = np.column_stack([spoken, np.ones(len(spoken))]).astype(np.float32)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta.astype(np.float32), -30, 30)))
        curve = (weight * np.maximum(p * (1 - p), 1e-6)).astype(np.float32)
        slope = x.T @ (weight * (posterior - p)).astype(np.float32) - ridge * beta
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), slope)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


def fit(df: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from the documents (doc_id, text) that ``labels`` (doc_id, toxic) annotates.

    Without annotated documents of both classes, or without any term that speaks for
    one, every score is the share of toxic ones among them, 0 if there are none.
    """
    texts, class_weight = training_sample(df, labels, sample)
    voters = pick_voters(texts) if len(class_weight) == 2 else []
    if not voters:
        known = {r["toxic"]: r["count"] * class_weight[r["toxic"]] for r in texts.groupBy("toxic").count().collect()}
        clean, toxic = known.get(0, 0), known.get(1, 0)
        return Model(float(np.clip(np.log(toxic / clean), -30, 30)) if clean and toxic else 30.0 if toxic else -30.0, {})
    spoken, annotated = votes(texts, voters)
    weight = np.array([class_weight[c] for c in annotated.tolist()])
    weight /= weight.mean()
    beta = train(spoken, label_model(spoken, annotated, weight), weight)
    return Model(float(beta[-1]), dict(zip(voters, beta[:-1].tolist(), strict=True)))


def score(df: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``df`` with each text's probability to be toxic in the column ``name``."""
    kept = keep_except(df, name)
    schema = schema_with(df, T.StructField(name, T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stems = model.stems_of()
        for batch in batches:
            found = [model.score(t.as_py(), stems) for t in batch.column("__text")]
            columns = [batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.float64())], schema.names)

    source = df.select(*(F.col(f"`{c}`") for c in kept), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    return source.mapInArrow(run, schema)
