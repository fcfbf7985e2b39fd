"""Toxicity of texts from single terms and pairs of terms.

A factorization machine gives every hashed term a weight and a short vector of
factors.  The inner product of two terms' factors is the weight of their pair,
so an insult next to the mention of a group can count for more than the two do
alone.  A term counts once however often it occurs, so a single insult weighs
as much in a long text as in a short one.  Only terms that say more than chance about
the label enter the model, so long texts gather no noise from ordinary words.

Learning reads a bounded sample of labelled documents (``SAMPLE_ROWS``), the
whole text of each; scoring reads every text.

Defined cases: a null text counts as empty; an empty text, or one of unknown
terms, gets the score of the bias alone; rows without a label or with a null id
are not learned from; if either label is missing, every text scores the share
of toxic labels (0.5 without any); repeated rows are scored alike; further
columns are ignored.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.sampling import sample_by_id
from fleetscope.session import ship_by_value
from fleetscope.sources.tables import read_table

SAMPLE_ROWS = 8_000
FACTORS = 4
SIGNIFICANT = 4.0  # standard deviations of a term's summed errors
LEAST_ERRORS = 3.0
TURNS = 24
TURN_TERMS = 32
STEPS = 400
RIDGE = 0.1
PAIR_RIDGE = 20.0  # pairs explain what single terms leave
SEED = 11
THRESHOLD = 0.7
STEMS = range(4, 8)
TERM = re.compile(r"[^\W\d_]+")


def hashed_terms(text: str) -> set[int]:
    """32-bit hashes of a text's terms, in lower case: its distinct words, their beginnings, and those that several words share."""
    words = set(TERM.findall(text.lower()))
    stems = [word[:length] for length in STEMS for word in words if len(word) > length]
    once, shared = set(), set()
    for stem in stems:
        (shared if stem in once else once).add(stem)
    terms = [*words, *(stem + "-" for stem in once), *(stem + "--" for stem in shared)]
    return set(map(zlib.crc32, "\n".join(terms).encode("utf-8", "replace").split(b"\n"))) if terms else set()


@dataclass
class ToxicityModel:
    """Bias, and the weight followed by the factors of every term that has any."""

    bias: float = 0.0
    terms: dict[int, np.ndarray] = field(default_factory=dict)

    def score(self, text: str) -> float:
        """Probability that a text would be labelled toxic."""
        known = [self.terms[t] for t in hashed_terms(text) if t in self.terms] if self.terms else []
        value = self.bias + (_value(np.array(known)) if known else 0.0)
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def _value(rows: np.ndarray) -> float:
    """Weights of the terms plus the inner products of all pairs of their factors."""
    together = rows[:, 1:].sum(axis=0)
    return float(rows[:, 0].sum() + (together @ together - (rows[:, 1:] ** 2).sum()) / 2)


def fit_toxicity(samples: Iterable[tuple[np.ndarray, int]], factors: int = FACTORS) -> ToxicityModel:
    """Model from (hashed terms, label) pairs.

    Terms enter in turns.  Each turn adds up the model's errors over the
    documents of every term and takes in the strongest terms whose sum chance
    does not explain; then all weights and factors are fitted again.
    """
    samples = list(samples)
    labels = np.array([label for _, label in samples], float)
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6)
        return ToxicityModel(float(np.log(share / (1 - share))))
    names, flat = np.unique(np.concatenate([terms for terms, _ in samples]), return_inverse=True)
    document = np.repeat(np.arange(len(samples)), [len(terms) for terms, _ in samples])
    rng = np.random.default_rng(SEED)
    same = np.bincount(flat, rng.random(len(samples))[document], len(names))  # equal for terms of the same documents
    place = np.full(len(names), -1)  # column of a term in ``present``
    present = np.zeros((len(samples), 0), np.float32)
    bias, rows = float(np.log(labels.mean() / (1 - labels.mean()))), np.zeros((0, 1 + factors))
    for _ in range(TURNS):
        expected = _probabilities(bias, rows, present)
        chance = SIGNIFICANT * np.sqrt(np.bincount(flat, (expected * (1 - expected))[document], len(names))) + LEAST_ERRORS
        excess = np.abs(np.bincount(flat, (labels - expected)[document], len(names))) / chance
        excess[place >= 0] = 0
        new = np.flatnonzero(excess > 1)
        new = new[np.argsort(-excess[new], kind="stable")]
        # Terms of the same documents, such as a word and its beginning, enter together and share their weight.
        first = np.sort(np.unique(same[new], return_index=True)[1])
        new = new[np.isin(same[new], same[new[first[:TURN_TERMS]]])]
        if not len(new):
            break
        place[new] = present.shape[1] + np.arange(len(new))
        present = np.hstack([present, np.zeros((len(samples), len(new)), np.float32)])
        own = np.isin(flat, new)
        present[document[own], place[flat[own]]] = 1
        rows = np.vstack([rows, np.column_stack([np.zeros(len(new)), rng.normal(0, 0.1, (len(new), factors))])])
        bias, rows = _fitted(bias, rows, present, labels)
    chosen = np.flatnonzero(place >= 0)
    return ToxicityModel(bias, {int(names[i]): rows[place[i]] for i in chosen})


def _probabilities(bias: float, rows: np.ndarray, present: np.ndarray) -> np.ndarray:
    together = present @ rows[:, 1:]
    value = bias + present @ rows[:, 0] + ((together ** 2).sum(axis=1) - present @ (rows[:, 1:] ** 2).sum(axis=1)) / 2
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _fitted(bias: float, rows: np.ndarray, present: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias, weights and factors of least penalised log loss, by gradient steps of adaptive size (Adam)."""
    present, times = np.unique(np.column_stack([present, labels.astype(np.float32)]), axis=0, return_counts=True)
    present, labels = present[:, :-1].astype(float), present[:, -1].astype(float)
    given = np.r_[bias, rows.ravel()]
    speed, size = np.zeros_like(given), np.zeros_like(given)
    penalty = np.r_[RIDGE, np.full(rows.shape[1] - 1, PAIR_RIDGE)]
    for step in range(1, STEPS + 1):
        bias, rows = given[0], given[1:].reshape(rows.shape)
        errors = times * (_probabilities(bias, rows, present) - labels)
        pairs = present.T @ (errors[:, None] * (present @ rows[:, 1:])) - (errors @ present)[:, None] * rows[:, 1:]
        slope = np.r_[errors.sum(), (np.column_stack([errors @ present, pairs]) + penalty * rows).ravel()]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope * slope
        given = given - 0.05 * (1 - step / STEPS) * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    return float(given[0]), given[1:].reshape(rows.shape)


def train_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents for which ``learn`` holds.

    The hashed terms are found where the texts are; the driver gets 4 bytes a term.
    """
    chosen = labels.filter(learn & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))

    @F.pandas_udf("binary")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.sort(np.fromiter(hashed_terms(text), np.uint32)).tobytes())

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(sample_by_id(chosen, sample_rows)), "id").select("id", terms("text").alias("terms"), "label").collect()
    found = sorted((zlib.crc32(str(r.id).encode()), bytes(r.terms), r.label) for r in rows)
    return fit_toxicity((np.frombuffer(terms, np.uint32), label) for _, terms, label in found)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the model's score of every whole text in a column ``toxicity_score``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(model.score).astype(float)

    # Otherwise a filter on the score would make Spark compute it twice.
    return docs.withColumn("toxicity_score", score.asNondeterministic()(F.col(text_col)))


def learned_rows(id_col: str = "doc_id") -> Column:
    """Two thirds of the ids; the others are held out to measure the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 != 1


def run_toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, base, "documents")
    model = train_toxicity(docs, read_table(spark, base, "labels"), learned_rows())
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learned_rows()).alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(sys.modules[__name__])
