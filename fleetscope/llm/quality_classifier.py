"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text that resembles good texts compresses better
with the good dictionary.  The difference of the two compressed sizes, divided
by the text's own size, becomes a probability through a logistic curve fitted
on labelled texts that the dictionaries have not seen.  Whole texts are
compressed in short windows, so that a dictionary counts as much at the end of
a long text as at its start.

Learning reads a bounded sample of labelled rows (``SAMPLE_ROWS``).  Two thirds
of them build the dictionaries, which hold 64 KB each: one window from a random
place of every text is enough for that.  The curve is fitted on the others'
whole texts, as scoring reads whole texts too.

Defined cases: a null text counts as empty; an empty text gets the score of a
zero difference; rows without a label or with a null id are not learned from;
if either label is missing, every text scores the share of good labels (0.5
without any); repeated rows are scored alike; further columns are ignored.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.sampling import sample_by_id
from fleetscope.session import ship_by_value
from fleetscope.sources.tables import read_table

SAMPLE_ROWS = 12_000
SAMPLE_BYTES = 2048
WINDOW = 512
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


class QualityModel:
    """Dictionaries of good and bad text with the curve that calibrates them."""

    def __init__(self, good: bytes = b"", bad: bytes = b"", slope: float = 0.0, offset: float = 0.0):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset
        self._compressors: list | None = None

    def difference(self, text: bytes) -> float:
        """Compressed size with the bad dictionary less that with the good one, per byte."""
        if self._compressors is None:
            self._compressors = [_compressor(self.good), _compressor(self.bad)]
        good, bad = self._compressors
        saved = 0
        for start in range(0, len(text), WINDOW):
            window = text[start:start + WINDOW]
            saved += len(bad.compress(window)) - len(good.compress(window))
        return saved / max(1, len(text))

    def score(self, text: str) -> float:
        """Probability that a text would be labelled good."""
        x = self.slope * self.difference(text.encode("utf-8", "replace")) if self.slope else 0.0
        return float(1 / (1 + np.exp(-np.clip(x + self.offset, -30, 30))))

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_checksum=False, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[bytes]) -> bytes:
    windows = [t[i:i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        return b"".join(windows)[:DICTIONARY_BYTES] or b" " * 8


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method on scaled values."""
    scale = float(np.abs(x).max()) or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + ridge * np.eye(2), a.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])


def train_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit a model on at most ``sample_rows`` labelled documents for which ``learn`` holds."""
    chosen = labels.filter(learn & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(sample_by_id(chosen, sample_rows)), "id").withColumn("builds", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) > 0)
    # A window at a place drawn from the id, so that no part of long texts is preferred.
    place = F.pmod(F.xxhash64("id"), F.greatest(F.lit(1), F.octet_length("text") - SAMPLE_BYTES)).cast("int") + 1
    windows = rows.filter("builds").select("id", F.substring("text", place, F.lit(SAMPLE_BYTES)).alias("text"), "label")
    found = sorted((zlib.crc32(str(r.id).encode()), bytes(r.text), r.label) for r in windows.collect())
    model = QualityModel(*(_dictionary([text for _, text, label in found if label == wanted]) for wanted in (1, 0)))

    @F.pandas_udf("double")
    def difference(texts: pd.Series) -> pd.Series:
        return texts.map(model.difference).astype(float)

    measured = rows.select("id", "label", "builds", difference("text").alias("difference"))
    checked = measured.filter("not builds").collect()
    if len({r.label for r in checked}) < 2:  # too few rows to hold any back
        checked = measured.collect()
    return calibrated(model, sorted((r.difference, r.label) for r in checked))


def calibrated(model: QualityModel, measured: list[tuple[float, int]]) -> QualityModel:
    """``model`` with the curve that turns differences into shares of good labels."""
    x, y = np.array(measured, float).reshape(-1, 2).T
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
        return QualityModel(offset=float(np.log(share / (1 - share))))
    model.slope, model.offset = fit_logistic(x, y)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the model's score of every whole text in a column ``score_col``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(model.score).astype(float)

    # Otherwise a filter on the score would make Spark compute it twice.
    return docs.withColumn(score_col, score.asNondeterministic()(F.col(text_col)))


def learned_rows(id_col: str = "doc_id") -> Column:
    """Four fifths of the ids; the others are held out to measure the model."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


THRESHOLD = 0.3


def run_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from ``labels``."""
    docs = read_table(spark, base, "documents")
    model = train_quality(docs, read_table(spark, base, "labels"), learned_rows())
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (~learned_rows()).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))


ship_by_value(sys.modules[__name__])
