"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vectors of three letters in
a row are rotated by their place and multiplied, which binds them into a
vector of their own; a text's profile is the sum over its letter triples.
Profiles of a language's texts add up to its prototype, and a text gets the
language whose prototype has the largest cosine with its profile.  Letters are
lower-cased, and each run of other characters counts as one space.

Defined cases: a text that is null or has no letter gets ``und`` with score 0,
and so does every text if no language is known; texts with a null language are
not learned from; equal cosines go to the language first in the alphabet;
repeated rows are predicted alike; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import ship_by_value
from fleetscope.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
_CHUNK_CHARS = 1 << 19
_CHUNK_TEXTS = 128
_CHUNK_VECTORS = 2048
_SPACE = 32


def _letter_vector(letter: int) -> np.ndarray:
    return (2 * np.random.default_rng(letter).integers(0, 2, DIMENSIONS) - 1).astype(np.int8)


def _fold(codes: np.ndarray) -> np.ndarray:
    """Lower-case letters of a text's code points; other characters become a space."""
    used = np.zeros(0x110000, bool)
    used[codes] = True
    table = np.zeros(0x110000, np.int32)
    for code in np.flatnonzero(used).tolist():
        table[code] = ord(chr(code).lower()[0]) if chr(code).isalpha() else _SPACE
    return table[codes]


def _triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter triples of some texts: their vectors, and for each occurrence its text and its vector's row."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _fold(codes)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.append(owner, len(texts) - 1)
    keep = np.append(True, (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (owner[1:] != owner[:-1]))
    letters, owner = letters[keep], owner[keep]
    used = np.zeros(0x110000, bool)
    used[letters] = True
    alphabet = np.flatnonzero(used)
    at = np.searchsorted(alphabet, letters)
    # A text's last letter is followed by the space that begins the next text.
    inner = (owner[:-2] == owner[1:-1]) & ((letters[1:-1] != _SPACE) | (owner[1:-1] == owner[2:]))
    size = len(alphabet)
    keys = ((at[:-2] * size + at[1:-1]) * size + at[2:])[inner]
    if size ** 3 <= 1 << 24:
        used = np.bincount(keys, minlength=1) > 0
        distinct = np.flatnonzero(used)
        rows = (np.cumsum(used) - 1)[keys]
    else:
        distinct, rows = np.unique(keys, return_inverse=True)
    vectors = np.array([_letter_vector(int(x)) for x in alphabet])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    bound = first[distinct // (size * size)] * second[distinct // size % size] * vectors[distinct % size]
    return bound, owner[:-2][inner], rows


def bundle(texts: list[str], group: np.ndarray, groups: int) -> np.ndarray:
    """Sum of the triple vectors of the texts of every group."""
    total = np.zeros((groups, DIMENSIONS), np.float64)
    for part, own in _chunks(texts, group):
        vectors, owner, rows = _triples(part)
        if not len(rows):
            continue
        names, own = np.unique(own, return_inverse=True)
        counts = np.bincount(own[owner] * len(vectors) + rows, minlength=len(names) * len(vectors))
        counts = counts.reshape(len(names), -1).astype(np.float32)
        for start in range(0, len(vectors), _CHUNK_VECTORS):
            block = slice(start, start + _CHUNK_VECTORS)
            total[names] += counts[:, block] @ vectors[block].astype(np.float32)
    return total


def _chunks(texts: list[str], group: np.ndarray):
    """Texts in chunks of bounded size; long ones are cut between words where possible."""
    part, own, chars = [], [], 0
    for text, g in zip(texts, group):
        start = 0
        while start < len(text):
            end = start + _CHUNK_CHARS
            if end < len(text):
                end = text.rfind(" ", start + 1, end) if " " in text[start + 1:end] else end
            part.append(text[start:end])
            own.append(g)
            chars += len(part[-1])
            start = end
            if chars >= _CHUNK_CHARS or len(part) == _CHUNK_TEXTS:
                yield part, np.array(own)
                part, own, chars = [], [], 0
    if part:
        yield part, np.array(own)


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype of every language, summed over all its documents."""
    def partial(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names, group = np.unique(batch["lang"].to_numpy(str), return_inverse=True)
            for name, vector in zip(names, bundle(batch["text"].tolist(), group, len(names))):
                sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            yield pd.DataFrame({"lang": [str(name)], "profile": [vector]})

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    sums = known.mapInPandas(partial, "lang string, profile array<double>").select("lang", F.posexplode("profile"))
    found = sums.groupBy("lang", "pos").agg(F.sum("col").alias("x")).toPandas()
    return {str(lang): own.sort_values("pos")["x"].to_numpy() for lang, own in found.groupby("lang") if own["x"].any()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text", result_col: str = "language") -> DataFrame:
    """``docs`` with the struct column ``result_col`` (lang, score) predicted from every whole text."""
    names = sorted(prototypes)
    unit = np.array([prototypes[n] / np.linalg.norm(prototypes[n]) for n in names]).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [best_match(texts.iloc[i:i + _CHUNK_TEXTS].fillna("").tolist()) for i in range(0, len(texts), _CHUNK_TEXTS)]
        return pd.concat(parts, ignore_index=True) if parts else best_match([])

    def best_match(texts: list[str]) -> pd.DataFrame:
        profiles = bundle(texts, np.arange(len(texts)), len(texts))
        length = np.linalg.norm(profiles, axis=1)
        if not names:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        cosine = profiles @ unit.T / np.maximum(length, 1e-9)[:, None]
        best = cosine.argmax(axis=1)
        lang = np.where(length > 0, np.array(names, object)[best], UNKNOWN)
        return pd.DataFrame({"lang": lang, "score": np.where(length > 0, cosine.max(axis=1).clip(0, 1), 0.0)})

    # Otherwise a filter on the result would make Spark predict twice.
    return docs.withColumn(result_col, predict.asNondeterministic()(F.col(text_col)))


def learned_rows(id_col: str = "doc_id") -> Column:
    """Three quarters of the ids; the others are held out to measure the profiles."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 != 2


def run_language_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Language of every text of ``documents``."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.drop("lang"), learn_prototypes(docs.filter(learned_rows())))
    return found.select("doc_id", (~learned_rows()).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


ship_by_value(sys.modules[__name__])
