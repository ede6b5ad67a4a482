"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary naive Bayes
classifier over hashed letter trigrams says whether a text belongs to the
languages with a one there.  The language whose codeword loses least against
those votes wins; each bit weighs as much as it tells that language from others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.byte_arrays import TextRun, text_runs

GRAMS = 1 << 12
UNKNOWN = "und"
# Texts that are counted at once, which bounds the table of counts.
ROWS = 1024


def fold(data: np.ndarray) -> np.ndarray:
    """Bytes with Latin capitals in lower case and everything but letters and non-ASCII bytes as spaces."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] += 32
    out[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] += 32
    out[(out < 0x80) & ((out < 97) | (out > 122))] = 32
    return out


def gram_counts(run: TextRun) -> np.ndarray:
    """Counts of the hashed trigrams around every letter: one row for each text."""
    if not len(run.data):
        return np.zeros((len(run), GRAMS))
    mid = fold(run.data).astype(np.uint32)
    left, right = np.roll(mid, 1), np.roll(mid, -1)
    filled = run.bounds[:-1] < run.bounds[1:]
    left[run.bounds[:-1][filled]] = 32
    right[run.bounds[1:][filled] - 1] = 32
    letters = np.flatnonzero(mid != 32)
    key = (left[letters] << np.uint32(16) | mid[letters] << np.uint32(8) | right[letters]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    text_no = np.searchsorted(run.bounds, letters, "right") - 1
    return np.bincount(text_no * GRAMS + key, minlength=len(run) * GRAMS).reshape(len(run), GRAMS).astype(float)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """Codewords of -1 and 1 for n languages: all ways to part them for up to six, random ones beyond."""
    if n <= 6:
        columns = [c for c in product((1, -1), repeat=n) if c[0] == 1 and len(set(c)) > 1]
        return np.array(columns).T if columns else np.ones((n, 1))
    size = 10 * int(np.ceil(np.log2(n))) + 10
    columns = np.random.default_rng(seed).choice([-1, 1], (n, 4 * size))
    return columns[:, np.abs(columns.sum(0)) < n][:, :size]


@dataclass
class LanguageModel:
    """languages and, row by row, their codes; weights[gram, bit]; worth[language, bit] of each bit for the language."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    worth: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest language, its score from 0 to 1, and the number of the runner-up."""
        votes = counts @ self.weights / np.maximum(counts.sum(1, keepdims=True), 1)
        scale = np.abs(votes).mean(1, keepdims=True) + 1e-9
        loss = np.log1p(np.exp(-2 * self.codes[None] * (votes / scale)[:, None])) * self.worth[None]
        fit = np.exp(-3 * loss.sum(2))
        order = np.argsort(-fit, axis=1, kind="stable")
        return order[:, 0], fit[np.arange(len(fit)), order[:, 0]] / np.maximum(fit.sum(1), 1e-300), order[:, min(1, fit.shape[1] - 1)]


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of all rows.

    Tasks send sums by language and trigram; the driver gets at most GRAMS
    numbers for each language.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for run in text_runs(batches, rows=ROWS):
            counts, langs = gram_counts(run), np.array(run.column("lang").to_pylist(), object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + counts[langs == lang].sum(0)
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], names=["lang", "gram", "n"])

    rows = docs.where("lang is not null and text is not null").select("lang", "text")
    found = rows.mapInArrow(count, "lang string, gram bigint, n double").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    totals = np.zeros((len(languages), GRAMS))
    totals[np.searchsorted(languages, found["lang"]), found["gram"]] = found["n"]
    shares = (totals + 0.5) / (totals + 0.5).sum(1, keepdims=True)  # every language counts alike
    codes = codewords(len(languages)) if languages else np.ones((0, 1))
    ones, zeros = (np.maximum(codes, 0).T @ shares, np.maximum(-codes, 0).T @ shares)
    parts = [x / np.maximum(x.sum(1, keepdims=True), 1e-300) + 1e-12 for x in (ones, zeros)]
    weights = np.log(parts[0] / parts[1]).T
    worth = np.maximum((shares @ weights) * codes, 0.0)
    return LanguageModel(languages, codes, weights, worth / np.maximum(worth.sum(1, keepdims=True), 1e-300))


def held_out(modulus: int, remainder: int) -> Column:
    """Whether the CRC-32 of the doc_id's digits has this remainder; false for a null doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, least_score: float = 0.6) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` (a score below least_score).

    A text that is null or has no letter is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], object)
        for run in text_runs(batches, rows=ROWS):
            lettered = run.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            if model.languages:
                best, score, second = model.predict(gram_counts(run))
            else:
                best = second = np.zeros(len(run), int)
                lettered, score = lettered & False, np.zeros(len(run))
            best, second = np.where(lettered, best, -1), np.where(lettered, second, -1)
            score = np.where(lettered, np.clip(score, 0, 1), 0.0)
            yield pa.record_batch(
                [run.column("doc_id"), run.column("held_out"), pa.array(names[best], pa.string()), pa.array(score), pa.array(names[second], pa.string()), pa.array(score < least_score)],
                names=["doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"],
            )

    rows = docs.select("doc_id", "held_out", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, runner_up string, ambiguous boolean")
