"""An interpolated modified Kneser-Ney model of word sequences, counted in Spark.

Sequences are counted by a 64-bit hash.  Tables are cut into shards by the
high bits of their keys; a shard is a sorted array of hashes with arrays
of values beside it, which workers map into memory to score texts.  Nothing but
a few sums for each shard reaches the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.byte_arrays import FOLDED_VALUES, SpanHashes, TextRun, mix, text_runs, word_spans
from ratingflow.llm.hash_tables import GATHERED, Table, merged, rows_by_shard, shard_count, stored_table, summed
from ratingflow.llm.shared_files import save_array, unique_name

END, BEGIN = np.uint64(0xE2D0FE1585A63EC6), np.uint64(0xBE617A5A96F7A1C3)
# The values of sequences shorter than the longest: how often they occur, how many distinct words stand before them (for those
# that begin a text, how often they occur), and as a context, the sum of these numbers over what follows and the discounts taken from it.
VALUES = ("count", "adjusted", "total", "mass")


def tokens(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of each text with an end after them, their places in the text, and their text numbers."""
    start, stop, text_no = word_spans(run)
    counts = np.bincount(text_no, minlength=len(run)) + 1
    ends = np.cumsum(counts) - 1
    words = np.empty(len(start) + len(run), np.uint64)
    is_word = np.ones(len(words), bool)
    is_word[ends] = False
    words[is_word], words[ends] = SpanHashes(run.data, FOLDED_VALUES).of(start, stop), END
    return words, np.arange(len(words)) - np.repeat(ends - counts + 1, counts), np.repeat(np.arange(len(run)), counts)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def sequences(words: np.ndarray, place: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length up to ``order``: hashes of the sequences that end at each word, of the same without that word, and which there are.

    One begin stands before each text, so a sequence of k words needs k - 2 words before its last.
    """
    out = [(words, np.zeros_like(words), np.ones(len(words), bool))]
    for k in range(2, order + 1):
        context = np.concatenate([[BEGIN], out[-1][0][:-1]])
        context[place == 0] = BEGIN
        out.append((pair_keys(context, words), context, place >= k - 2))
    return out


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of one, two, and three or more, by how many there are of each.

    Where a count of counts is missing, as in tiny corpora, a half is taken.  Where most
    sequences are copies, the formula can give nothing at all; a twentieth is taken then, as
    words that never followed a context would otherwise be impossible after it.
    """
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.5, 0.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(d, 0.05), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3)))


@dataclass
class SequenceModel:
    """tables, discounts: of sequences of one word, two words and so on.  The last table has counts alone, the others VALUES."""

    tables: list[Table]
    discounts: list[tuple[float, float, float]]
    n_tokens: int
    n_words: int
    n_pairs: int
    word_backoff: float

    def log10(self, words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each word after those before it in its text, and how often the word occurs in what was learned."""
        count, adjusted, total, mass = self.tables[0].find(words)
        _, _, begin_total, begin_mass = self.tables[0].find(np.array([BEGIN]))
        p = (adjusted - _taken(adjusted, self.discounts[0])) / max(self.n_pairs, 1) + self.word_backoff / (self.n_words + 1)
        for k, (keys, _, there) in enumerate(sequences(words, place, len(self.tables))[1:], 1):
            # The context of a word is the sequence found just before it, or the begin.
            total, mass = (np.where(place == 0, first[0], np.concatenate([[0], x[:-1]])) for x, first in ((total, begin_total), (mass, begin_mass)))
            found = self.tables[k].find(keys)
            higher = found[min(1, len(found) - 1)].astype(float)
            seen = there & (total > 0)
            p = np.where(seen, (higher - _taken(higher, self.discounts[k]) + mass * p) / np.maximum(total, 1), p)
            total, mass = found[-2:] if len(found) > 1 else (total, mass)
        return np.log10(p), count


def _taken(counts: np.ndarray, d: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *d])[np.minimum(counts, 3).astype(int)]


def fit(docs: DataFrame, folder: str, n_shards: int | None = None, order: int = 3) -> SequenceModel:
    """Learn sequences of up to ``order`` words, at least two, from all texts; a null text is empty and counts as one end.

    The tables go to ``folder``, which all executors share.  The number of shards, a power of two,
    follows the number of input splits, so that a shard stays small as the input grows.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    n_shards = n_shards or shard_count(docs)
    texts = docs.select("text")
    sizes = "n1 bigint, n2 bigint, n3 bigint, n4 bigint"

    def count_longest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for run in text_runs(batches):
            words, place, _ = tokens(run)
            keys, _, there = sequences(words, place, order)[-1]
            held.append(keys[there])
            size += len(held[-1])
            if size >= GATHERED:
                yield count(held)
                held, size = [], 0
        if held:
            yield count(held)

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return rows_by_shard(keys, [n.astype("<u4")], n_shards)

    def store_longest(group: pa.Table) -> pa.Table:
        keys, (n,) = merged(group, ["<u4"])
        path = unique_name(folder, "longest")
        save_array(path + "-key", keys)
        save_array(path + "-count", np.minimum(n, 2**32 - 1).astype("<u4"))
        return pa.table({"shard": group.column("shard")[:1], "path": [path], **{f"n{k}": [int((n == k).sum())] for k in (1, 2, 3, 4)}})

    made = texts.mapInArrow(count_longest, "shard int, key binary, v0 binary").groupBy("shard")
    made.applyInArrow(store_longest, f"shard int, path string, {sizes}").write.parquet(f"{folder}/{order}")
    found, table = stored_table(docs.sparkSession, f"{folder}/{order}", {"count": "<u4"}, n_shards)
    tables, taken = [table], [_discounts_of(found)]
    for length in range(order - 1, 0, -1):
        found, table = _shorter(texts, f"{folder}/{length}", n_shards, length, tables[0], taken[0])
        tables, taken = [table, *tables], [_discounts_of(found), *taken]
    n_words, n_tokens, n_pairs, n1, n2 = (sum(r[k] for r in found) for k in ("n", "tokens", "adjusted", "n1", "n2"))
    d1, d2, d3 = taken[0]
    backoff = (d1 * n1 + d2 * n2 + d3 * (n_words - n1 - n2)) / n_pairs if n_pairs else 1.0
    return SequenceModel(tables, taken, n_tokens, n_words, n_pairs, backoff)


def _discounts_of(found: list) -> tuple[float, float, float]:
    return discounts(*(sum(r[f"n{k}"] for r in found) for k in (1, 2, 3, 4)))


def _shorter(texts: DataFrame, folder: str, n_shards: int, length: int, longer: Table, taken: tuple[float, float, float]) -> tuple[list, Table]:
    """The manifest and the table of all sequences of ``length`` words, given those of one word more and their discounts.

    A longer sequence that occurs c times is met c times: each adds 1 / c of what it
    adds to the sequences without its first and without its last word.
    """
    # Single words are few and frequent, so their sums are kept exact.
    real = "<f8" if length == 1 else "<f4"
    kinds = ["<u4", real, real, real]
    sent = texts.sparkSession.sparkContext.broadcast(longer)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for run in text_runs(batches):
            words, place, _ = tokens(run)
            (own, _, there), (keys, context, extended) = sequences(words, place, length + 1)[-2:]
            found = sent.value.find(keys[extended])
            times, adjusted = (x.astype(float) for x in (found[0], found[min(1, len(found) - 1)]))
            before = np.ones(len(words))
            before[extended] = 1 / times
            here, none = there.sum(), np.zeros(len(times))
            columns = [
                np.concatenate([np.ones(here), none]),
                np.concatenate([before[there], none]),
                np.concatenate([np.zeros(here), adjusted / times]),
                np.concatenate([np.zeros(here), _taken(adjusted, taken) / times]),
            ]
            held.append(summed(np.concatenate([own[there], context[extended]]), columns))
            size += len(held[-1][0])
            if size >= GATHERED // 4:
                yield send(held)
                held, size = [], 0
        if held:
            yield send(held)

    def send(held: list) -> pa.RecordBatch:
        keys, values = summed(np.concatenate([k for k, _ in held]), [np.concatenate(x) for x in zip(*(v for _, v in held))])
        return rows_by_shard(keys, [v.astype(t) for v, t in zip(values, kinds)], n_shards)

    def store(group: pa.Table) -> pa.Table:
        keys, (n, adjusted, total, mass) = merged(group, kinds)
        adjusted, total = np.rint(adjusted), np.rint(total)
        path = unique_name(folder, "sequences")
        save_array(f"{path}-key", keys)
        for name, kind, values in zip(VALUES, stored.values(), (n, adjusted, total, mass)):
            save_array(f"{path}-{name}", values.astype(kind))
        sizes = {f"n{k}": [int((adjusted == k).sum())] for k in (1, 2, 3, 4)}
        return pa.table({"shard": group.column("shard")[:1], "path": [path], "n": [int((n > 0).sum())], "tokens": [int(n.sum())], "adjusted": [int(adjusted.sum())], **sizes})

    stored = dict(zip(VALUES, ["<i8" if length == 1 else "<u4", real, real, real]))
    columns = ", ".join(f"v{i} binary" for i in range(len(kinds)))
    made = texts.mapInArrow(count, f"shard int, key binary, {columns}").groupBy("shard")
    made.applyInArrow(store, "shard int, path string, n bigint, tokens bigint, adjusted bigint, n1 bigint, n2 bigint, n3 bigint, n4 bigint").write.parquet(f"{folder}/manifest")
    return stored_table(texts.sparkSession, f"{folder}/manifest", stored, n_shards)


def score(docs: DataFrame, model: SequenceModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    base_score is the log10 probability under word counts with one added, score
    that of the model, and ``perplexity`` follows from it.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: SequenceModel = sent.value
        for run in text_runs(batches):
            words, place, text_no = tokens(run)
            fine, count = model.log10(words, place)
            plain = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
            total = lambda x: np.bincount(text_no, x, len(run))
            n = np.bincount(text_no, minlength=len(run))
            sums = total(fine)
            yield pa.record_batch(
                [run.column("doc_id"), run.column("held_out"), pa.array(n), pa.array(total(count > 0).astype(int)), pa.array(np.full(len(run), model.n_tokens)), pa.array(total(plain)), pa.array(sums), pa.array(10 ** np.minimum(-sums / n, 300))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run_scores, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, perplexity double"
    )
