"""Removal of every byte that a repeated string of 200 bytes covers.

Positions of all texts are named by what follows them, at growing lengths, and
a position drops out as soon as its name is unique: the idea of building a suffix array
by prefix doubling, stopped at the threshold.  Names are hashes, so they need no
global order, and positions are handled in groups, so that the early rounds don't
need a row for each byte.  A group holds neighbouring positions that lie about
equally far before the same anchor, a place that the next eight bytes choose.  Equal
strings have their anchor at the same distance, and so meet in the same round.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.byte_arrays import SpanHashes, TextRun, text_runs
from ratingflow.llm.hash_tables import Table, frequent_keys

ANCHOR_BYTES, ANCHOR_BITS = 8, 5
# Positions of a group lie within so many bytes.
GROUP = 64


class Groups:
    """The groups of a run: their first and last position, and hashes of texts common to their strings."""

    def __init__(self, run: TextRun, length: int):
        n = len(run.data)
        self.length, self.hashes = length, SpanHashes(run.data)
        ends = np.repeat(run.bounds[1:], np.diff(run.bounds))
        at = np.arange(n)
        inside = np.flatnonzero(at + ANCHOR_BYTES <= ends)
        anchors = inside[self.hashes.of(inside, inside + ANCHOR_BYTES) & np.uint64((1 << ANCHOR_BITS) - 1) == 0]
        valid = np.flatnonzero(at + length <= ends)
        following = np.append(anchors, 1 << 60)[np.searchsorted(anchors, valid)]
        far = following - valid > length - ANCHOR_BYTES  # an anchor that not all of the string decides on
        base = np.where(far, valid, following - (following - valid) // GROUP * GROUP)
        new = np.ones(len(valid), bool)
        new[1:] = (base[1:] != base[:-1]) | far[1:] | far[:-1]
        first = np.flatnonzero(new)
        self.start = valid[first]
        self.stop = valid[np.append(first[1:], len(valid)) - 1] if len(first) else self.start
        base, far = base[first], far[first]
        # All strings of a group hold what lies between its last possible start and its first possible end.
        self.core = self.hashes.of(base, base + np.where(far, length, length - GROUP + 1))

    def context(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of all that the strings of a group cover."""
        return self.hashes.of(self.start[chosen], self.stop[chosen] + self.length)

    def positions(self, chosen: np.ndarray) -> np.ndarray:
        sizes = self.stop[chosen] - self.start[chosen] + 1
        return np.arange(sizes.sum()) + np.repeat(self.start[chosen] - np.cumsum(sizes) + sizes, sizes)

    def strings(self, positions: np.ndarray) -> np.ndarray:
        return self.hashes.of(positions, positions + self.length)


def _known(table: Table, keys: np.ndarray) -> np.ndarray:
    return table.find(keys)[0] > 0


def without_repeats(docs: DataFrame, folder: str, length: int = 200) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the removed byte ``spans``.

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in the same text or
    another; all strings are judged on the input.  Null texts are empty.  Repeated
    rows are repeated texts.  The tables of names go to ``folder``, which all executors share.
    """
    spark, texts = docs.sparkSession, docs.select("text")

    def groups(batch: pa.RecordBatch) -> Iterator[Groups]:
        for run in text_runs([batch]):
            yield Groups(run, length)

    cores = spark.sparkContext.broadcast(frequent_keys(texts, lambda batch: (g.core for g in groups(batch)), f"{folder}/cores"))

    def repeated(g: Groups) -> np.ndarray:
        return np.flatnonzero(_known(cores.value, g.core))

    contexts = spark.sparkContext.broadcast(frequent_keys(texts, lambda batch: (g.context(repeated(g)) for g in groups(batch)), f"{folder}/contexts"))

    def in_doubt(g: Groups) -> tuple[np.ndarray, np.ndarray]:
        """Groups that repeat as a whole, and those of which a part may."""
        chosen = repeated(g)
        whole = _known(contexts.value, g.context(chosen))
        return chosen[whole], chosen[~whole]

    doubtful = spark.sparkContext.broadcast(frequent_keys(texts, lambda batch: (g.core[in_doubt(g)[1]] for g in groups(batch)), f"{folder}/doubtful", 1))

    def doubtful_strings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for g in groups(batch):
            yield g.strings(g.positions(np.flatnonzero(_known(doubtful.value, g.core))))

    strings = spark.sparkContext.broadcast(frequent_keys(texts, doubtful_strings, f"{folder}/strings"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            g = Groups(run, length)
            whole, parts = in_doubt(g)
            places = g.positions(parts)
            places = places[_known(strings.value, g.strings(places))]
            change = np.zeros(len(run.data) + 1, np.int64)
            np.add.at(change, np.concatenate([g.start[whole], places]), 1)
            np.add.at(change, np.concatenate([g.stop[whole], places]) + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(gone) + 1, bool)
            edge[run.bounds] = True
            starts = np.flatnonzero(gone & (np.concatenate([[True], ~gone[:-1]]) | edge[:-1])) if len(gone) else np.zeros(0, int)
            stops = np.flatnonzero(gone & (np.concatenate([~gone[1:], [True]]) | edge[1:])) + 1 if len(gone) else starts
            owner = np.searchsorted(run.bounds, starts, "right") - 1
            n_spans = np.bincount(owner, minlength=len(run))
            removed = np.bincount(owner, stops - starts, len(run)).astype(np.int64)
            kept = [hashlib.sha256(run.data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in zip(run.bounds[:-1], run.bounds[1:])]
            pairs = pa.StructArray.from_arrays([pa.array(starts - run.bounds[owner]), pa.array(stops - run.bounds[owner])], names=["start", "stop"])
            spans = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_spans)]).astype(np.int32)), pairs)
            yield pa.record_batch(
                [run.column("doc_id"), pa.array(np.diff(run.bounds)), pa.array(removed), pa.array(n_spans), pa.array(kept), spans],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id"), "text").mapInArrow(remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start:bigint,stop:bigint>>")
