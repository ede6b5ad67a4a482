"""Sorted arrays of 64-bit hashes in the shared folder, with values beside them.

A table is cut into shards by the high bits of its keys.  Tasks that build one
send sorted keys as bytes, one row for each shard; tasks that read one map its
arrays into memory, so its size isn't bound by theirs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingflow.llm.shared_files import map_array, save_array, unique_name

# Keys that a task gathers before it sorts and sends them.
GATHERED = 6_000_000


def shard_count(docs: DataFrame) -> int:
    """A power of two that follows the number of input splits, so that a shard stays small as the input grows."""
    return 1 << max(3, (2 * docs.rdd.getNumPartitions()).bit_length())


def summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], [np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values]


class Table:
    """Sorted hash arrays in shards, with value columns of given types."""

    def __init__(self, columns: dict[str, str], shards: list[dict | None]):
        self.columns, self.shards = columns, shards
        self._open: dict[int, list[np.ndarray]] = {}

    def __getstate__(self) -> dict:
        return {"columns": self.columns, "shards": self.shards, "_open": {}}

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The values of each key; zeros where it is missing."""
        distinct, back = np.unique(keys, return_inverse=True)
        out = [np.zeros(len(distinct), kind) for kind in self.columns.values()]
        bits = len(self.shards).bit_length() - 1
        edges = np.searchsorted(distinct, np.arange(1, len(self.shards), dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
        for k, (a, b) in enumerate(zip([0, *edges], [*edges, len(distinct)])):
            if a == b or not self.shards[k]:
                continue
            if k not in self._open:
                self._open[k] = [map_array(self.shards[k]["path"] + "-" + c, t) for c, t in {"key": "<u8", **self.columns}.items()]
            held, *values = self._open[k]
            if not len(held):
                continue
            at = np.minimum(np.searchsorted(held, distinct[a:b]), len(held) - 1)
            hit = held[at] == distinct[a:b]
            for column, value in zip(out, values):
                column[a:b][hit] = value[at[hit]]
        return [x[back] for x in out]


def rows_by_shard(keys: np.ndarray, values: list[np.ndarray], n_shards: int) -> pa.RecordBatch:
    """One row for each shard that has keys: the keys and values as bytes."""
    bits = n_shards.bit_length() - 1
    edges = np.searchsorted(keys, np.arange(1, n_shards, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    parts = [(k, a, b) for k, (a, b) in enumerate(zip([0, *edges], [*edges, len(keys)])) if a < b]
    arrays = [pa.array([k for k, _, _ in parts], pa.int32())]
    arrays += [pa.array([x[a:b].tobytes() for _, a, b in parts], pa.binary()) for x in (keys, *values)]
    return pa.record_batch(arrays, names=["shard", "key", *(f"v{i}" for i in range(len(values)))])


def merged(group: pa.Table, kinds: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    keys = np.frombuffer(b"".join(group.column("key").to_pylist()), "<u8")
    return summed(keys, [np.frombuffer(b"".join(group.column(f"v{i}").to_pylist()), t).astype("f8" if t[1] == "f" else "i8") for i, t in enumerate(kinds)])


def stored_table(spark: SparkSession, path: str, columns: dict[str, str], n_shards: int) -> tuple[list, Table]:
    """The manifest rows at ``path``, one for each shard, and the table they describe."""
    found = spark.read.parquet(path).collect()
    by_shard = {r["shard"]: {"path": r["path"]} for r in found}
    return found, Table(columns, [by_shard.get(k) for k in range(n_shards)])


def frequent_keys(docs: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], path: str, least: int = 2) -> Table:
    """The keys that ``keys_of`` makes at least ``least`` times over all batches, with ``count`` one for each."""
    n_shards = shard_count(docs)

    def send(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return rows_by_shard(keys, [np.minimum(n, 255).astype("u1")], n_shards)

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= GATHERED:
                    yield send(held)
                    held, size = [], 0
        if held:
            yield send(held)

    def store(group: pa.Table) -> pa.Table:
        keys, (n,) = merged(group, ["|u1"])
        keys, name = keys[n >= least], unique_name(path, "keys")
        save_array(name + "-key", keys)
        save_array(name + "-count", np.ones(len(keys), "u1"))
        return pa.table({"shard": group.column("shard")[:1], "path": [name]})

    docs.mapInArrow(gather, "shard int, key binary, v0 binary").groupBy("shard").applyInArrow(store, "shard int, path string").write.parquet(f"{path}/manifest")
    return stored_table(docs.sparkSession, f"{path}/manifest", {"count": "u1"}, n_shards)[1]
