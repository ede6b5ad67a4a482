"""Token ids in files of compressed bit planes.

A file holds the ids of consecutive documents in blocks of 65,536.  A block is
transposed into planes, one for each bit of its largest id; each plane is
compressed on its own, as the high planes of frequent ids are nearly
constant.  Then come three index arrays and a trailer::

    planes of all blocks
    documents  int64 pairs: doc_id, number of ids   (a missing doc_id is the least int64)
    blocks     int64 pairs: number of ids, number of planes
    planes     int64 lengths of the compressed planes
    trailer    int64 lengths of the three arrays, and the magic number
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratingflow.llm.byte_arrays import text_runs
from ratingflow.llm.shared_files import open_new, open_read, unique_name

BLOCK = 1 << 16
MAGIC = int.from_bytes(b"bitplane", "little")
NO_ID = -(2**63)
# Words whose ids a worker remembers.
CACHED = 1_200_000


class WordEncoder:
    """Encodes texts word by word, for tokenizers that drop white space and never join words across it.

    New words go to the tokenizer as one text, parted by a control character
    that is always one id; words that hold it or might hold a special token go alone.
    """

    PARTING = "\x01"

    def __init__(self, path: str, cached: int = CACHED):
        self.tokenizer, self.cached = Tokenizer.from_file(path), cached
        self.known: dict[bytes, bytes] = {}
        (self.parting,) = self._ids([self.PARTING])[0].tolist()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        alone = [w for w in words if b"<|" in w or b"\x01" in w]
        self.known.update((w, ids.tobytes()) for w, ids in zip(alone, self._ids([w.decode("utf-8", "replace") for w in alone])))
        words = [w for w in words if w not in self.known]
        for a in range(0, len(words), 500):
            part = words[a : a + 500]
            (ids,) = self._ids([f" {self.PARTING} ".join(w.decode("utf-8", "replace") for w in part)])
            ends = np.append(np.flatnonzero(ids == self.parting), len(ids))
            whole, start = ids.tobytes(), 0
            for word, end in zip(part, ends.tolist(), strict=True):
                self.known[word] = whole[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [text.split() for text in texts]
        if len(self.known) > self.cached:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@lru_cache(1)
def word_encoder(path: str, cached: int = CACHED) -> WordEncoder:
    """One encoder for all tasks of a worker, so that a word is met anew once for each worker."""
    return WordEncoder(path, cached)


def pack(ids: np.ndarray) -> list[bytes]:
    """The compressed bit planes of a block, the lowest bit first."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    return [squeeze(np.packbits((ids >> np.uint32(k) & np.uint32(1)).astype(np.uint8)).tobytes()) for k in range(int(ids.max()).bit_length())]


def unpack(planes: list[bytes], n: int) -> np.ndarray:
    ids = np.zeros(n, "<u4")
    for k, plane in enumerate(planes):
        bits = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8)
        ids |= np.unpackbits(bits, count=n).astype("<u4") << np.uint32(k)
    return ids


class PlaneWriter:
    """Writes documents one after another, holding one block of ids in memory."""

    def __init__(self, path: str):
        self.file, self.rest, self.n_rest = open_new(path), [], 0
        self.documents: list[tuple[int, int]] = []
        self.blocks: list[tuple[int, int]] = []
        self.planes: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.rest.append(ids)
        self.n_rest += len(ids) // 4
        if self.n_rest >= BLOCK:
            self.flush(BLOCK)

    def flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self.rest), "<u4")
        start = 0
        while start < len(ids) and len(ids) - start >= least:
            block = ids[start : start + BLOCK]
            planes = pack(block)
            for plane in planes:
                self.file.write(plane)
                self.planes.append(len(plane))
            self.blocks.append((len(block), len(planes)))
            start += len(block)
        self.rest, self.n_rest = [ids[start:].tobytes()], len(ids) - start

    def close(self) -> None:
        self.flush(1)
        index = [np.array(x, "<i8").tobytes() for x in (self.documents, self.blocks, self.planes)]
        self.file.write(b"".join(index) + np.array([*map(len, index), MAGIC], "<i8").tobytes())
        self.file.close()


def read_planes(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in their order, as (doc_id, ids), a block at a time."""
    with open_read(path) as file:
        size = file.size()
        file.seek(size - 32)
        *lengths, magic = np.frombuffer(file.read(32), "<i8")
        if magic != MAGIC:
            raise ValueError(f"{path} is no bit-plane file")
        file.seek(size - 32 - sum(lengths))
        documents, blocks, planes = (np.frombuffer(file.read(int(n)), "<i8") for n in lengths)
        file.seek(0)
        sizes, blocks = iter(planes.tolist()), iter(blocks.reshape(-1, 2).tolist())
        held = np.zeros(0, "<u4")
        for doc_id, n in documents.reshape(-1, 2).tolist():
            parts, have = [held], len(held)
            while have < n:
                n_ids, n_planes = next(blocks)
                parts.append(unpack([file.read(next(sizes)) for _ in range(n_planes)], n_ids))
                have += n_ids
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield None if doc_id == NO_ID else doc_id, held[:n]
            held = held[n:]


def write_ids(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of all texts, each with ``end_id`` after it, in ascending order of doc_id.

    Returns the manifest, also stored as ``<folder>/manifest``: ``path``, ``first``
    (the least doc_id), ``n_docs`` and ``n_ids`` of every file.  Only files in it count:
    those of lost or repeated tasks are never read.  A null text is empty;
    rows without doc_id come first, rows with the same one stand side by side.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, end = word_encoder(tokenizer), None, np.array([end_id], "<u4").tobytes()
        for run in text_runs(batches):
            if out is None:
                path = unique_name(folder, "ids")
                out = PlaneWriter(path)
            for doc_id, ids in zip(run.column("doc_id").to_pylist(), encoder.encode([run.text(i) for i in range(len(run))])):
                out.add(doc_id, ids + end)
        if out is not None:
            out.close()
            first = None if out.documents[0][0] == NO_ID else out.documents[0][0]
            yield pa.record_batch([pa.array([path]), pa.array([first], pa.int64()), pa.array([len(out.documents)]), pa.array([sum(n for _, n in out.documents)])], names=["path", "first", "n_docs", "n_ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(write, "path string, first bigint, n_docs bigint, n_ids bigint").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a written folder: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    The files' starts are summed over the manifest, which has one row for each file.
    """
    files = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                rows = []
                for doc_id, ids in read_planes(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
