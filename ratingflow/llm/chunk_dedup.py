"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last 32 bytes decides where a text is cut, so the
same passage is cut at the same places wherever it stands, whatever was
inserted before it.  Chunks are compared by digest; of a chunk that occurs more
than once, one occurrence stays.  Runs of equal chunks are then extended byte by byte
along the occurrence that stays, as a passage seldom begins and ends at a cut.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.llm.byte_arrays import BYTE_VALUES, SpanHashes, TextRun, text_runs
from ratingflow.llm.documents import packed, row_id, unpacked
from ratingflow.session import new_run_dir

GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
GEAR_WINDOW = 32


@dataclass(frozen=True)
class ChunkRules:
    """Chunks have about 2**cut_bits + min_bytes bytes, at most max_bytes.

    Repeated passages are removed from min_run_bytes on, so that common phrases stay.
    """

    cut_bits: int = 5
    min_bytes: int = 16
    max_bytes: int = 256
    min_run_bytes: int = 110


def chunk_bounds(run: TextRun, rules: ChunkRules) -> np.ndarray:
    """Ascending byte positions where chunks begin, and the end of the run; every text begins a chunk."""
    h = GEAR[run.data]
    width = 1
    while width < GEAR_WINDOW:  # the gear hash of 2w bytes from those of w bytes
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    cuts = np.flatnonzero(h >> np.uint32(32 - rules.cut_bits) == 0) + 1
    starts = run.bounds[np.searchsorted(run.bounds, cuts, "right") - 1]
    # A cut needs a full window in its own text, and no other cut close before it.
    cuts = cuts[cuts - starts >= GEAR_WINDOW]
    cuts = cuts[np.diff(cuts, prepend=-rules.min_bytes) >= rules.min_bytes]
    bounds = np.union1d(run.bounds, cuts)
    pieces = np.maximum(-(-np.diff(bounds) // rules.max_bytes), 1)
    inner = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(bounds[:-1], pieces) + inner * rules.max_bytes, bounds[-1])


def chunks(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Every chunk of every text: ``digest``, ``uid`` of the row, ``number`` of the chunk in its text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            bounds = chunk_bounds(run, rules)
            if len(bounds) < 2:
                continue
            owner = np.searchsorted(run.bounds, bounds[:-1], "right") - 1
            first = np.searchsorted(bounds, run.bounds[:-1])
            yield pa.record_batch(
                {
                    "digest": SpanHashes(run.data).of(bounds[:-1], bounds[1:]).view(np.int64),
                    "uid": run.column("uid").take(pa.array(owner)),
                    "number": (np.arange(len(owner)) - first[owner]).astype(np.int32),
                }
            )

    return docs.where("text != ''").select(row_id().alias("uid"), "text").mapInArrow(cut, "digest bigint, uid bigint, number int")


def repeated_runs(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Runs of chunks that another place keeps: ``uid``, ``first`` and ``last`` chunk, and ``kept_uid``, ``kept_first`` and ``kept_last`` of that place.

    Digests are counted before anything is joined, so that unique chunks go no
    further.  The place kept is the least (``uid``, ``number``).
    """
    every = chunks(docs, rules)
    several = every.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    found = every.join(several, "digest")
    kept = found.groupBy("digest").agg(F.min(F.struct("uid", "number")).alias("kept"))
    extra = found.join(kept, "digest").where("struct(uid, number) != kept")
    each = extra.groupBy("uid").agg(F.sort_array(F.collect_set(F.struct("number", "kept"))).alias("each"))
    follows = "{1}.number = {0}.number + 1 and {1}.kept.uid = {0}.kept.uid and {1}.kept.number = {0}.kept.number + 1"
    firsts = f"filter(each, (x, i) -> i = 0 or not ({follows.format('get(each, i - 1)', 'x')}))"
    lasts = f"filter(each, (x, i) -> i = size(each) - 1 or not ({follows.format('x', 'get(each, i + 1)')}))"
    runs = each.select("uid", F.explode(F.arrays_zip(F.expr(firsts).alias("a"), F.expr(lasts).alias("b"))).alias("run"))
    return runs.selectExpr("uid", "run.a.number first", "run.b.number last", "run.a.kept.uid kept_uid", "run.a.kept.number kept_first", "run.b.kept.number kept_last")


def surroundings(docs: DataFrame, places: DataFrame, rules: ChunkRules) -> DataFrame:
    """``places`` (``kept_uid``, ``number`` of a chunk, ``before``) with the ``bytes`` that stand before that chunk or after it.

    Beyond two chunks of the greatest length, a common passage has a common cut.
    """
    reach = 2 * rules.max_bytes

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            bounds = chunk_bounds(run, rules)
            first = np.searchsorted(bounds, run.bounds)
            out = []
            for i, (uid, wanted) in enumerate(zip(run.column("kept_uid").to_pylist(), run.column("wanted").to_pylist())):
                text, edges = run.text(i), bounds[first[i] : first[i + 1] + 1] - run.bounds[i]
                for x in wanted:
                    at = int(edges[x["number"] + (not x["before"])])
                    out.append((uid, x["number"], x["before"], text[max(at - reach, 0) : at] if x["before"] else text[at : at + reach]))
            columns = zip(*out) if out else [[]] * 4
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.bool_(), pa.binary()))], names=["kept_uid", "number", "before", "bytes"])

    wanted = places.groupBy("kept_uid").agg(F.collect_set(F.struct("number", "before")).alias("wanted"))
    texts = docs.select(row_id().alias("kept_uid"), "text").join(wanted, "kept_uid")
    return texts.mapInArrow(look, "kept_uid bigint, number int, before boolean, bytes binary")


def _alike(a: bytes, b: bytes) -> int:
    """The length of the common beginning."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0]) if len(differ) else n


def repeated_spans(text: bytes, edges: np.ndarray, ends: list[dict], rules: ChunkRules) -> list[tuple[int, int]]:
    """Byte spans of the passages of a text that stay elsewhere, from its runs of repeated chunks and what surrounds the place kept."""
    reach, runs = 2 * rules.max_bytes, {}
    for x in ends:
        runs.setdefault((x["first"], x["last"], x["kept_last"]), {})[x["before"]] = x["bytes"]
    spans = []
    for (first, last, kept_last), near in runs.items():
        start, stop = int(edges[first]), int(edges[last + 1])
        # A passage kept in the same text must not be reached.
        room = reach * 2 if kept_last is None else max(start - int(edges[kept_last + 1]), 0)
        left = min(_alike(text[max(start - reach, 0) : start][::-1], near[True][::-1]), room)
        stop += min(_alike(text[stop : stop + reach], near[False]), room - left)
        # Short phrases from different places don't add up to a passage.
        if stop - (start - left) >= rules.min_run_bytes:
            spans.append((start - left, stop))
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return [(whole_character(text, a, 1), whole_character(text, b, -1)) for a, b in out]


def cut_repeats(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Every row, as ``row``, with its ``kept_text`` and the removed byte spans ``removed``.

    Spans hold whole characters.  Null and empty texts come back
    unchanged without spans; repeated rows count as one document.
    """

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            bounds = chunk_bounds(run, rules)
            first = np.searchsorted(bounds, run.bounds)
            texts, spans = [], []
            nulls = run.column("text").is_null().to_pylist()
            for i, ends in enumerate(run.column("ends")):
                text, own = run.text(i), []
                if ends.is_valid:
                    own = repeated_spans(text, bounds[first[i] : first[i + 1] + 1] - run.bounds[i], ends.as_py(), rules)
                at = [0, *[x for span in own for x in span], len(text)]
                texts.append(None if nulls[i] else b"".join(text[a:b] for a, b in zip(at[::2], at[1::2])).decode("utf-8", "replace"))
                spans.append([{"start": a, "stop": b} for a, b in own])
            yield pa.record_batch(
                [run.column("row"), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
                names=["row", "kept_text", "removed"],
            )

    spark = docs.sparkSession
    path = new_run_dir(spark, "repeated-runs")
    repeated_runs(docs, rules).write.parquet(path)
    sides = F.explode(F.expr("array(struct(kept_first number, true before), struct(kept_last number, false before))")).alias("side")
    runs = spark.read.parquet(path).select("*", sides).select("*", "side.*").drop("side")
    near = surroundings(docs, runs.select("kept_uid", "number", "before"), rules)
    end = F.struct("first", "last", F.when(F.col("uid") == F.col("kept_uid"), F.col("kept_last")).alias("kept_last"), "before", "bytes")
    ends = runs.join(near, ["kept_uid", "number", "before"]).groupBy("uid").agg(F.collect_set(end).alias("ends"))
    rows = packed(docs).join(ends, "uid", "left").select(F.col("row.text").alias("text"), "ends", "row")
    span = T.StructType().add("start", "integer").add("stop", "integer")
    return rows.mapInArrow(remove, T.StructType().add("row", docs.schema).add("kept_text", "string").add("removed", T.ArrayType(span)))


def whole_character(text: bytes, position: int, step: int) -> int:
    """The position itself, or the nearest one in the direction of ``step`` that doesn't part a UTF-8 character."""
    while 0 < position < len(text) and text[position] & 0xC0 == 0x80:
        position += step
    return position


def deduplicated(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """The documents without their repeated passages, in the columns of the input; texts of which nothing is left go."""
    cut = cut_repeats(docs, rules)
    text = F.col("kept_text")
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return unpacked(cut.where("size(removed) = 0 or trim(kept_text) != ''"), docs.columns, **changed)
