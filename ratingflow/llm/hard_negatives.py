"""Hard negatives: for an anchor and each of its nearest rows of the same label, the rows of other labels that score nearly as high.

Anchors are clustered by direction.  For a cluster, candidates are sorted once by the
highest score that any direction as far from the cluster's centre as its outermost member
could reach.  Every member walks this one list and stops as soon as the bound proves that no
later candidate can enter its results, so the results are exact.  Candidates are worked on in
blocks, and the best of all blocks are merged; anchors lie in files that the tasks read one by one.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.llm.shared_files import open_new, open_read, unique_name

# Components from this size on count as not finite; below it, scores of up to 512 dimensions are exact.
TOO_LARGE = 1 << 22
# Candidates sorted together, members of a cluster walked together, and candidates in the first step of a walk.
BLOCK, MEMBERS, STEP = 1 << 15, 1 << 11, 1 << 10
# Anchors that the centres of clusters are fitted on.  Results don't depend on the centres, only the lengths of walks do.
FITTED = 1 << 12


def quantised(df: DataFrame, column: str, steps: int) -> DataFrame:
    """Rows with a vector of finite numbers, each component x of which becomes floor(steps * x)."""
    whole = F.transform(column, lambda x: F.floor(F.lit(float(steps)) * x.cast("double")))
    fits = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE // steps, F.lit(False)))
    return df.where((F.size(column) > 0) & fits).withColumn(column, whole)


def _vectors(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


@dataclass
class Block:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def of(table: pa.Table) -> "Block":
        return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), _vectors(table["vector"].combine_chunks()))


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths, lengths, 1)[:, None], lengths


def _best(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first ``n`` of each slot, by falling score and rising id, and their places in it from 0."""
    order = np.lexsort((ids, -scores, slots))
    slots = slots[order]
    places = np.arange(len(slots)) - np.searchsorted(slots, slots)
    keep = places < n
    return slots[keep], scores[order][keep], ids[order][keep], places[keep]


def walk(members: Block, low: np.ndarray, high: np.ndarray, candidates: Block, n: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each member and range of scores, its first ``n`` candidates of the same or of other labels.

    ``low`` and ``high`` have a row for each member and a column for each range.
    Returns slots (member number * ranges + range number), scores and ids.
    """
    units, lengths = _units(members.vectors)
    centre = _units(units.sum(0, keepdims=True))[0][0]
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    directions, sizes = _units(candidates.vectors)
    angles = np.arccos(np.clip(directions @ centre, -1, 1)) - widest
    # The angle between a member and a candidate is at least this; a little less allows for rounding.
    bounds = sizes * np.cos(np.maximum(angles - 1e-6, 0))
    order = np.argsort(-bounds, kind="stable")
    least, ranges = low.astype(float), low.shape[1]
    best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    active, at, step = np.arange(len(lengths)), 0, STEP
    while at < len(order):
        # Members go whose ranges are all certain: the best score left is below what would enter.
        reach = lengths[active] * bounds[order[at]] + 0.5
        active = active[(reach[:, None] >= least[active]).any(1)]
        if not len(active):
            break
        part = order[at : at + step]
        scores = np.rint(members.vectors[active] @ candidates.vectors[part].T)
        fits = (members.labels[active][:, None] == candidates.labels[part]) == same
        if same:
            fits &= members.ids[active][:, None] != candidates.ids[part]
        new = [best]
        for k in range(ranges):
            i, j = np.nonzero(fits & (scores >= least[active, k][:, None]) & (scores <= high[active, k][:, None]))
            new.append((active[i] * ranges + k, scores[i, j], candidates.ids[part[j]]))
        *best, places = _best(*map(np.concatenate, zip(*new)), n)
        full = places == n - 1
        slots = best[0][full]
        least[slots // ranges, slots % ranges] = np.maximum(low[slots // ranges, slots % ranges], best[1][full])
        at, step = at + step, step * 2
    return tuple(best)


def _centres(anchors: DataFrame, clusters: int) -> np.ndarray:
    """Directions that a bounded sample of anchors gathers around."""
    rows = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED).select("vector").toArrow()
    units = np.unique(_units(_vectors(rows["vector"].combine_chunks()))[0], axis=0)
    centres = np.random.default_rng(1).permutation(units)[:clusters]
    for _ in range(5):
        own = (units @ centres.T).argmax(1)
        sums = np.stack([units[own == k].sum(0) for k in range(len(centres))])
        centres = np.where(sums.any(1)[:, None], _units(sums)[0], centres)
    return centres


def _clustered(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _vectors(batch.column(batch.schema.get_field_index("vector")))
            yield batch.append_column("cluster", pa.array((vectors @ centres.T).argmax(1)))

    return anchors.mapInArrow(run, T.StructType([*anchors.schema, T.StructField("cluster", T.LongType())]))


def _write_anchors(anchors: DataFrame, folder: str) -> list[str]:
    """Files of up to ``MEMBERS`` anchors of one cluster each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = batch.column(batch.schema.get_field_index("cluster")).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(clusters)) + 1).tolist(), len(clusters)]
            for start, stop in zip(cuts, cuts[1:]):
                for a in range(start, stop, MEMBERS):
                    path = unique_name(folder, "anchors")
                    with open_new(path) as out, pa.ipc.new_stream(out, batch.schema) as writer:
                        writer.write_batch(batch.slice(a, min(MEMBERS, stop - a)))
                    yield pa.record_batch([pa.array([path])], names=["path"])

    rows = anchors.repartitionByRange("cluster", "vec_id").sortWithinPartitions("cluster", "vec_id")
    return [r.path for r in rows.mapInArrow(run, "path string").collect()]


def _search(candidates: DataFrame, paths: list[str], n: int, same: bool) -> DataFrame:
    """The first ``n`` candidates of every anchor and range: ``anchor_id, slot, place, found_id, score``."""

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= BLOCK:
                yield Block.of(pa.Table.from_batches(held))
                held, rows = [], 0
        if held:
            yield Block.of(pa.Table.from_batches(held))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for path in paths:
                with open_read(path) as file:
                    table = pa.ipc.open_stream(file).read_all()
                members = Block.of(table)
                low, high = (np.stack(table[c].to_numpy()).astype(float) for c in ("low", "high"))
                slots, scores, ids = walk(members, low, high, block, n, same)
                yield pa.record_batch(
                    [pa.array(members.ids[slots // low.shape[1]]), pa.array(slots % low.shape[1]), pa.array(ids), pa.array(scores.astype(np.int64))],
                    names=["anchor_id", "slot", "found_id", "score"],
                )

    found = candidates.mapInArrow(run, "anchor_id bigint, slot bigint, found_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def mine(df: DataFrame, folder: str, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_percent: int = 80, clusters: int = 32) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first ``negatives`` rows of other labels.

    ``df`` has ``vec_id``, ``label`` and ``vector`` of whole numbers, as ``quantised`` makes them, and
    ``anchors`` has the ``vec_id`` of the anchors.  A score is an inner product; higher ones come first and ties go by
    vec_id.  A negative's score is at most the positive's and at least ``lowest_percent`` of it.
    Rows with a null among the three columns, or a vector of another length than the
    commonest, take no part; of rows with one vec_id the least counts.  ``folder`` is a new one in the shared folder.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = df.sparkSession
    rows = df.where("vec_id is not null and label is not null and vector is not null")
    common = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0)).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("own"))
    rows.select("vec_id", "own.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    chosen = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    if chosen.isEmpty():
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    _clustered(chosen, _centres(chosen, clusters)).write.parquet(f"{folder}/anchors")
    grouped = spark.read.parquet(f"{folder}/anchors")

    everything = [F.array(F.lit(x)).alias(c) for c, x in (("low", -(2**62)), ("high", 2**62))]
    near = _search(rows, _write_anchors(grouped.select("*", *everything), f"{folder}/first"), positives, same=True)
    near.select("anchor_id", F.col("place").alias("slot"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    near = spark.read.parquet(f"{folder}/positives")

    # The range of a missing positive is empty: nothing lies between the highest and the lowest long.
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "positive_score"))).alias("scores"))
    score = [F.try_element_at("scores", F.lit(k)) for k in range(1, positives + 1)]
    low = F.array(*[F.coalesce(F.ceil(s * lowest_percent / 100.0), F.lit(2**62)) for s in score])
    high = F.array(*[F.coalesce(s, F.lit(-(2**62))) for s in score])
    bounded = grouped.join(ranges, "vec_id").select(*grouped.columns, low.alias("low"), high.alias("high"))
    far = _search(rows, _write_anchors(bounded, f"{folder}/second"), negatives, same=False)
    return far.withColumn("slot", F.col("slot").cast("int") + 1).join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
