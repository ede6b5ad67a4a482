"""Packing tokenised documents into as few training sequences as possible.

Only the number of pieces of each length decides how sequences are filled, so the plan is made
from one count for each length, whatever the number of documents.  Best fit makes a first plan.
Bin completion then looks for a plan with fewer sequences: it takes the longest piece left,
lists the undominated fillings of the room beside it, the fullest first, goes on with
each, and turns back where the room wasted so far rules out any gain.  A filling is used for as many
sequences as the pieces allow.  Tasks then give the pieces of each length, numbered across all
tasks, their places in the plan.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.llm.bit_planes import word_encoder
from ratingflow.llm.byte_arrays import text_runs

# Steps of a plan that the search can still turn back to; each keeps a few megabytes.
OPEN = 32
# Words whose ids a worker remembers.
CACHED = 400_000

# How a number of sequences are filled: that number, and how many pieces of each length each of them holds.
Filling = tuple[int, dict[int, int]]


def least_sequences(counts: np.ndarray) -> int:
    """A lower bound: pieces longer than half a sequence never share one, and all others need room."""
    room = len(counts) - 1
    lengths = np.arange(room + 1)
    n, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * lengths))
    k = np.arange(room // 2 + 1)
    # Pieces up to room - k stand beside small ones of k and more; longer ones stand alone.
    middle = n[room - k + 1] - n[room // 2 + 1]
    free = middle * room - (total[room - k + 1] - total[room // 2 + 1])
    small = total[room // 2 + 1] - total[k]
    return int((n[-1] - n[room // 2 + 1] + np.maximum(0, -((free - small) // room))).max())


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    room = len(counts) - 1
    open_ones: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    has_room = np.zeros(room + 1, bool)

    def put(left: int, number: int, filling: tuple) -> None:
        if number:
            open_ones[left].append((number, filling))
            has_room[left] = True

    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            left = length + int(has_room[length:].argmax())
            if has_room[left]:
                number, filling = open_ones[left].pop()
                has_room[left] = bool(open_ones[left])
            else:
                left, number, filling = room, pieces, ()
            each = left // length
            full = min(number, pieces // each)
            put(left - each * length, full, (filling, length, each))
            pieces, number = pieces - full * each, number - full
            if number and 0 < pieces < each:
                put(left - pieces * length, 1, (filling, length, pieces))
                pieces, number = 0, number - 1
            if filling:
                put(left, number, filling)
    out = []
    for number, chain in (x for group in open_ones.values() for x in group):
        held = {}
        while chain:
            chain, length, each = chain
            held[length] = each
        out.append((number, held))
    return out


def _bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def undominated_fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Sets of pieces that leave at most ``waste`` of ``room`` free, as (free room, pieces by length), the fullest first.

    A set is dominated, and left out, if a piece that isn't in it could take the place of some of its
    pieces: the other set keeps smaller pieces for later.
    """
    if counts[room] or not room:
        yield 0, {room: 1} if room else {}
        return
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    mask = (1 << room + 1) - 1
    # The sums that pieces up to each length can reach, as bits.
    reached = [1]
    for length in lengths:
        sums, pieces, step = reached[-1], min(int(counts[length]), room // length), 1
        while pieces:
            take = min(step, pieces)
            sums |= sums << take * length & mask
            pieces, step = pieces - take, 2 * step
        reached.append(sums)
    present = _bits(counts > 0)

    def sets(k: int, total: int) -> Iterator[dict[int, int]]:
        """Sets of that total from the first k lengths, those with longer pieces first."""
        if not total:
            yield {}
            return
        for j in range(k, 0, -1):
            length = lengths[j - 1]
            for n in range(min(int(counts[length]), total // length), 0, -1):
                if reached[j - 1] >> total - n * length & 1:
                    for rest in sets(j - 1, total - n * length):
                        yield {length: n, **rest}
            if not reached[j - 1] >> total & 1:
                return

    def dominated(chosen: dict[int, int], free: int) -> bool:
        sums, own = 1, 0
        for length, n in chosen.items():
            own |= 1 << length
            for _ in range(n):
                sums |= sums << length
        width = 1
        while width <= free:
            step = min(width, free + 1 - width)
            sums, width = sums | sums << step, width + step
        return bool(sums & present & ~own & ~1)

    for free in range(min(waste, room) + 1):
        if reached[-1] >> room - free & 1:
            for chosen in sets(len(lengths), room - free):
                if not dominated(chosen, free):
                    yield free, chosen


def complete(counts: np.ndarray, tries: int = 5_000) -> list[Filling]:
    """Fillings that hold ``counts[k]`` pieces of each length k, in sequences of ``len(counts) - 1``.

    Stops when the number of sequences meets the lower bound, when no better plan is left, or after
    that many ``tries``; the best plan so far is always whole.  The search turns back over ``OPEN`` fillings
    at most, so plans of more different ones may not be the best.
    """
    room, least = len(counts) - 1, least_sequences(counts)
    best = best_fit(counts)
    fewest, total = sum(n for n, _ in best), int((counts * np.arange(room + 1)).sum())
    if fewest <= least:
        return best

    def level(left: np.ndarray, waste: int) -> tuple:
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        return left, waste, longest, undominated_fillings(rest, room - longest, waste)

    path: list[Filling] = []
    levels = [level(counts.astype(np.int64), (fewest - 1) * room - total)]
    while levels and tries:
        left, waste, longest, fillings = levels[-1]
        del path[len(levels) - 1 :]
        free, chosen = next(fillings, (0, None))
        if chosen is None:
            levels.pop()
            continue
        tries -= 1
        chosen = {**chosen, longest: chosen.get(longest, 0) + 1}
        number = min(int(left[k]) // n for k, n in chosen.items())
        number = min(number, waste // free) if free else number
        after = left.copy()
        for k, n in chosen.items():
            after[k] -= n * number
        path.append((number, chosen))
        if after.any():
            # What is left needs at least this much room, however it is filled.
            if least_sequences(after) + sum(n for n, _ in path) < fewest:
                levels.append(level(after, waste - free * number))
                if len(levels) > OPEN:
                    levels[-OPEN - 1] = (*levels[-OPEN - 1][:3], iter(()))
            continue
        best, fewest = list(path), sum(n for n, _ in path)
        if fewest <= least:
            break
        levels, path = [level(counts.astype(np.int64), (fewest - 1) * room - total)], []
    return best


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, by their number among all of that length."""

    keys: np.ndarray
    sequences: np.ndarray
    each: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(plan: list[Filling]) -> "Places":
        rows, given, sequence = [], defaultdict(int), 0
        for number, held in plan:
            offset = 0
            for length, each in sorted(held.items(), reverse=True):
                rows.append(((length << 44) + given[length], sequence, each, offset))
                given[length] += number * each
                offset += length * each
            sequence += number
        return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        keys = (lengths << 44) + numbers
        at = np.searchsorted(self.keys, keys, "right") - 1
        further = keys - self.keys[at]
        return self.sequences[at] + further // self.each[at], self.offsets[at] + further % self.each[at] * lengths


def cut(docs: DataFrame, tokenizer: str, room: int, folder: str, end_id: int = 1) -> DataFrame:
    """Token ids of all texts, each with ``end_id`` after it, in pieces of at most ``room``, written to a new folder.

    Columns: ``row`` (the document without its text), ``piece`` from 0, ``start`` (ids before it in its document),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), and ``task`` and ``nth``, which number the pieces of
    one length.  Only texts longer than ``room`` are cut; a null text is empty, and a repeated row has pieces of its own.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, seen = word_encoder(tokenizer, CACHED), np.array([end_id], "<u4").tobytes(), np.zeros(room + 1, np.int64)
        for part in text_runs(batches):
            texts = [ids + end for ids in encoder.encode([part.text(i) for i in range(len(part))])]
            sizes = np.array([len(ids) // 4 for ids in texts])
            pieces = -(-sizes // room)
            owner = np.repeat(np.arange(len(part)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * room
            length = np.minimum(sizes[owner] - start, room)
            # The number of a piece among those of its length: those of earlier texts, and those before it here.
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(order), np.int64)
            nth[order] = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=room + 1)
            ids = [texts[i][4 * a : 4 * (a + n)] for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist())]
            yield pa.record_batch(
                [part.column("row").take(pa.array(owner)), *map(pa.array, (piece.astype(np.int32), start, length, ids, np.full(len(owner), TaskContext.get().partitionId()), nth))],
                names=["row", "piece", "start", "length", "ids", "task", "nth"],
            )

    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("piece int, start bigint, length bigint, ids binary, task bigint, nth bigint").fields])
    rows.mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """The pieces of ``cut``, or columns of them with ``length``, ``task`` and ``nth``, with ``sequence_id`` and ``offset``.

    Pieces of a sequence follow each other without gaps from offset 0.
    """
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = np.zeros(room + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    places = Places.of(complete(histogram))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lengths, nth, earlier = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "nth", "earlier"))
                sequences, offsets = places.find(lengths, nth + earlier)
                yield batch.drop_columns(["task", "nth", "earlier"]).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    kept = [f for f in pieces.schema if f.name not in ("task", "nth")]
    numbered = pieces.join(earlier, ["length", "task"]).select(*[f.name for f in kept], "task", "nth", "earlier")
    return numbered.mapInArrow(run, T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))


def sequences(packed: DataFrame) -> DataFrame:
    """Whole training sequences of packed pieces: ``sequence_id`` and ``ids``, all its pieces' ids in their order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"))
