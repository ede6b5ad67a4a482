"""Near-duplicate classes from BagMinHash signatures of word shingles.

A text is the multiset of its shingles of five words.  Every shingle runs
Poisson processes of points in time, one for each dyadic range of weights,
the same wherever it occurs.  A point belongs to a shingle of weight w if its
weight coordinate lies below w, and to one component of the signature; the component's
value is the time of its first point.  Two texts then agree in a component with the
probability of their weighted Jaccard similarity.  Texts that agree in a band of
components are compared by their true multisets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.byte_arrays import SpanHashes, TextRun, mix, shingles, text_runs, word_spans
from ratingflow.llm.components import Classes
from ratingflow.llm.documents import packed, row_id, unpacked
from ratingflow.session import shared_dir


@dataclass(frozen=True)
class NearRules:
    """Texts with a weighted Jaccard similarity of min_similarity over shingles of ``words`` words are near duplicates.

    30 bands of 5 components miss such a pair with a probability under 10**-5.
    leader_rounds: how often the members of a band's bucket are compared with one of them
    before the pairs that are still in different classes are all compared.
    sketch_bits: length of the sketches that rule out most of those pairs, a multiple of 64.
    """

    words: int = 5
    min_similarity: float = 0.8
    bands: int = 30
    rows: int = 5
    leader_rounds: int = 2
    sketch_bits: int = 2048


def weighted_shingles(run: TextRun, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, hash and weight, in the order of texts; and a hash of each text's words."""
    start, stop, text_no = word_spans(run)
    words = SpanHashes(run.data).of(start, stop)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + (np.arange(len(words)).astype(np.uint64) - np.concatenate([[0], np.cumsum(np.bincount(text_no, minlength=len(run)))])[text_no].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)))])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text_no, minlength=len(run)))])
    content = mix(sums[ends[1:]] - sums[ends[:-1]])
    hashes, owner = shingles(words, text_no, len(run), size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])) if len(hashes) else np.zeros(0, int)
    return owner[first], hashes[first], np.diff(first, append=len(hashes)), content


def uniform(seed: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1], fixed by the seed."""
    return ((mix(seed + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def bag_min_hash(owner: np.ndarray, items: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures of ``size`` first arrival times; texts without items have infinite times.

    Points are drawn in order of time up to a horizon at which a text's
    components are most likely all taken, so a long text costs little more than
    one draw per shingle.  The few texts with open components get a later horizon.
    """
    times = np.full((n_texts, size), np.inf)
    total = np.bincount(owner, weights, n_texts)
    # The ranges of weight [0, 1), [1, 2), [2, 4), ... that reach below an item's weight.
    ranges = np.where(weights > 1, np.ceil(np.log2(weights)).astype(int), 0) + 1
    row = np.repeat(np.arange(len(items)), ranges)
    level = np.arange(len(row)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    span = np.maximum(low, 1.0)
    seed, text, weight = mix(items[row] + level.astype(np.uint64)), owner[row], weights[row]
    reach = size * (np.log(size) + 3)
    while len(seed):
        horizon = reach / total[text]
        at, live, step = np.zeros(len(seed)), np.arange(len(seed)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * 0xD1342543DE82EF95 % 2**64))
            at[live] -= np.log(uniform(draw, 1)) / span[live]
            inside = at[live] <= horizon[live]
            live, draw = live[inside], draw[inside]
            taken = low[live] + uniform(draw, 2) * span[live] <= weight[live]
            hit = live[taken]
            np.minimum.at(times, (text[hit], (mix(draw[taken]) % np.uint64(size)).astype(int)), at[hit])
        still = np.isinf(times).any(axis=1)[text]
        seed, text, weight, low, span = seed[still], text[still], weight[still], low[still], span[still]
        reach *= 2
    return times


def band_keys(times: np.ndarray, bands: int) -> np.ndarray:
    """One number for each band of components, different between bands."""
    parts = np.ascontiguousarray(times).view(np.uint64).reshape(len(times), bands, -1)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        key = mix(key + parts[:, :, k])
    return key.view(np.int64)


def signatures(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """``uid``, ``content`` (equal for texts with the same words), ``size`` (shingles) and ``bands`` of every row; no bands for texts without words."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            owner, items, weights, content = weighted_shingles(run, rules.words)
            keys = band_keys(bag_min_hash(owner, items, weights, len(run), rules.bands * rules.rows), rules.bands)
            worded = np.bincount(owner, minlength=len(run)) > 0
            offsets = np.concatenate([[0], np.cumsum(np.where(worded, rules.bands, 0))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[worded].ravel()))
            size = pa.array(np.bincount(owner, weights, len(run)).astype(np.int64))
            yield pa.record_batch([run.column("uid"), pa.array(content.view(np.int64)), size, bands], names=["uid", "content", "size", "bands"])

    return docs.select(row_id().alias("uid"), "text").mapInArrow(sign, "uid bigint, content bigint, size bigint, bands array<bigint>")


def own_shingles(texts: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """``uid`` and ``own`` of the texts (``uid``, ``text``) with shingles that no other of them has: the number of those shingles."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            owner, items, weights, _ = weighted_shingles(run, rules.words)
            yield pa.record_batch([run.column("uid").take(pa.array(owner)), pa.array(items.view(np.int64)), pa.array(weights)], names=["uid", "item", "weight"])

    items = texts.mapInArrow(cut, "uid bigint, item bigint, weight bigint")
    single = items.groupBy("item").agg(F.min("uid").alias("uid"), F.max("uid").alias("last"), F.max("weight").alias("weight")).where("uid = last")
    return single.groupBy("uid").agg(F.sum("weight").alias("own"))


def could_be_near(other: str, rules: NearRules) -> Column:
    """Whether a text and the one in the struct ``other`` can reach the similarity, given how many shingles each may share."""
    most = F.least("shareable", f"{other}.shareable")
    return most * (1 + rules.min_similarity) >= (F.col("size") + F.col(f"{other}.size")) * rules.min_similarity - 1e-6


def parity_sketches(run: TextRun, rules: NearRules) -> np.ndarray:
    """A row of packed bits for each text: every shingle flips one bit, its repetitions others."""
    owner, items, weights, _ = weighted_shingles(run, rules.words)
    row = np.repeat(np.arange(len(items)), weights)
    repetition = np.arange(len(row)) - np.repeat(np.cumsum(weights) - weights, weights)
    bit = mix(items[row] + repetition.astype(np.uint64)) % np.uint64(rules.sketch_bits)
    sketches = np.zeros((len(run), rules.sketch_bits // 64), np.uint64)
    np.bitwise_xor.at(sketches, (owner[row], (bit >> np.uint64(6)).astype(int)), np.uint64(1) << (bit & np.uint64(63)))
    return sketches.view(np.int64)


def with_sketches(texts: DataFrame, rules: NearRules) -> DataFrame:
    """``uid`` and ``sketch`` of texts (``uid``, ``text``)."""

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in text_runs(batches):
            bits = parity_sketches(run, rules)
            offsets = pa.array(np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1])
            yield pa.record_batch([run.column("uid"), pa.ListArray.from_arrays(offsets, pa.array(bits.ravel()))], names=["uid", "sketch"])

    return texts.mapInArrow(sketch, "uid bigint, sketch array<bigint>")


def differ_little(other: str, rules: NearRules) -> Column:
    """Whether two sketches differ in no more bits than the shingles in which similar texts may differ.

    A shingle that only one text has flips one bit, so the bits that differ are never more than
    those shingles and no similar pair is lost.
    """
    differing = [F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k])) for k in range(rules.sketch_bits // 64)]
    allowed = (F.col("size") + F.col(f"{other}.size")) * ((1 - rules.min_similarity) / (1 + rules.min_similarity)) + 1e-6
    return sum(differing[1:], differing[0]) <= allowed


def similarity(left: TextRun, right: TextRun, size: int) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of two runs, row by row."""
    parts = [weighted_shingles(run, size)[:3] for run in (left, right)]
    owner, items, weights = (np.concatenate(x) for x in zip(*parts))
    total = np.bincount(owner, weights, len(left))
    order = np.lexsort((items, owner))
    owner, items, weights = owner[order], items[order], weights[order]
    same = np.flatnonzero((owner[1:] == owner[:-1]) & (items[1:] == items[:-1]))
    shared = np.bincount(owner[same], np.minimum(weights[same], weights[same + 1]), len(left))
    return shared / np.maximum(total - shared, 1)


def verified(pairs: DataFrame, docs: DataFrame, rules: NearRules) -> DataFrame:
    """The pairs (``a``, ``b``) of row identities whose texts are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left in text_runs(batches, "text_a"):
            start = 0
            for right in text_runs([left.batch], "text_b"):
                bounds = left.bounds[start : start + len(right) + 1]
                part = TextRun(right.batch, left.data[bounds[0] : bounds[-1]], bounds - bounds[0])
                start += len(right)
                near = similarity(part, right, rules.words) >= rules.min_similarity
                yield right.batch.select(["a", "b"]).filter(pa.array(near))

    texts = docs.select(row_id().alias("uid"), "text").join(pairs.select(F.explode(F.array("a", "b")).alias("uid")).distinct(), "uid").dropDuplicates(["uid"])
    # One text of a pair travels with it; the other joins where the pair is compared.
    both = pairs.join(texts.select(F.col("uid").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("uid").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """The class of every row as (``uid``, ``class_uid``, ``content``); rows in no class are their own.

    Texts with the same words are one text from the start.  In each band's
    bucket all members are first compared with one leader, the same for most
    buckets of a group of copies, so a group of n texts costs about n
    comparisons.  For buckets that still hold texts of different classes, the
    shingles that only one text has are counted: they bound how similar it can be
    to any other.  The next leader is the text with the least share of them,
    which in a group of edited copies is the one closest to all.  Then follow the
    remaining pairs between the bucket's largest class and the others, and among
    those, as far as the bound and sketches of the texts left allow. Neither loses a link, and
    copies edited too much to be near each other don't bring up all their pairs.
    Texts without words are one class.
    """
    shared_dir(docs.sparkSession)  # a local session may not have a folder for checkpoints yet
    signed = signatures(docs, rules).checkpoint()
    texts = signed.groupBy("content").agg(F.min("uid").alias("text_uid"))
    members = signed.join(texts, "content").where("uid = text_uid").dropDuplicates(["uid"])
    members = members.select("uid", "size", F.col("size").alias("shareable"), F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = members.join(sizes, "bucket").checkpoint()
    joined = Classes()
    text = F.struct("uid", "class_uid", "size", "shareable")
    open_members = members.withColumn("class_uid", F.col("uid"))
    for turn in range(rules.leader_rounds + 1):
        if turn < rules.leader_rounds:
            order = F.struct((1 - F.col("shareable") / F.col("size")).alias("own_share"), F.xxhash64("uid", F.lit(turn)).alias("tie"))
            leaders = open_members.groupBy("bucket").agg(F.min_by(text, order).alias("other"))
            pairs = open_members.join(leaders, "bucket").where((F.col("class_uid") != F.col("other.class_uid")) & could_be_near("other", rules))
        else:
            left = docs.select(row_id().alias("uid"), "text").join(open_members.select("uid").distinct(), "uid").dropDuplicates(["uid"])
            open_members = open_members.join(with_sketches(left, rules).checkpoint(), "uid")
            counts = open_members.groupBy("bucket", "class_uid").agg(F.count("*").alias("n"))
            largest = counts.groupBy("bucket").agg(F.max(F.struct("n", "class_uid")).alias("top"))
            few = open_members.join(largest, "bucket").where("class_uid != top.class_uid").select("bucket", F.struct("uid", "class_uid", "size", "shareable", "sketch").alias("other"), F.col("top.class_uid").alias("top_class"))
            # A pair outside the largest class comes up from both sides; once is enough.
            once = F.expr("class_uid != other.class_uid and (class_uid = top_class or uid < other.uid)")
            pairs = open_members.join(few, "bucket").where(once & could_be_near("other", rules) & differ_little("other", rules))
        pairs = pairs.select(F.least("uid", "other.uid").alias("a"), F.greatest("uid", "other.uid").alias("b"))
        found = verified(pairs.distinct().checkpoint(), docs, rules).checkpoint()
        if turn == rules.leader_rounds:
            break
        # Two rounds join the stars around leaders; texts left apart only stay open for longer.
        classes = joined.add(found, 2)
        open_members = members.join(classes.withColumnRenamed("node", "uid"), "uid", "left").select(*members.columns, F.coalesce("component", "uid").alias("class_uid"))
        mixed = open_members.groupBy("bucket").agg((F.min("class_uid") != F.max("class_uid")).alias("mixed")).where("mixed").select("bucket")
        open_members = open_members.join(mixed, "bucket").checkpoint()
        if not open_members.limit(1).count():
            found = found.limit(0)
            break
        if turn == 0:
            # Links still to be found are between these texts, so shingles that one of them has alone are in no link.
            rows = docs.select(row_id().alias("uid"), "text").join(open_members.select("uid").distinct(), "uid").dropDuplicates(["uid"])
            bounded = open_members.join(own_shingles(rows, rules), "uid", "left").withColumn("shareable", F.col("size") - F.coalesce("own", F.lit(0)))
            open_members = bounded.where(F.col("shareable") >= F.col("size") * rules.min_similarity - 1e-6).drop("own").checkpoint()
            members = open_members.drop("class_uid")
    classes = joined.add(found)
    by_text = texts.join(classes, texts.text_uid == classes.node, "left").select("content", F.coalesce("component", "text_uid").alias("class_uid"))
    return signed.select("uid", "content").join(by_text, "content").select("uid", "class_uid", "content")


def one_of_each(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """One row of each class, in the columns of the input."""
    stay = near_duplicates(docs, rules).where("uid = class_uid").select("uid").distinct()
    return unpacked(packed(docs).join(stay, "uid").dropDuplicates(["uid"]), docs.columns)
