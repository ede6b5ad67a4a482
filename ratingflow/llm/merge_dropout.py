"""SentencePiece encoding with seeded merge dropout, and decoding without loss.

Encoding merges neighbouring symbols in the order of the vocabulary's scores.
With dropout, a candidate merge that comes up is skipped if a hash of the text, the
word's place in it and the seed says so; it doesn't come up again.  Each occurrence of a
word so gets pieces of its own, and the same text other pieces under another seed, all
of which decode to it.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingflow.llm.byte_arrays import mix, text_runs
from ratingflow.llm.documents import packed

MARK = "▁"  # stands for a space in the vocabulary
# No piece has a space after another character, or a line end: merges never cross these chunks.
CHUNKS = re.compile(r" *[^ \n]+| *\n| +\Z")
# Chunks whose ids a worker remembers, and the longest chunk that is merged together with others.
CACHED, TOGETHER = 600_000, 40
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# No candidate merge, and a character outside the vocabulary.
NONE, ODD = 1 << 30, -2


class Pieces:
    """A SentencePiece vocabulary as merge scores, and the bytes of every id."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.unknown = model.unk_id()
        self.bytes: list[bytes] = []
        self.byte_ids = [0] * 256
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                self.bytes.append(piece.replace(MARK, " ").encode())
        # For merging in arrays: pieces by falling score, and the place of the merged piece in that order for each pair of pieces.
        self.in_order = np.array(sorted(self.ids.values(), key=lambda i: -model.get_score(i)), np.int32)
        place = np.full(len(self.bytes), NONE, np.int32)
        place[self.in_order] = np.arange(len(self.in_order))
        pairs = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                left, right = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = place[i]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        self.characters = np.full(1 << 16, ODD, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1 and ord(piece) < 1 << 16:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")], self.characters[ord(MARK)] = self.characters[ord(MARK)], ODD

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of the piece that each pair merges to, or NONE."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], np.int32(NONE))

    def encode_chunks(self, chunks: list[str], keys: np.ndarray | None = None, gaps: Callable | None = None) -> tuple[list[bytes], np.ndarray]:
        """``encode_chunk`` for many chunks: their ids, and how many candidate merges came up.

        With ``keys``, ``gaps(keys, k)`` tells how many merges stay before the k-th one skipped.
        Chunks of one length are merged together, one merge of each at a time.
        """
        out, counts = [b""] * len(chunks), np.zeros(len(chunks), np.int64)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[order], np.arange(1, TOGETHER + 2))
        alone = order[edges[-1] :].tolist()
        for size, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            rows = order[a:b]
            if not len(rows):
                continue
            codes = np.frombuffer("".join([chunks[i] for i in rows.tolist()]).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, size)
            symbols = np.where(codes < 1 << 16, self.characters[codes & 0xFFFF], ODD)
            odd = (symbols == ODD).any(1)
            alone += rows[odd].tolist()
            rows, symbols = rows[~odd], symbols[~odd]
            counts[rows], ids = self._merge(symbols, None if keys is None else keys[rows], gaps)
            there = ids >= 0
            ends = np.cumsum(there.sum(1)) * 4
            flat, start = ids[there].tobytes(), 0
            for i, end in zip(rows.tolist(), ends.tolist()):
                out[i] = flat[start:end]
                start = end
        for i in alone:
            # Fewer than three times as many merges as characters can come up.
            skips = () if keys is None else (np.cumsum(gaps(keys[i : i + 1], np.arange(3 * len(chunks[i]))) + 1) - 1).tolist()
            out[i], counts[i] = self.encode_chunk(chunks[i], skips)
        return out, counts

    def _merge(self, symbols: np.ndarray, keys: np.ndarray | None, gaps: Callable | None) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every row until no candidate is left: how many came up, and the ids, with -1 behind them."""
        count, done = np.zeros(len(symbols), np.int64), np.full(symbols.shape, -1, np.int32)
        rows, columns = np.arange(len(symbols)), np.arange(symbols.shape[1])
        end = np.full((len(symbols), 1), NONE, np.int32)
        best = np.hstack([self._candidates(symbols[:, :-1], symbols[:, 1:]), end])
        skip = np.full(len(symbols), -1) if keys is None else gaps(keys, 0)
        skipped = np.zeros(len(symbols), np.int64)
        while len(rows):
            at = best.argmin(1)
            here = np.arange(len(rows))
            top = best[here, at]
            left = top < NONE
            if not left.all():
                done[rows[~left]] = symbols[~left]
                rows, symbols, best, at, top, skip, skipped = (x[left] for x in (rows, symbols, best, at, top, skip, skipped))
                here = here[: len(rows)]
                if not len(rows):
                    break
            dropped = count[rows] == skip
            count[rows] += 1
            # A skipped candidate doesn't come up again.
            best[here[dropped], at[dropped]] = NONE
            if dropped.any():
                skipped[dropped] += 1
                skip[dropped] += 1 + gaps(keys[rows[dropped]], skipped[dropped])
            go = here[~dropped]
            at, top, own, next_best = at[go], top[go], symbols[go], best[go]
            own[np.arange(len(go)), at] = self.in_order[top]
            own = np.where(columns > at[:, None], np.hstack([own[:, 1:], np.full((len(go), 1), -1, np.int32)]), own)
            next_best = np.where(columns >= at[:, None], np.hstack([next_best[:, 1:], np.full((len(go), 1), NONE, np.int32)]), next_best)
            line, last = np.arange(len(go)), len(columns) - 1
            after = np.minimum(at + 1, last)
            next_best[line, at] = np.where(at < last, self._candidates(own[line, at], own[line, after]), NONE)
            before = np.flatnonzero(at > 0)
            next_best[before, at[before] - 1] = self._candidates(own[before, at[before] - 1], own[before, at[before]])
            symbols[go], best[go] = own, next_best
        return count, done

    def encode_chunk(self, chunk: str, skips: Iterable[int] = ()) -> tuple[bytes, int]:
        """Ids of one chunk as 32-bit integers, and how many candidate merges came up.

        ``skips`` are the ascending numbers of the candidates to skip.  A character
        outside the vocabulary, or the mark itself, becomes its bytes.
        """
        symbols: list[str | None] = [MARK if c == " " else "" if c == MARK else c for c in chunk]
        scores, skips, size = self.scores, iter(skips), len(symbols)
        skip, number = next(skips, -1), 0
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        # Candidates by falling score, then from the left, each with the length of its left symbol and the merged one.
        agenda = []
        for at, (a, b) in enumerate(zip(symbols, symbols[1:])):
            if a and b and (score := scores.get(a + b)) is not None:
                agenda.append((-score, at, len(a), a + b))
        heapify(agenda)
        while agenda:
            _, at, length, merged = heappop(agenda)
            left, to = symbols[at], after[at]
            # A symbol that has been merged since makes the candidate void.
            if left is None or len(left) != length or to == size or len(symbols[to]) != len(merged) - length:
                continue
            number += 1
            if number - 1 == skip:
                skip = next(skips, -1)
                continue
            symbols[at], symbols[to] = merged, None
            after[at] = following = after[to]
            if following < size:
                before[following] = at
                if symbols[following] and (score := scores.get(merged + symbols[following])) is not None:
                    heappush(agenda, (-score, at, len(merged), merged + symbols[following]))
            previous = before[at]
            if previous >= 0 and symbols[previous] and (score := scores.get(symbols[previous] + merged)) is not None:
                heappush(agenda, (-score, previous, len(symbols[previous]), symbols[previous] + merged))
        out = []
        for symbol in symbols:
            if symbol is not None:
                known = self.ids.get(symbol)
                if known is not None:
                    out.append(known)
                else:
                    out.extend(self.byte_ids[b] for b in (symbol or MARK).encode())
        return np.array(out, np.int32).tobytes(), number

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; without the space that encoding puts before it."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(1)
def load(path: str) -> Pieces:
    return Pieces(path)


class Encoder:
    """Encodes whole texts, remembering the ids of chunks without a skip."""

    def __init__(self, pieces: Pieces, seed: int, dropout: float):
        self.pieces, self.dropout = pieces, dropout
        self.seed = xxhash.xxh64_intdigest(str(seed))
        self.scale = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self.ids: dict[str, bytes] = {}
        self.merges: dict[str, int] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        parts = [CHUNKS.findall(" " + text) if text else [] for text in texts]
        chunks = list(chain.from_iterable(parts))
        if len(self.ids) > CACHED:
            self.ids.clear()
            self.merges.clear()
        new = list(set(chunks).difference(self.ids))
        ids, merges = self.pieces.encode_chunks(new)
        self.ids.update(zip(new, ids))
        self.merges.update(zip(new, merges.tolist()))
        out = list(map(self.ids.__getitem__, chunks))
        if self.dropout:
            self._drop(texts, parts, chunks, out)
        for chunk in new:
            if len(chunk) > TOGETHER:
                del self.ids[chunk], self.merges[chunk]
        ends = np.cumsum([0, *map(len, parts)]).tolist()
        return [b"".join(out[a:b]) for a, b in zip(ends, ends[1:])]

    def _gaps(self, keys: np.ndarray, k: np.ndarray | int) -> np.ndarray:
        """How many merges stay before the k-th one skipped: geometric numbers from hashes."""
        mixed = mix(keys + np.asarray(k).astype(np.uint64) * GOLDEN) >> np.uint64(11)
        return (np.log1p(-mixed.astype(float) / 2**53) * self.scale).astype(np.int64)

    def _drop(self, texts: list[str], parts: list[list[str]], chunks: list[str], out: list[bytes]) -> None:
        """Replace the ids of the chunks in which a merge is skipped; the text, the chunk's place in it and the seed decide."""
        keys = [np.uint64(xxhash.xxh64_intdigest(text, self.seed)) + np.arange(len(own), dtype=np.uint64) * GOLDEN for text, own in zip(texts, parts)]
        keys = mix(np.concatenate([np.zeros(0, np.uint64), *keys]))
        merges = np.fromiter(map(self.merges.__getitem__, chunks), np.int64, len(chunks))
        places = np.flatnonzero(self._gaps(keys, 0) < merges)
        found, _ = self.pieces.encode_chunks([chunks[i] for i in places.tolist()], keys[places], self._gaps)
        for place, ids in zip(places.tolist(), found):
            out[place] = ids


def encode(docs: DataFrame, model: str, seed: int = 0, dropout: float = 0.1) -> DataFrame:
    """Every row, as ``row``, with its ``ids``.

    ``model`` is the path of a SentencePiece BPE model with byte fallback that all
    executors can open.  A null text has null ids, an empty one none; equal
    texts get equal ids.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(load(model), seed, dropout)
        for part in text_runs(batches):
            packed_ids = encoder.encode([part.text(i).decode("utf-8", "replace") for i in range(len(part))])
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed_ids])]).astype(np.int32)
            nulls = part.column("text").is_null()
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed_ids), np.int32)), mask=nulls)
            yield pa.record_batch([part.column("row"), ids], names=["row", "ids"])

    rows = packed(docs).select(F.col("row.text").alias("text"), "row")
    return rows.mapInArrow(run, T.StructType().add("row", docs.schema).add("ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """The rows of ``encode`` with the ``decoded`` text of their ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [pieces.decode(x.values.to_pylist()) if x.is_valid else None for x in part.column("ids")]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
