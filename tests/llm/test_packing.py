"""Packing against an exact search on few pieces, and whole documents put together again from their sequences."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from ratingflow.llm import packing
from ratingflow.llm.queries import WORDS, tokenizer_path
from ratingflow.session import new_run_dir


def fewest(pieces: list[int], room: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(pieces)

    def place(k: int, free: list[int]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if k == len(pieces):
            best = len(free)
            return
        for left in {x for x in free if x >= pieces[k]}:
            rest = list(free)
            rest[rest.index(left)] -= pieces[k]
            place(k + 1, rest)
        place(k + 1, [*free, room - pieces[k]])

    pieces.sort(reverse=True)
    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(60))
def test_plans_are_whole_and_no_search_finds_fewer_sequences(seed):
    rng = np.random.default_rng(seed)
    room = int(rng.integers(5, 50))
    counts = np.bincount(rng.integers(1, max(3, room // (1 + seed % 3)), rng.integers(1, 12)).clip(1, room), minlength=room + 1)
    plan, held = packing.complete(counts), np.zeros_like(counts)
    for number, filling in plan:
        assert number > 0 and sum(k * n for k, n in filling.items()) <= room
        for length, each in filling.items():
            held[length] += number * each
    assert (held == counts).all()
    found = sum(number for number, _ in plan)
    assert packing.least_sequences(counts) <= found == fewest(np.repeat(np.arange(room + 1), counts).tolist(), room)


def test_bin_completion_improves_on_best_fit():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=11)
    many = np.bincount(np.random.default_rng(1).integers(40, 160, 400), minlength=401)
    assert sum(n for n, _ in packing.complete(counts)) == 3
    assert sum(n for n, _ in packing.complete(many)) < sum(n for n, _ in packing.best_fit(many))


def test_nothing_to_pack():
    assert packing.complete(np.zeros(11, np.int64)) == []


def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", "one", "Ü é 日本 <|x|>", "aa bb " * 300, *[f"word{i} " * (i % 37) for i in range(200)]]
    rows = [(i, t, i, "clash", 0) for i, t in enumerate(texts)] + [(3, texts[3], None, None, None), (None, "no id", 1, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, task string, offset int").repartition(3)
    path = tokenizer_path(WORDS)
    pieces = packing.cut(docs, path, 64, new_run_dir(spark, "test-pieces"))
    packed = packing.pack(pieces, 64)
    whole = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in packing.sequences(packed).collect()}
    found, ends = {}, {}
    for r in packed.collect():
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == r.length and r.start == 64 * r.piece
        assert (whole[r.sequence_id][r.offset : r.offset + r.length] == ids).all()
        found.setdefault((r.row.doc_id, r.row.length), {})[r.piece] = ids
        ends[r.sequence_id] = ends.get(r.sequence_id, 0) + r.length
    assert all(len(whole[k]) == n <= 64 for k, n in ends.items())
    tokenizer = Tokenizer.from_file(path)
    assert len(found) == len(rows)
    for doc_id, text, length, *_ in rows:
        own = found[doc_id, length]
        assert np.concatenate([own[k] for k in range(len(own))]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut(docs, tokenizer_path(WORDS), 64, new_run_dir(spark, "test-pieces")), 64).count() == 0
