"""The document operators against plain-Python versions, on small texts invented for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import (
    bit_planes,
    chunk_dedup,
    components,
    fingerprints,
    language_codes,
    line_quality,
    merge_dropout,
    mixing,
    near_duplicates,
    ngram_model,
    repeated_substrings,
)
from ratingflow.llm.byte_arrays import text_runs
from ratingflow.llm.documents import row_id
from ratingflow.llm.queries import PIECES, WORDS, tokenizer_path
from ratingflow.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, uid string, words string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    plain = [words(rng, 120) for _ in range(30)]
    passage = words(rng, 70)
    near = plain[0].split()
    near[60] = "changed"
    odd = [None, "", " \n\t ", "one", "Ü ▁ é\r\n\x00 日本", "aa " * 400, words(rng, 3000), "x" * 3000]
    return [*plain, plain[0], plain[0], " ".join(near), f"{plain[1]} {passage}", f"{passage} {plain[2]}", *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 2}", len(t or ""), "u", "w") for i, t in enumerate(texts)]
    # A repeated row, and rows with a null or a repeated id.
    rows += [rows[3], (None, "without an id", None, None, None, None, None), (5, "the same id again", None, "s1", 1, "u", "w")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def unique(df) -> dict:
    """Results of the ids that stand for one document."""
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] not in (None, 5)}


def test_word_statistics(docs, texts):
    found = unique(line_quality.judge(docs))
    for i, text in enumerate(texts):
        if i == 5:
            continue
        own = WORD.findall(text or "")
        windows = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        covered = {k + j for k in range(len(own) - 7) if windows[tuple(own[k : k + 8])] > 1 for j in range(8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert r.base_failed == (len(own) < 20 or 100 * len(covered) > 30 * len(own))


def test_frequent_lines_go_and_depleted_documents_fail(spark):
    rng = random.Random(5)
    menu = words(rng, 40)
    rows = [(i, f"{menu}\n{words(rng, 60)}" if i < 30 else f"{menu}\nhome", "en", "host", 0, "", "") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    limits = line_quality.LineLimits(max_documents=10)
    kept = {r.doc_id: r.text for r in line_quality.clean(docs, limits).collect()}
    assert set(range(30)) <= set(kept) and len(kept) <= 31
    assert sum(menu in text for text in kept.values()) <= 1


def test_shared_lines_do_not_decide_how_many_documents_hold_them(spark):
    """Made-up pages of one paragraph, a blank line and a long footer, beside one page copied many times."""
    rng = random.Random(6)
    footer = [words(rng, 4) for _ in range(12)]
    copied = "\n".join(words(rng, 12) for _ in range(5))
    rows = [(i, "\n".join([words(rng, 60), "", *footer]) if i < 60 else copied, "en", "host", 0, "", "") for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert line_quality.frequent_lines(docs).count() == len(footer)
    kept = {r.doc_id: r.text for r in line_quality.clean(docs).collect()}
    assert len(kept) == 120 and all(kept[i] == copied for i in range(60, 120))
    assert all(sum(line in kept[i] for i in range(60)) == 1 for line in footer)


def test_documents_that_share_a_rarer_line_count_apart(spark):
    """Made-up hosts with a footer in 30 documents each, which also share two headings in groups of up to 15."""
    rng = random.Random(16)
    rows = []
    for host in range(20):
        footer, headings = words(rng, 6), [words(rng, 3) for _ in range(2)]
        rows += [(100 * host + i, f"{headings[i % 2]}\n{words(rng, 40)}\n{footer}", "en", f"host{host}", 0, "", "") for i in range(30)]
    assert line_quality.frequent_lines(spark.createDataFrame(rows, SCHEMA)).count() == 20


def test_spaces_of_removed_lines_do_not_deplete_a_document(spark):
    rng = random.Random(7)
    menu = " ".join("abcdefghijklmnopqrstuvwxyz" * 3)
    rows = [(i, f"{menu}\n" + " ".join(rng.choice("abcdefghijklm") * 3 + str(i) for _ in range(16)), "en", "host", 0, "", "") for i in range(10, 50)]
    found = line_quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.removed_chars for r in found) == [0] + [78] * 39
    assert all(r.word_chars == 78 + 80 and not r.depleted for r in found)


def test_pieces_without_dropout_and_lossless_decoding(docs, texts):
    import sentencepiece

    model = tokenizer_path(PIECES)
    plain = {r.doc_id: r.ids for r in merge_dropout.encode(docs, model, dropout=0.0).select("row.doc_id", "ids").collect() if r.doc_id != 5}
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(plain[i] == reference.encode(t) for i, t in enumerate(texts) if t and i != 5 and "▁" not in t)
    one, two = (merge_dropout.decode(merge_dropout.encode(docs, model, seed=s), model).select("row.text", "ids", "decoded").orderBy("text").collect() for s in (1, 2))
    assert all(r.text == r.decoded for r in one + two)
    assert sum(a.ids != b.ids for a, b in zip(one, two)) > 20


def test_long_runs_without_spaces_equal_the_library():
    import sentencepiece

    rng, model = random.Random(8), tokenizer_path(PIECES)
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    runs = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n)) for n in (39, 40, 41, 200, 700, 5000)] + ["日本語中文字" * 300, "a" * 3000]
    encoded = merge_dropout.Encoder(merge_dropout.load(model), 0, 0.0).encode(runs)
    assert [np.frombuffer(x, np.int32).tolist() for x in encoded] == [reference.encode(x) for x in runs]


def test_words_merged_together_equal_words_merged_alone(texts):
    pieces = merge_dropout.load(tokenizer_path(PIECES))
    gaps = merge_dropout.Encoder(pieces, 0, 0.3)._gaps
    chunks = sorted({c for t in texts if t for c in merge_dropout.CHUNKS.findall(" " + t)})
    keys = np.random.default_rng(1).integers(0, 2**63, len(chunks)).astype(np.uint64)
    for chunk, key, ids, count in zip(chunks, keys, *pieces.encode_chunks(chunks, keys, gaps)):
        skips = np.cumsum(gaps(np.array([key]), np.arange(3 * len(chunk))) + 1) - 1
        assert pieces.encode_chunk(chunk, skips.tolist()) == (ids, count)


def test_classes_grow_link_by_link_like_all_links_at_once(spark):
    rng = random.Random(9)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(230)] + [(1000 + k, 1001 + k) for k in range(40)]
    grown = components.Classes()
    for k in range(0, len(links), 90):
        labels = grown.add(spark.createDataFrame(links[k : k + 90], "a long, b long"), 1)
    labels = grown.add(spark.createDataFrame([], "a long, b long"))
    whole = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, labels.select("node", "component").collect())) == sorted(map(tuple, whole.select("node", "component").collect()))


def test_new_texts_have_finite_scores_after_a_corpus_of_copies(spark):
    rng = random.Random(10)
    copied = [words(rng, 40) for _ in range(60)]
    vocabulary = sorted({w for t in copied for w in t.split()})
    rows = [(i, t, False) for i, t in enumerate(copied * 4 + copied[:9] + copied[:5] + [words(rng, 5) for _ in range(12)])]
    rows += [(1000 + i, " ".join(rng.choice(vocabulary) for _ in range(30)), True) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    model = ngram_model.fit(docs.where("not held_out"), new_run_dir(spark, "test-copies"))
    assert all(d > 0 for taken in model.discounts for d in taken)
    assert all(math.isfinite(r.score) for r in ngram_model.score(docs, model).collect())


def test_every_occurrence_of_a_word_has_its_own_dropout():
    pieces = merge_dropout.load(tokenizer_path(PIECES))
    encoder = merge_dropout.Encoder(pieces, 0, 0.1)
    ids = np.frombuffer(encoder.encode([" ".join("a" * 20_000)])[0], np.int32)
    # A word of one merge has two pieces where that merge is skipped.
    assert abs((len(ids) - 20_000) / 20_000 - 0.1) < 0.01
    ids = np.frombuffer(encoder.encode([" ".join(["together"] * 3000)])[0], np.int32)
    begins = np.flatnonzero([pieces.bytes[i].startswith(b" ") for i in ids])
    assert len(begins) == 3000 and len({tuple(x) for x in np.split(ids, begins)}) > 20


def test_near_duplicate_classes(docs):
    rows = near_duplicates.near_duplicates(docs).join(docs.select(row_id().alias("id"), "doc_id"), F.col("uid") == F.col("id")).collect()
    classes = {r.doc_id: r.class_uid for r in rows}
    assert classes[0] == classes[30] == classes[31] == classes[32]
    assert len({classes[i] for i in range(30) if i != 5}) == 29
    assert near_duplicates.one_of_each(docs).columns == docs.columns


def test_bag_min_hash_is_unbiased():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(0, 6, 60), rng.integers(0, 6, 60)
    owner = np.repeat([0, 1], 60)
    weights = np.concatenate([a, b])
    has = weights > 0
    times = near_duplicates.bag_min_hash(owner[has], np.tile(items, 2)[has], weights[has], 2, 4000)
    assert abs((times[0] == times[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_sketches_never_differ_in_more_bits_than_the_texts_in_shingles():
    rules = near_duplicates.NearRules(sketch_bits=128)
    rng = np.random.default_rng(2)
    texts = ["", "a", "a a a a a a a a"] + [" ".join(rng.choice(list("abc"), n)) for n in rng.integers(5, 200, 40)]
    run = next(text_runs([pa.record_batch([pa.array(texts)], names=["text"])]))
    sketches = near_duplicates.parity_sketches(run, rules).view(np.uint8)
    bags = [Counter(" ".join(w[k : k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))) for w in map(str.split, texts)]
    for a in range(len(texts)):
        for b in range(a + 1):
            shingles = sum(((bags[a] - bags[b]) + (bags[b] - bags[a])).values())
            bits = int(np.unpackbits(sketches[a] ^ sketches[b]).sum())
            assert bits <= shingles and (shingles > 12 or bits >= shingles - 8)


def test_components_of_a_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a != 20")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert all(found[i] == (0 if i <= 20 else 21) for i in found) and len(found) == 41


def test_repeated_passage_stays_once(docs, texts):
    rows = [r for r in chunk_dedup.cut_repeats(docs).select("row.doc_id", "row.text", "kept_text", "removed").collect()]
    passage = texts[33].split()[-70:]
    middle = " ".join(passage[15:-15])
    assert sum(middle in (r.kept_text or "") for r in rows if r.doc_id in (33, 34)) == 1
    kept = {r.doc_id: r for r in rows}
    assert all(kept[i].kept_text == texts[i] for i in range(6, 30))
    assert kept[35].kept_text is None


def test_short_passages_go_up_to_their_ends(spark):
    """Made-up passages of 51 words, each put into two texts."""
    rng = random.Random(11)
    passages = [words(rng, 51) for _ in range(150)]
    rows = [(2 * i + k, f"{words(rng, 40)} <{p}> {words(rng, 40)}") for i, p in enumerate(passages) for k in (0, 1)]
    found = {r.doc_id: r for r in chunk_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "kept_text", "removed").collect()}
    for i, passage in enumerate(passages):
        pair = found[2 * i], found[2 * i + 1]
        assert sorted(passage in r.kept_text for r in pair) == [False, True]
        assert sum(x.stop - x.start for r in pair for x in r.removed) >= len(passage) + 2


def test_neighbouring_phrases_from_different_places_stay(spark):
    """Made-up phrases of 80 characters, under the limit of 110 each, put side by side into a third text."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        a, b = ("".join(rng.choice("abcdefghij klmnop") for _ in range(80)) for _ in range(2))
        rows += [(3 * i + k, f"{words(rng, 30)}<{k}{phrase}{k}>{words(rng, 30)}") for k, phrase in enumerate((a, b, a + b))]
    found = chunk_dedup.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 1800 and all(r.removed == [] for r in found)


def test_repeated_strings_against_brute_force(spark, texts):
    rows = [(i, t, None, None, 0, "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    found = {r.doc_id: r for r in repeated_substrings.without_repeats(docs, new_run_dir(spark, "test")).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 199):
            if counts[b[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (found[i].n_removed, found[i].kept_sha256) == (int(gone.sum()), hashlib.sha256(kept).hexdigest())


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    out = new_run_dir(spark, "test-ids")
    bit_planes.write_ids(docs, tokenizer_path(WORDS), out)
    found = bit_planes.read_ids(spark, out).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_path(WORDS)).encode
    rows = [r for r in docs.collect()]
    expected = Counter((r.doc_id, zlib.crc32(np.array([*encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for r in rows)
    assert Counter((r.doc_id, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert [r.doc_id for r in found[1:]] == sorted(r.doc_id for r in rows if r.doc_id is not None)


@pytest.mark.parametrize("n", [1, 7, 65_536])
def test_bit_planes_restore_ids(n):
    ids = np.random.default_rng(n).integers(0, 2**32, n).astype("<u4")
    assert (bit_planes.unpack(bit_planes.pack(ids), n) == ids).all()


def test_fingerprint_likeness(docs):
    rows = fingerprints.compare_with_edited(docs).collect()
    assert len(rows) == docs.distinct().count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint == by_id[30].fingerprint != by_id[1].fingerprint
    assert by_id[31].near_next == 1.0 and by_id[10].near_next < 0.2 and 0.15 < by_id[10].near_edited < 0.55


@pytest.mark.parametrize("n", [8, 24, 150])
def test_fingerprint_likeness_is_unbiased(spark, n):
    """Pairs of made-up texts whose first half is the same, against their exact Jaccard similarity; short ones fill few bins."""
    rng = random.Random(n)
    rows, exact = [], []
    for _ in range(300):
        same = words(rng, n // 2 + 4)
        pair = [f"{same} {words(rng, n // 2)}" for _ in range(2)]
        a, b = ({tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in pair)
        rows.append(pair)
        exact.append(len(a & b) / len(a | b))
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "pa"), "b", "pb")
    found = [r.x for r in df.select(fingerprints.likeness("pa", "pb").alias("x")).collect()]
    assert abs(np.mean(found) - np.mean(exact)) < 0.03


def test_empty_bins_borrow_from_the_first_filled_bin_they_try(spark):
    """One text of a few shingles, against tries made one after another."""
    text = words(random.Random(1), 9)
    hashes = [r[0] for r in spark.createDataFrame([(text.split()[i : i + 5],) for i in range(5)], "w array<string>").selectExpr("xxhash64(xxhash64(w[0]), xxhash64(w[1]), xxhash64(w[2]), xxhash64(w[3]), xxhash64(w[4]))").collect()]
    filled = {h >> 56: h & 15 for h in sorted(hashes, reverse=True)}
    drawn = {r.id - 128: r.h for r in spark.range(256).selectExpr("id", "xxhash64(id - 128) h").collect()}
    expected = ""
    for b in range(-128, 128):
        begin, step = drawn[b] >> 8 & 255, drawn[b] & 254 | 1
        tries = [b] if b in filled else [(begin + t * step) % 256 - 128 for t in range(256)]
        expected += f"{next(filled[c] for c in tries if c in filled):X}"
    df = fingerprints.with_fingerprint(spark.createDataFrame([(text,)], "text string"), "text", "print")
    assert df.select(fingerprints.as_text("print")).first()[0] == expected


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "eng", "ich"], "cc": ["oui", "eau", "que"]}
    rows = [(i, " ".join("".join(rng.choices(s, k=3)) for _ in range(20)), lang, "", 0, "", "") for i, (lang, s) in enumerate(list(syllables.items()) * 20)]
    rows.append((99, "123 !!", "aa", "", 0, "", ""))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", language_codes.held_out(3, 1))
    found = {r.doc_id: r for r in language_codes.identify(docs, language_codes.fit(docs.where("not held_out"))).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows[:-1]) and found[99].lang_pred == "und"


def test_pair_model_is_a_distribution(spark, docs):
    docs = docs.withColumn("held_out", F.lit(False))
    model = ngram_model.fit(docs, new_run_dir(spark, "test-lm"))
    counts = Counter(w for r in docs.collect() for w in [*WORD.findall((r.text or "").lower()), "</s>"])
    rows = {r.doc_id: r for r in ngram_model.score(docs, model).collect()}
    assert rows[7].train_tokens == sum(counts.values()) and rows[7].n_known == rows[7].n_tokens
    own = [*WORD.findall(docs.where("doc_id = 7").first().text), "</s>"]
    assert math.isclose(rows[7].base_score, sum(math.log10((counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)) for w in own))
    assert rows[7].score > rows[7].base_score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_after_a_context_sum_to_one(spark, order):
    rng = random.Random(8)
    texts = ["a x b", "a x b", "c x d", "c x d", *(" ".join(rng.choices("abcdx", k=rng.randint(0, 9))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    model = ngram_model.fit(docs, new_run_dir(spark, "test-lm"), order=order)
    for context in ("", "a", "a x", "x b c", "b unknown", "d d d a"):
        ways = [f"{context} {w}" for w in (*"abcdx", "", "unknown")]
        run = next(text_runs([pa.record_batch([pa.array(ways)], names=["text"])]))
        seen, place, _ = ngram_model.tokens(run)
        assert math.isclose(sum(10 ** model.log10(seen, place)[0][place == len(context.split())]), 1, rel_tol=1e-5)


def test_scores_use_two_words_of_context(spark):
    docs = spark.createDataFrame([(i, t, i > 39) for i, t in enumerate(["a x b", "c x d"] * 20 + ["a x b", "a x d"])], "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in ngram_model.score(docs, ngram_model.fit(docs.where("not held_out"), new_run_dir(spark, "test-lm"))).collect()}
    assert found[40] > found[41] + 0.3


def test_rates_meet_targets(spark):
    rng = random.Random(2)
    kinds = [("good tidy prose", 1, 0), ("spam click buy", 0, 0), ("rude nasty insult", 1, 1)]
    rows = [(i, " ".join(rng.choices(kinds[i % 3][0].split(), k=30)), "", "", 0, "", "") for i in range(150)]
    labels = spark.createDataFrame([(i, *kinds[i % 3][1:]) for i in range(0, 150, 2)], "doc_id bigint, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id % 3 for r in mixing.mix(docs, labels).collect()}
    assert 0 in kept and 2 not in kept
    rates = mixing.mixed_rates(docs, labels).collect()
    good, poor = (sum(r.rate * r.tokens * r.p[k] for r in rates) for k in (0, 1))
    assert abs(good / (good + poor) - 0.97) < 0.02 and min(r.rate for r in rates) >= 0
    whole = [sum(r.tokens * r.p[k] for r in rates) for k in range(3)]
    size = whole[0] * 1.05 / 0.97
    exact = [(sum(r.rate * r.tokens * r.p[k] for r in rates) - size * share) / whole[k] for k, share in enumerate((0.97, 0.03, 0.0))]
    assert all(r.gaps == pytest.approx(exact, abs=1e-9) for r in rates)


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    run = lambda: new_run_dir(spark, "test-empty")
    held = empty.withColumn("held_out", F.lit(False))
    bit_planes.write_ids(empty, tokenizer_path(WORDS), folder := run())
    for df in (
        line_quality.clean(empty),
        near_duplicates.one_of_each(empty),
        chunk_dedup.deduplicated(empty),
        mixing.mix(empty, labels),
        merge_dropout.encode(empty, tokenizer_path(PIECES)),
        repeated_substrings.without_repeats(empty, run()),
        fingerprints.compare_with_edited(empty),
        language_codes.identify(held, language_codes.fit(held)),
        ngram_model.score(held, ngram_model.fit(held, run())),
        bit_planes.read_ids(spark, folder),
    ):
        assert df.count() == 0


def test_edited_copies_keep_every_link(spark):
    """Copies of one made-up text with few or many changed words, where many pairs lie just below the similarity."""
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(160)]
    texts = []
    for i in range(60):
        words = list(base)
        for k in rng.choice(160, rng.integers(0, 7), replace=False):
            words[k] = f"x{i}-{k}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(df).join(df.select(row_id().alias("uid"), "doc_id"), "uid").collect()
    sets = [{tuple(t.split()[k : k + 5]) for k in range(156)} for t in texts]
    label = list(range(60))
    for a in range(60):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    by_class = {}
    for row in found:
        by_class.setdefault(row.class_uid, set()).add(row.doc_id)
    assert sorted(map(sorted, by_class.values())) == sorted(sorted(i for i in range(60) if label[i] == x) for x in set(label))
