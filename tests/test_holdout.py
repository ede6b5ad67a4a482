import pytest

from ratingflow.operators import blocks, holdout, ratings
from tests.fixtures import MOVIE_FILES, PROBE


def split(lines):
    r = ratings.ingest_movie_files(lines(MOVIE_FILES))
    q = blocks.ingest_probe_blocks(lines(PROBE))
    p = holdout.label_probe(q, r)
    t = holdout.remove_holdout(r, p)
    return r, q, p, t


def test_label_probe_first_in_file_wins(lines):
    _, _, p, _ = split(lines)
    assert sorted((x.movie_id, x.user_id, x.rating) for x in p.collect()) == [(1, 11, 5.0), (1, 12, 4.0), (2, 13, 2.0), (17770, 10, 2.0)]


def test_remove_holdout_covers_every_movie(lines):
    r, _, p, t = split(lines)
    assert sorted((x.movie_id, x.user_id, x.rating) for x in t.collect()) == [
        (1, 10, 3.0), (2, 10, 4.0), (2, 11, 1.0), (3, 12, 5.0), (17770, 12, 3.0)
    ]
    assert holdout.holdout_leakage_check(t, p).count() == 0
    removed = r.join(t, ["movie_id", "line_no"], "left_anti")
    assert removed.count() + t.count() == r.count()


def test_leaked_pairs_are_found(lines):
    r, _, p, t = split(lines)
    holdout.assert_no_leakage(t, p)
    one_leak = t.unionByName(r.where("movie_id = 2 and user_id = 13"), allowMissingColumns=True)
    assert [(x.movie_id, x.user_id) for x in holdout.holdout_leakage_check(one_leak, p).collect()] == [(2, 13)]
    assert {(x.movie_id, x.user_id) for x in holdout.holdout_leakage_check(r, p).collect()} == {(1, 11), (1, 12), (2, 13), (17770, 10)}
    with pytest.raises(ValueError, match=r"\(2, 13\)"):
        holdout.assert_no_leakage(one_leak, p)


def test_index_and_semi_join(lines):
    r, q, p, _ = split(lines)
    index = {x.movie_id: x.user_ids for x in holdout.holdout_users_by_movie(p).collect()}
    assert index == {1: [11, 12], 2: [13], 17770: [10]}
    assert holdout.ratings_of_probed_movies(r, p).count() == 9
    limited = holdout.filter_movie_limit(p, 2)
    assert sorted((x.movie_id, x.user_id) for x in limited.collect()) == [(1, 11), (1, 12), (2, 13)]
    assert [(x.movie_id, x.user_id) for x in holdout.unlabelled_probe_pairs(q, r).collect()] == [(1, 99)]


def test_split_counts_balance(lines):
    r, q, p, t = split(lines)
    c = holdout.holdout_split_counts(r, q, p, t).first()
    assert (c.n_ratings, c.n_probe_lines, c.n_labelled, c.n_unlabelled, c.n_training, c.n_removed, c.n_probed_movies) == (
        10, 5, 4, 1, 5, 5, 3
    )


def test_repeats_and_dedupe(lines, spark):
    files = {"mv_0000001.txt": ["1:", "10,3,2005-01-01", "10,3,2005-01-01", "10,5,2004-01-01", "11,2,2005-01-01"]}
    r = ratings.ingest_movie_files(lines(files))
    dup = holdout.duplicate_rating_pairs(r).first()
    assert (dup.user_id, dup.n_rows, dup.n_distinct_ratings, dup.first_rating, dup.last_rating) == (10, 3, 2, 3.0, 5.0)
    first = {x.user_id: x.rating for x in ratings.dedupe_ratings(r).collect()}
    assert first == {10: 3.0, 11: 2.0}
    q = blocks.ingest_probe_blocks(lines({"probe.txt": ["1:", "10", "010", "11"]}))
    p = holdout.label_probe(q, r)
    assert sorted((x.user_id, x.rating) for x in p.collect()) == [(10, 3.0), (10, 3.0), (11, 2.0)]
    assert [(x.user_id, x.n_lines) for x in holdout.duplicate_probe_pairs(q).collect()] == [(10, 2)]
    assert holdout.remove_holdout(r, p).count() == 0


def test_split_counts_from_pairs_match_the_tables(lines):
    r, q, p, t = split(lines)
    assert holdout.split_counts_by_pair(r, q).first() == holdout.holdout_split_counts(r, q, p, t).first()


def test_removing_probe_pairs_equals_removing_labelled_pairs(lines):
    r, q, p, t = split(lines)
    cols = ["movie_id", "user_id", "rating", "line_no"]
    direct = holdout.remove_probe_pairs(r, q)
    assert sorted(tuple(x) for x in direct.select(*cols).collect()) == sorted(tuple(x) for x in t.select(*cols).collect())
