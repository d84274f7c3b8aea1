"""Whitening, vector codes and quality scores on small tables, compared with plain formulas."""

import math
import random

import numpy as np
import pytest

from pushlake.llm import codebooks, quality, whitening

VECTORS = "vec_id long, embedding array<float>, label int, code string, n int, x int"


def _vectors(spark, rows):
    """(id, vector, label) rows with more columns, named like the jobs' own."""
    return spark.createDataFrame([(i, v, label, "own", 5, 6) for i, v, label in rows], VECTORS)


def _usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]


def _rows(seed, count=300, dims=12):
    pick = np.random.default_rng(seed)
    mixed = pick.normal(size=(dims, dims))
    rows = [(int(i), (v @ mixed / 8).tolist(), int(i % 3) if i % 5 else None) for i, v in enumerate(pick.normal(size=(count, dims)))]
    odd = [(900, None, 1), (901, [None] * dims, 1), (902, [math.nan] + [0.0] * (dims - 1), 2), (903, [math.inf] * dims, 2)]
    return rows + odd + rows[:4] + [(None, rows[7][1], 0)]


@pytest.mark.parametrize("offset", [0, 100_000])
def test_whitened_rows_equal_the_formulas(spark, offset):
    rows = _rows(1)
    kept = _usable(rows)
    x = np.floor(np.float32([r[1] for r in kept]).astype(float) * 1024).astype(np.int64) + offset
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = np.abs((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1]
    found = whitening.whiten(_vectors(spark, rows), "vec_id", "embedding", components=5, offset=offset).collect()
    assert len(found) == 5 * n
    got = sorted((str(r.vec_id), r.component, int(r.deviation), round(abs(r.whitened), 6)) for r in found)
    deviation = ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got == sorted(
        (str(row[0]), c + 1, d, round(float(e[c]), 6)) for row, d, e in zip(kept, deviation, expected) for c in range(5)
    )
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[c + 1] for c in range(5)], values[::-1][:5] / values.sum())


@pytest.mark.parametrize("span", [1, 5000, 2**40])
def test_bit_planes_give_exact_cross_products(span):
    pick = random.Random(span)
    rows = [[pick.randint(-span, span) for _ in range(3)] for _ in range(70)]
    expected = [[sum(r[i] * r[j] for r in rows) for j in range(3)] for i in range(3)]
    assert whitening.scatter(np.array(rows)).tolist() == expected


def test_deviation_is_exact_where_it_exceeds_machine_integers():
    values = np.array([[2**40, 0], [-(2**40), 3], [5, 2**39]])
    sums = values.astype(object).sum(axis=0)
    model = whitening.Whitening(3, sums, np.zeros((2, 1)), np.zeros(1))
    assert model.deviations(values) == [sum((3 * x - s) ** 2 for x, s in zip(row, sums)) for row in values.tolist()]


def test_whitening_without_variance(spark):
    assert whitening.whiten(_vectors(spark, [(1, None, 1)]), "vec_id", "embedding").collect() == []
    alone = whitening.whiten(_vectors(spark, [(1, [0.5, 0.25], 1)]), "vec_id", "embedding").collect()
    assert [(r.component, r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [
        (1, 0, None, 0.0, None),
        (2, 0, None, 0.0, None),
    ]
    # The second dimension repeats the first, so only one component varies.
    line = whitening.whiten(_vectors(spark, [(i, [i / 8, i / 8], 1) for i in range(9)]), "vec_id", "embedding").collect()
    assert {r.component for r in line if r.whitened is None} == {2} and max(r.identity_error for r in line) < 1e-9


def _plain_codes(rows, parts, size, rounds):
    x = np.floor(np.float32([r[1] for r in rows]).astype(float) * 4096).astype(np.int64).reshape(len(rows), parts, -1)
    ids = sorted({r[0] for r in rows if r[0] is not None})[:size]
    first = [[r[0] for r in rows].index(i) for i in ids]
    books = x[first].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        code = ((x[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for part in range(parts):
            for entry in set(code[:, part].tolist()):
                mine = x[code[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    distance = ((x[:, :, None] - books) ** 2).sum(axis=3)
    return distance.argmin(axis=2).tolist(), distance.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize(("size", "rounds", "step"), [(16, 6, 0), (3, 4, 0), (16, 6, 4), (1, 2, 0), (40, 8, 0)])
def test_codes_equal_plain_assignment(spark, size, rounds, step):
    rows = _rows(size + rounds)
    if step:  # A coarse grid, so that many distances are equal.
        rows = [(i, v and [x if x is None or not math.isfinite(x) else round(x * step) / step for x in v], c) for i, v, c in rows]
    kept = _usable(rows)
    coded, books = codebooks.compress(
        _vectors(spark, rows), "vec_id", "embedding", ["label"], parts=4, size=size, rounds=rounds
    )
    codes, errors, expected = _plain_codes(kept, 4, size, rounds)
    assert books.tolist() == expected.tolist()
    got = sorted((str(r.vec_id), str(r.label), r.code, r.error) for r in coded.collect())
    assert got == sorted((str(row[0]), str(row[2]), c, e) for row, c, e in zip(kept, codes, errors))


def test_bounds_never_settle_a_wrong_entry():
    pick = np.random.default_rng(5)
    values, entries = pick.integers(-40, 40, (500, 2)), pick.integers(-40, 40, (16, 2))
    state, listed = codebooks.measure(values, entries, 4), 4
    for _ in range(12):
        new = entries + pick.integers(-3, 4, entries.shape)
        moved = np.sqrt(((new - entries) ** 2).sum(axis=1)) * (1 + codebooks.ROUNDING)
        entries = new
        state, needed = codebooks.reassign(values, entries, moved, state, listed)
        listed = max(2, min(listed, needed))
        assert state.code.tolist() == codebooks.squared_distances(values, entries).argmin(axis=1).tolist()


def test_codes_of_tables_without_vectors(spark):
    for rows in ([], [(1, None, 1)], [(None, [1.0, 2.0], 1)]):
        coded, books = codebooks.compress(_vectors(spark, rows), "vec_id", "embedding", ["label"], parts=2)
        assert coded.collect() == [] and books.shape[:2] == (2, 0)
    with pytest.raises(ValueError, match="too large"):
        codebooks.compress(_vectors(spark, [(1, [1e9, 0.0], 1)]), "vec_id", "embedding")


def _prose(pick):
    return ". ".join(" ".join(pick.choices(["the", "river", "carries", "silt", "and", "stones", "slowly", "north"], k=9)) for _ in range(12))


def test_quality_ranks_unseen_texts(spark):
    pick = random.Random(3)
    # Poor texts made up for the test: shouting, symbols and one word again and again.
    spoil = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: f"{t.split()[0]} " * 80]
    docs, labels = [(9000, None), (9001, ""), (9002, " \n "), (None, "lost"), (9003, "word " * 200_000)], []
    for i in range(240):
        poor = i % 4 == 0
        docs.append((i, pick.choice(spoil)(_prose(pick)) if poor else _prose(pick)))
        labels.append((i, None if i % 60 == 1 else int(not poor), "clash"))
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, quality int, text string")
    model = quality.fit(table, known.where("doc_id < 160"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model, "score").collect()}
    assert len(scores) == len(docs) and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= quality.GOOD_FROM) == (i % 4 != 0) for i in range(160, 240)]
    assert sum(unseen) >= 76
    assert scores[9000] == scores[9001] == scores[9002] and scores[9003] < quality.GOOD_FROM


def test_quality_learns_from_every_labelled_text(spark):
    # Made-up texts, more than a driver would be sent.
    rows = [(i, "plain words of an ordinary text " * (1 + i % 5), 1) for i in range(6000)]
    rows += [(6000 + i, "plain words of an ordinary text " * (1 + i % 5) + "9" * (i % 7), 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs, docs)
    measured = np.array([quality.measure(text) for _, text, _ in rows])
    assert model.mean == pytest.approx(measured.mean(axis=0)) and model.spread[1] == pytest.approx(measured.std(axis=0)[1])


def test_quality_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows, score in (([(1, 1)], 0.9999), ([(1, 0)], 0.0001)):
        model = quality.fit(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert [round(r.s, 4) for r in quality.score_quality(docs, model, "s").collect()] == [score] * 2
    assert quality.score_quality(docs.limit(0), model, "s").count() == 0
