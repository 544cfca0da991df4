"""Hard negatives, spelling variants and source mixes against plain versions, on rows made up for the tests."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tallyguard.llm import hard_negatives, mixing, spelling

VECTORS = "vec_id long, label string, vector array<double>, score string"


def _mine(spark, rows, every=2, **changed):
    vectors = spark.createDataFrame([(*row, "not read") for row in rows], VECTORS)
    limits = {"positives": 2, "negatives": 3, "least_percent": 30, "most_percent": 90} | changed
    found = hard_negatives.mine(vectors, vectors.where(f"vec_id % {every} = 0"), **limits)
    return sorted(map(tuple, found.collect()))


def _plain_negatives(rows, every=2, positives=2, negatives=3):
    found = []
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted(
            (-sum(int(a) * int(b) for a, b in zip(vector, other)), i, kind) for i, kind, other in rows if i != anchor
        )
        for s, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            found += [(anchor, positive, rank, i, -s, -x) for rank, (x, i, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("size", [3, 200, 2**28])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)  # several blocks on both sides
    draw = random.Random(size)
    rows = [(i, draw.choice("abbb"), [float(draw.randint(-size, size)) for _ in range(4)]) for i in range(60)]
    rows += [(100 + i, "tie", rows[0][2]) for i in range(5)]
    assert _mine(spark, rows) == _plain_negatives(rows) != []


def test_rows_that_cannot_be_scored_take_no_part(spark):
    good = [(0, "a", [10.0, 0.0]), (1, "a", [10.0, 0.0]), (3, "b", [8.0, 0.0])]
    odd = [
        (None, "b", [8.0, 0.0]), (5, None, [8.0, 0.0]), (7, "b", None), (9, "b", [8.0, None]),
        (11, "b", [float("nan"), 0.0]), (13, "b", [float("inf"), 0.0]), (15, "b", [8.0]), (17, "b", []), (19, "a", []),
    ]
    want = [(0, 1, 1, 3, 100, 80)]
    assert _mine(spark, good + odd) == want
    assert _mine(spark, good + good) == want  # repeated rows count once
    assert _mine(spark, []) == []


def test_scores_beyond_a_long_are_capped(spark):
    most = 2**63 - 1
    rows = [(0, "a", [1e30]), (1, "a", [1e9]), (3, "b", [1e9]), (5, "a", [2e9]), (7, "b", [-1e9])]
    assert _mine(spark, rows, most_percent=100) == [(0, 1, 1, 3, most, most), (0, 5, 1, 3, most, most)]


def test_packed_products_are_exact():
    draw = np.random.default_rng(5)
    for size, rows in itertools.product((1, 300, 2**24, 2**40), (0, 1, 37)):
        a, b = (draw.integers(-size, size, (n, 8)).astype(float) for n in (5, rows))
        exact = a.astype(object).astype(int).astype(object) @ b.astype(int).astype(object).T
        want = np.array([[min(max(int(x), -(2**63)), 2**63 - 1) for x in row] for row in exact], dtype=np.int64)
        assert (hard_negatives.packed_products(a, b) == want.reshape(5, rows)).all()


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long))) if len(long) - len(short) == 1 else False


def _variants(spark, texts):
    docs = spark.createDataFrame([(t, 1, "not read") for t in texts], "text string, n int, word string")
    found = spelling.group_variants(docs, least_length=3, least_count=2, times_as_common=2)
    return {tuple(row) for row in found.collect()}


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcéß") for _ in range(draw.randint(2, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=range(1, 151), k=200)) for _ in range(20)]
    n = {w: c for w, c in Counter(" ".join(texts).split()).items() if len(w) >= 3 and c >= 2}
    near = {w: sorted((-n[v], v) for v in n if _near(w, v)) for w in n}
    form = {w: v[0][1] if v and -v[0][0] >= 2 * n[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert len({root(w) for w in n}) < len(n)
    assert _variants(spark, texts) == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_words_are_runs_of_letters_in_lower_case(spark):
    long = "thorough" * 40
    texts = ["House, HOUSE-house_house", "Élan élan ÉLAN élan", None, "", "hous3 hous", "hous 12", f"{long} {long}"]
    assert _variants(spark, texts) == {
        ("house", None, "house", 4, 1, None),
        ("hous", None, "hous", 3, 1, None),
        ("Élan", None, "Élan", 2, 1, None),
        ("élan", None, "élan", 2, 1, None),
        (long, None, long, 2, 0, None),
    }
    assert _variants(spark, []) == set()


MIX = {"id_column": "doc", "group_column": "source", "size_column": "words", "weights": (5, 2, 1), "share": 1.5, "most": 2}


def _plain_targets(sizes):
    """Share out by weight, cap, and share the excess again until none is above its cap."""
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle((5, 2, 1))))
    left, still, targets = 1.5 * sum(sizes.values()), set(sizes), {}
    while still:
        level = left / sum(weights[s] for s in still)
        full = {s for s in still if weights[s] * level > 2 * sizes[s]}
        if not full:
            return targets | {s: weights[s] * level for s in still}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        still -= full
    return targets


def test_sources_come_near_their_targets(spark):
    draw = random.Random(11)
    rows = [
        (i, draw.choices(["a", "b", "c", "d", "", None], (1, 2, 20, 6, 5, 3))[0], int(draw.lognormvariate(5, 1)), "x")
        for i in range(4000)
    ]
    docs = spark.createDataFrame(rows, "doc long, source string, words long, target string")
    mixed = mixing.mix_groups(docs, **MIX).toPandas()
    sizes = Counter()
    for _, source, words, _ in rows:
        sizes[source] += words
    targets = _plain_targets(sizes)
    assert len(mixed) == len(rows) and mixed["copies"].isin([0, 1, 2]).all()
    for source, group in mixed.groupby(mixed["source"].fillna("null"), dropna=False):
        source = None if source == "null" else source
        assert group["source_size"].eq(sizes[source]).all()
        assert group["target"].to_numpy() == pytest.approx(targets[source])
        assert group["taken"].sum() == pytest.approx(targets[source], rel=0.002)
    again = mixing.mix_groups(docs.repartition(7), **MIX).toPandas()
    assert mixed.sort_values("doc")["copies"].tolist() == again.sort_values("doc")["copies"].tolist()


def test_mix_of_odd_and_of_no_documents(spark):
    rows = [(None, "a", 5), (1, "a", None), (1, "a", None), (2, "b", 0), (3, None, -4), (4, None, 1)]
    docs = spark.createDataFrame(rows, "doc long, source string, words long")
    mixed = mixing.mix_groups(docs, **MIX)
    assert mixed.count() == len(rows)
    assert mixed.where("target IS NULL OR taken > 2 * words OR taken < 0").count() == 0
    assert mixing.mix_groups(docs.where("doc > 9"), **MIX).count() == 0
    assert mixing.mix_groups(docs.where("doc = 1"), **MIX).selectExpr("sum(taken)").first()[0] == 0
