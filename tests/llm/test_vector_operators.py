"""Vector operators against plain Python, on small vectors made up for the tests."""

import random
from collections import defaultdict
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import bit_slices, hard_negatives, vector_codes
from keelson.llm.queries import compressed_vectors, nearest_vectors
from keelson.llm.vectors import whole_numbers

ROWS = "vec_id long, embedding array<double>, label int, vector string, part int, block int, score string"


@pytest.fixture(scope="module")
def rows():
    """Vectors of six components with many ties, copies and rows that cannot be compared."""
    rng = random.Random(3)
    out = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.26, 0.5, 2.0]) for _ in range(6)], rng.choice([0, 0, 1, 2, None]))
           for i in rng.sample(range(1000), 300)]
    out += [(2000 + i, [0.5] * 6, 1) for i in range(40)]
    return out + [(3000, None, 1), (3001, [0.5, None, 1.0, 1.0, 1.0, 1.0], 1), (3002, [nan] * 6, 1),
                  (3003, [inf] * 6, 0), (3004, [], 0), (3005, [1.0], 0)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 2, "clash") for r in rows], ROWS)


def whole(rows, scale):
    return {i: ([floor(x * scale) for x in v], label) for i, v, label in rows
            if v and len(v) == 6 and all(x is not None and abs(x) < inf for x in v)}


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_codes(spark, rows):
    vectors = whole_numbers(table(spark, rows), 256)
    books = vector_codes.learn(vectors, parts=3, entries=8, rounds=2)
    got = {r.vec_id: (list(r.code), r.error) for r in vector_codes.encode(vectors, books).collect()}

    plain = whole(rows, 256)
    want = [[plain[i][0][2 * p:2 * p + 2] for i in sorted(plain)[:8]] for p in range(3)]

    def nearest(part, v):
        errors = [sum((x - y) ** 2 for x, y in zip(entry, v[2 * part:2 * part + 2])) for entry in want[part]]
        return errors.index(min(errors)), min(errors)

    for _ in range(2):
        members = defaultdict(list)
        for v, _ in plain.values():
            for p in range(3):
                members[p, nearest(p, v)[0]].append(v[2 * p:2 * p + 2])
        for (p, e), found in members.items():
            want[p][e] = [sum(column) // len(found) for column in zip(*found)]
    assert books.tolist() == want
    assert got == {i: ([nearest(p, v)[0] for p in range(3)], sum(nearest(p, v)[1] for p in range(3)))
                   for i, (v, _) in plain.items()}


def test_hard_negatives(spark, rows):
    vectors = whole_numbers(table(spark, rows + rows[:50]), 256)
    got = hard_negatives.mine(vectors, F.col("vec_id") % 5 == 0, positives=3, negatives=4).collect()
    plain = {i: r for i, r in whole(rows, 256).items() if r[1] is not None}
    want = set()
    for a, (v, label) in plain.items():
        if a % 5 == 0:
            scores = sorted((-dot(v, w), i) for i, (w, _) in plain.items() if i != a)
            for p, positive in [(-s, i) for s, i in scores if plain[i][1] == label][:3]:
                near = [(-s, i) for s, i in scores if plain[i][1] != label and 80 * p <= -100 * s <= 100 * p]
                want |= {(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(near[:4])}
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_products_are_exact_for_long_and_large_vectors():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-90_000, 90_000, (7, 2500)) for _ in "ab")
    primes = hard_negatives.primes_for(2500 * 90_000 ** 2)
    assert (hard_negatives.products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
            == a @ b.T).all()


def test_search(spark, rows):
    vectors = whole_numbers(table(spark, rows + rows[:50]), 64)
    got = bit_slices.search(bit_slices.build_index(vectors), vectors.where("vec_id % 4 = 0"), count=7).collect()
    plain = whole(rows, 64)
    want = {(q, k + 1, i, -s) for q, (v, _) in plain.items() if q % 4 == 0
            for k, (s, i) in enumerate(sorted((-dot(v, w), i) for i, (w, _) in plain.items() if i != q)[:7])}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_few_rows_and_blocks_that_end_in_the_middle_of_a_word():
    rng = np.random.default_rng(2)
    for n in (1, 2, 63, 64, 65, 130):
        bits = rng.integers(0, 2, (9, n)).astype(bool)
        weights = rng.integers(0, 3, 9)
        sums = (bits * 2 ** weights[:, None]).sum(0)
        slices = bit_slices.add(bit_slices._bitmaps(bits), weights)
        everyone = bit_slices._bitmaps(np.ones(n, bool))
        for count in (1, 5, 200):
            want = sorted(sorted(range(n), key=lambda i: (-sums[i], i))[:count])
            assert bit_slices.highest(slices, everyone, count).tolist() == want


def test_empty_tables(spark, rows):
    for some in ([], rows[-6:-2]):
        vectors = whole_numbers(table(spark, some), 256)
        books = vector_codes.learn(vectors)
        assert vector_codes.encode(vectors, books).count() == 0
        assert hard_negatives.mine(vectors, F.lit(True)).count() == 0
        assert bit_slices.search(bit_slices.build_index(vectors), vectors).count() == 0


def test_components_too_large_are_refused(spark):
    with pytest.raises(ValueError):
        whole_numbers(table(spark, [(1, [1e30] * 6, 1)]), 256)


def test_rows_without_an_id(spark):
    vectors = whole_numbers(table(spark, [(None, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1.0, 1.5], 2)]), 1)
    assert {r.vec_id for r in vector_codes.encode(vectors, vector_codes.learn(vectors, 2)).collect()} == {None, 1, 2}
    found = bit_slices.search(bit_slices.build_index(vectors), vectors).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in found} == {(1, 2, 3), (2, 1, 3)}
    assert hard_negatives.mine(vectors, F.lit(True)).count() == 0


def test_tables_of_a_folder(spark, data_root):
    coded = compressed_vectors(spark, f"{data_root}/odd").collect()
    totals = defaultdict(int)
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()}
    for r in coded:
        totals[labels[r.vec_id]] += r.error
    assert coded and all(r.label_error == totals[labels[r.vec_id]] and len(r.code) == 32 for r in coded)
    assert nearest_vectors(spark, f"{data_root}/sf0.001").count() == 25 * 20
