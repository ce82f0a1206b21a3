"""Paged pair products against a brute-force product of both sides."""

import itertools

import pytest

from mercato.plans.selections import pair_page


def brute(left, right, limit, offset):
    pairs = sorted((a, b) for a, b in itertools.product(left, right))
    return pairs[offset:offset + limit]


@pytest.mark.parametrize("n_left,n_right,limit,offset", [
    (5, 3, 100, 0), (5, 3, 4, 2), (7, 4, 5, 9), (3, 10, 7, 12), (4, 4, 3, 30), (1, 1, 1, 0),
    (6, 0, 5, 0), (0, 6, 5, 0), (9, 2, 1, 17), (5, 3, 0, 2)])
def test_page_matches_full_product(spark, n_left, n_right, limit, offset):
    # Keys are made up; zero-padded so string order is numeric order.
    left = [f"l{i:03d}" for i in range(n_left)][::-1]
    right = [f"r{j:03d}" for j in range(n_right)]
    ldf = spark.createDataFrame([(k, f"x{k}") for k in left], "lk string, lv string")
    rdf = spark.createDataFrame([(k, len(k)) for k in right], "rk string, rv int")
    got = [(r.lk, r.rk) for r in pair_page(ldf, "lk", rdf, "rk", limit, offset).collect()]
    assert got == brute(left, right, limit, offset)
