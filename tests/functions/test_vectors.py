import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakewright.functions import scores, vectors


def test_is_vector_requires_expected_length_and_finite_values(apply):
    arrays = [[1, 0], [1], [1, None], [1, math.nan], [1, -math.inf], [], None]
    assert (
        apply(vectors.is_vector("x", 2), arrays, "array<float>") == [True] + [False] * 6
    )


def test_cosine_l2_normalise_and_argmax(check):
    check(
        vectors.cosine("x", F.lit([3.0, 4.0])),
        {(6, 8): 1, (-4, 3): 0, (0, 0): 0, None: None},
        "array<float>",
    )
    check(
        vectors.l2_normalise("x"),
        {(3, 4): [0.6, 0.8], (0, 0): [0, 0], None: None},
        "array<float>",
    )
    check(vectors.argmax("x"), {(1, 5, 5): 1}, "array<float>")


def test_pooling_skips_masked_positions(apply):
    sequences = [[[1, 2], [9, 9], [3, 6]], []]
    assert apply(
        vectors.mean_pool("x", mask=F.lit([1, 0, 1])), sequences, "array<array<float>>"
    ) == [[2, 4], None]


def test_token_overlap_matches_multiset_intersection(apply):
    rng = random.Random(1)
    pairs = [
        [rng.choices("abcd", k=rng.randrange(9)) for _ in range(2)] for _ in range(60)
    ]
    overlap = scores.token_overlap(F.col("x")[0], F.col("x")[1])
    assert apply(overlap, pairs, "array<array<string>>") == [
        (Counter(a) & Counter(b)).total() for a, b in pairs
    ]


def test_match_scores(check):
    check(scores.exact_match("x", F.lit("a b\n")), {"\t a b": True, "A b": False})
    check(scores.shared_items("x", F.lit("a, b,,c")), {"b ,b,\ta,d": 2, "": 1})


def test_ranking_scores(apply):
    negatives = [[0.5, 0.9, 0.1]]
    assert apply(
        scores.reciprocal_rank(F.lit(0.5), "x"), negatives, "array<double>"
    ) == [1 / 3]
    loss = math.log(sum(map(math.exp, [0.5, *negatives[0]]))) - 0.5
    assert apply(
        scores.info_nce(F.lit(0.5), "x"), negatives, "array<double>"
    ) == pytest.approx([loss])
    assert apply(
        scores.info_nce(F.lit(0.5), "x", 1e-4), negatives, "array<double>"
    ) == pytest.approx([4000])
