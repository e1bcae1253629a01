"""Hard negatives and vector codes against brute force, on small invented vectors."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from shoppulse.llm import negatives
from shoppulse.llm.codes import Codebook, vector_codes, with_label_error
from shoppulse.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with ties and copies; some null, not finite, short, empty or without a label."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    out = []
    for i in range(400):
        c = centres[i % 6]
        v = [round(x + rng.gauss(0, 0.4), 1) for x in c]
        out.append((i, out[-7][1] if i % 11 == 10 else v, rng.randrange(4), "x"))
    odd = [None, [], [0.0] * 8, [1.0, 2.0], [math.nan] * 8, [math.inf] + [0.0] * 7, [None] + [1.0] * 7, [1.0] * 8]
    return out + [(400 + i, v, None if i == 7 else 1, "x") for i, v in enumerate(odd)]


def usable(rows, scale):
    return [(i, label, [math.floor(scale * x) for x in v] + [0] * (8 - len(v))) for i, v, label, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]


def test_hard_negatives_equal_brute_force(spark, rows, monkeypatch):
    # Small limits, so that there are several passes, clusters, lists and steps.
    for name, value in {"PASS_ANCHORS": 30, "CLUSTER": 8, "LIST_ROWS": 90, "STEP": 16}.items():
        monkeypatch.setattr(negatives, name, value)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, hard_negatives(df, df.vec_id % 5 == 0, scale=100).collect()))
    # floats are stored with 32 bits
    kept = [r for r in usable([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], y, s)
                               for i, v, y, s in rows], 100) if r[1] is not None]
    want = []
    for i, label, v in kept:
        if i % 5:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, y) for j, y, w in kept)
        for p, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            want += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fit, 1)]
    assert got == sorted(want) and len({r[0] for r in got}) > 60


def test_no_negatives_without_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, empty.vec_id > 0).count() == 0


def test_repeated_anchor_is_mined_once(spark):
    rows = [(1, [1.0, 0.0], 0, "x"), (1, [1.0, 0.0], 0, "x"), (2, [1.0, 0.0], 0, "x"), (3, [0.75, 0.5], 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives(df, df.vec_id == 1, scale=4).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 16, 12)]


def test_masks_name_exactly_the_entries_in_reach():
    rng = np.random.default_rng(1)
    entries, values = rng.integers(-9, 9, (100, 3)), rng.integers(-12, 12, (50, 3))
    radius = rng.integers(0, 6, 50)
    masks = Codebook(entries).within(values, radius)
    got = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, :100]
    assert (got == (np.abs(values[:, None] - entries) <= radius[:, None, None]).all(axis=2)).all()


def test_vector_codes_equal_brute_force(spark, rows):
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=20, scale=10)
    got = sorted(map(tuple, with_label_error(coded).select("vec_id", "label", "numbers", "error", "label_error").collect()))
    kept = sorted(usable([(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], y, s)
                          for i, v, y, s in rows], 10))
    numbers, errors = defaultdict(list), defaultdict(int)
    for part in range(2):
        cut = {i: v[4 * part:4 * part + 4] for i, _, v in kept}
        book = [cut[i] for i, _, _ in kept[:20]]
        nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
        for _ in range(4):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v)[1]].append(v)
            book = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else e
                    for k, e in enumerate(book)]
        assert books[part].tolist() == book
        for i, v in cut.items():
            error, k = nearest(v)
            numbers[i].append(k)
            errors[i] += error
    by_label = defaultdict(int)
    for i, label, _ in kept:
        by_label[label] += errors[i]
    assert got == sorted((i, label, numbers[i], errors[i], by_label[label]) for i, label, _ in kept)


def test_codes_of_an_empty_table(spark):
    coded, books = vector_codes(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and all(not len(b) for b in books)
