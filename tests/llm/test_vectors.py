"""Near-duplicate vectors and vector codes against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from cinerank.llm import vector_codes, vector_copies

VECTORS = "vec_id long, embedding array<float>, label int, id int, weight string, whole string"


def rows(vectors, labels):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], k, 1, "", "") for i, (v, k) in enumerate(zip(vectors, labels))]


@pytest.fixture(scope="module")
def made_up():
    """Random vectors, near and exact copies of some, a group of many, and odd ones."""
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    near = [base[i % 5] + draw.normal(scale=s, size=16) for i in range(60) for s in (0.05, 0.18)]
    vectors = [*base, *near, base[7], base[7], 3 * base[7], np.zeros(16), None, [None] * 16, [np.nan] * 16, [np.inf] * 16, []]
    labels = [i % 2 for i in range(len(vectors))]
    labels[3] = None
    return [None if v is None else np.array(v, dtype=np.float32) if len(v) and v[0] is not None else v for v in vectors], labels


def plain_links(vectors, labels, least):
    usable = [
        v is not None and len(v) > 0 and v[0] is not None and np.isfinite(v).all() and np.any(v) and k is not None
        for v, k in zip(vectors, labels)
    ]
    links = {i: set() for i in range(len(vectors))}
    for a in range(len(vectors)):
        for b in range(a):
            if usable[a] and usable[b] and labels[a] == labels[b]:
                x, y = np.float64(vectors[a]), np.float64(vectors[b])
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[a].add(b)
                    links[b].add(a)
    return links


def reachable(links, start):
    seen, todo = {start}, [start]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return min(seen)


@pytest.mark.parametrize("cell_rows", [2048, 10])
def test_links_equal_all_pairs(spark, made_up, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_copies.linked_in_cells, "__defaults__", (cell_rows,))
    vectors, labels = made_up
    found = {r["vec_id"]: r for r in vector_copies.near_copies(spark.createDataFrame(rows(vectors, labels), VECTORS)).collect()}
    want = plain_links(vectors, labels, 0.98)
    assert sum(map(len, want.values())) > 500 and len(found) == len(vectors)
    for i, partners in want.items():
        component = reachable(want, i)
        assert tuple(found[i]) == (i, len(partners), component, component == i)


def test_odd_rows_of_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_copies.near_copies(none).count() == 0
    assert vector_codes.compress(none)[0].count() == 0
    odd = [(1, [1.0, 0.0], 1, 0, "", ""), (1, [1.0, 0.0], 1, 0, "", ""), (None, [1.0, 0.0], 1, 0, "", ""), (4, [1.0], 1, 0, "", "")]
    found = sorted(map(tuple, vector_copies.near_copies(spark.createDataFrame(odd, VECTORS)).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (4, 2, 1, False), (None, 0, None, True)]


def plain_codes(vectors, entries, rounds):
    whole = np.floor(np.float64(vectors) * 1024).astype(int)
    books = [whole[:entries, p * 4 : p * 4 + 4].copy() for p in range(4)]
    for round_ in range(rounds + 1):
        codes, errors = [], 0
        for p, book in enumerate(books):
            part = whole[:, p * 4 : p * 4 + 4]
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            codes.append(distance.argmin(axis=1))
            errors = errors + distance.min(axis=1)
            if round_ < rounds:
                for e in set(codes[-1]):
                    members = part[codes[-1] == e]
                    book[e] = members.sum(axis=0) // len(members)
    return np.stack(codes, axis=1), errors, books


@pytest.mark.parametrize("entries", [9, 100])
def test_codes_equal_brute_force(spark, made_up, entries):
    vectors, labels = made_up
    table = spark.createDataFrame(rows(vectors, labels), VECTORS).repartition(3)
    found, books = vector_codes.compress(table, entries=entries)
    usable = [i for i, v in enumerate(vectors) if v is not None and len(v) and v[0] is not None and np.isfinite(v).all()]
    codes, errors, plain = plain_codes(np.array([vectors[i] for i in usable]), entries, vector_codes.ROUNDS)
    assert all((a == b).all() for a, b in zip(books, plain))
    want = {i: (list(c), e) for i, c, e in zip(usable, codes, errors)}
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found.collect()} == want


def test_remembered_cells_leave_out_far_entries_only():
    draw = np.random.default_rng(6)
    book = draw.integers(-500, 500, (256, 16))
    parts = draw.integers(-500, 500, (3000, 16))
    nearest = vector_codes.NearestEntries(book, max_cells=1000)
    distance = ((parts[:, None] - book) ** 2).sum(axis=2)
    for start in range(0, 3000, 600):
        entry, error = nearest.assign(parts[start : start + 600])
        assert (entry == distance[start : start + 600].argmin(axis=1)).all()
        assert (error == distance[start : start + 600].min(axis=1)).all()
        assert len(nearest.known) <= 1000
    assert nearest.candidates_of(parts[:500]).mean() < 0.5
