"""Vector operators against all pairs, the web archive by a round trip, on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest

from chanscope.llm import vector_duplicates, vector_search, web_archive
from chanscope.session import scratch_dir

SCHEMA = "vec_id long, embedding array<float>, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, slightly moved and exact copies, and rows that take no part."""
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 24)).astype(np.float32)
    points[100:160] = points[7] + rng.normal(0, 0.15, (60, 24))
    points[160:170] = points[8]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(400, None, 0), (401, [0.0] * 24, 0), (402, [float("nan")] * 24, 0), (403, [None] * 24, 0), (404, [], 0)]
    return spark.createDataFrame(rows, SCHEMA)


def matrix(vectors):
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.collect() if r["vec_id"] < 400]
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows])


def test_links_equal_all_pairs(vectors):
    ids, points = matrix(vectors)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    rows = {r["vec_id"]: r for r in vector_duplicates.near_duplicate_vectors(vectors).collect()}
    found = np.array([rows[i]["n_links"] for i in ids])
    assert found.sum() >= 0.9 * expected.sum() and (found <= expected).all()
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(400, 405))
    assert {rows[i]["component_id"] for i in range(160, 170)} == {8}


def test_top_matches_equal_all_scores(vectors):
    ids, points = matrix(vectors)
    whole = np.floor(1024 * points).astype(np.int64)
    expected = set()
    for q in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[q]
        best = sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i != ids[q])
        # the empty vector 404 scores 0 with everything and the zero vector 401 too
        best = sorted(best + [(0, 401), (0, 404)])[:10]
        expected |= {(int(ids[q]), k, i, -s) for k, (s, i) in enumerate(best, 1)}
    rows = vector_search.top_matches(vectors).collect()
    assert {tuple(r) for r in rows if r["query_id"] < 400} == expected


@pytest.mark.parametrize("operator", [vector_duplicates.near_duplicate_vectors, vector_search.top_matches])
def test_no_vectors(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_huge_components_have_a_defined_score(spark):
    rows = [(0, [1e20, 1.0]), (1, [1e20, 0.0]), (2, [-1e20, 0.0]), (3, [1.0, 1.0]), (4, [1e305, 0.0])]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["score"] for r in found} == {1: 2 ** 63 - 1, 2: -2 ** 63, 3: 2 ** 63 - 1}


def test_few_candidates_are_scored_exactly(monkeypatch):
    """Random vectors that vary more along some axes than along others."""
    rng = np.random.default_rng(3)
    vectors = np.floor(1024 * rng.normal(size=(3000, 32)) * np.linspace(2, 0.1, 32) @ np.linalg.qr(rng.normal(size=(32, 32)))[0])
    scored, exact = [], vector_search.exact_scores
    monkeypatch.setattr(vector_search, "exact_scores", lambda a, b: scored.append(len(a) * len(b)) or exact(a, b))
    ids = np.arange(3000)
    found = list(vector_search.search_block(vectors[:50], ids[:50], vectors, ids, vector_search.principal_axes(vectors, 32)))
    assert sum(scored) < 0.3 * 50 * 3000
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert all((best == np.lexsort((ids, -scores[k]))[:10]).all() for k, best, _ in found)


def test_pages_come_back_from_the_archive(spark):
    """Made-up pages with equal payloads, odd URLs, nulls and line breaks as in headers."""
    pages = [(1, "http://www.a.example/x y", "<p>é</p>"), (2, "https://a.example/x", "<p>é</p>"), (3, None, None),
             (4, "http://b.example:80/\n", "a\r\n\r\nb" * 3000), (5, "not a url [", ""), (6, "http://a.example/x", "<p>é</p>")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_dir(spark, "archive-test")
    parts = web_archive.archive_pages(docs, folder)
    rows = {r["page_id"]: r for r in web_archive.look_up(docs, parts, f"{folder}/index", f"{folder}/records").collect()}
    originals = {1: 6, 2: 6, 3: 5}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["refers_to"] == originals.get(page_id)
        assert row["payload"] == (None if page_id in originals else html)
    missing = spark.createDataFrame([(99, "http://zz.example/", "")], docs.schema)
    assert web_archive.look_up(missing, parts, f"{folder}/index", f"{folder}/records").count() == 0


def test_empty_archive(spark):
    docs = spark.createDataFrame([], "page_id long, url string, html string")
    folder = scratch_dir(spark, "archive-test")
    parts = web_archive.archive_pages(docs, folder)
    assert web_archive.look_up(docs, parts, f"{folder}/index", f"{folder}/records").count() == 0
