"""Quality scores, repeated runs and the filter audit on small made-up rows."""

import random
from itertools import permutations

import numpy as np
import pytest

from chanscope.llm import filter_audit, repetitions, text_quality
from chanscope.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, part int, score string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and long texts, equal texts, repeated rows, columns named like results."""
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(["River", "stone", "Lamp", "über", "日本", "of", f"w{rng.randrange(900)}"]) for _ in range(n))
    copied = prose(250)
    rows = [(1, None, None, 1, None), (2, "", "", 1, None), (3, " \t\n ", "en", 1, "x"), (4, "one", "en", 1, None),
            (4, "one", "en", 1, None), (None, "one", "en", 1, None), (None, "no id", "de", 1, None), (5, "a b " * 40000, "de", 1, None),
            (6, "z" * 30000, "de", 1, None), (7, "A | B", "de", 1, None)]
    rows += [(10 + i, copied if i % 3 else prose(rng.randrange(1, 400)), ["de", "en", None][i % 3], 1, None) for i in range(50)]
    return spark.createDataFrame(rows, DOCS)


def test_lyndon_words_and_runs_equal_a_search_over_all_periods():
    rng = random.Random(1)

    def all_runs(words, times, least):
        found = {}
        for period in range(1, len(words) // times + 1):
            start = 0
            while start + period < len(words):
                end = start
                while end + period < len(words) and words[end] == words[end + period]:
                    end += 1
                if end + period - start >= max(least, times * period):
                    found.setdefault((start, end + period - start), period)
                start = end + 1
        return sorted((start, length, period) for (start, length), period in found.items())

    for _ in range(3000):
        symbols = [rng.randrange(rng.randrange(1, 4)) for _ in range(rng.randrange(1, 20))]
        if rng.random() < 0.6:
            symbols = symbols[:4] + symbols[:rng.randrange(1, 6)] * rng.randrange(1, 8) + symbols[3:8]
        following = [next((k for k in range(i + 1, len(symbols)) if symbols[k:] < symbols[i:]), len(symbols))
                     for i in range(len(symbols))]
        assert repetitions.lyndon_lengths(symbols) == [end - i for i, end in enumerate(following)]
        words = [b"%d" % symbol for symbol in symbols]
        for times, least in ((4, 6), (2, 2), (3, 1)):
            assert repetitions.runs_of_words(words, times, least) == all_runs(words, times, least)


def test_repeats_after_the_first_period_leave_the_text(spark, odd_docs):
    text = "so it goes on and on and on and on and on until ha ha ha ha ha ha"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (None, "a\tb")], "doc_id long, text string")
    rows = sorted(repetitions.repeated_runs(docs).collect(), key=str)
    assert [tuple(map(tuple, r["runs"])) for r in rows if r["doc_id"] == 1] == [((3, 9, 2), (13, 6, 1))] * 2
    assert {r["doc_id"]: r["text"] for r in rows} == {1: "so it goes on and until ha", 2: "", None: "a b"}
    report = {r["doc_id"]: r for r in repetitions.run_report(odd_docs).collect()}
    assert (report[5]["n_runs"], report[5]["length"], report[5]["exponent_milli"]) == (1, 80000, 40000000)
    assert report[1]["n_runs"] == 0 and report[1]["start"] is None and report[1]["collapsed_sha256"] == report[3]["collapsed_sha256"]


def test_filter_audit_equals_filtering_in_every_order(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(1, 60)] + [(4, 0, 0), (7, None, None)],
                                   "doc_id long, quality int, toxic int")
    marked = {}
    for doc_id, quality, toxic in labels.collect():
        good, bad = marked.get(doc_id, (False, False))
        marked[doc_id] = good or quality == 1, bad or toxic == 1
    docs = odd_docs.select("doc_id", "text", "lang").collect()
    smallest = {}
    for doc_id, text, _ in docs:
        number = float("inf") if doc_id is None else doc_id
        smallest[text or ""] = min(number, smallest.get(text or "", float("inf")))
    parts = {}
    for doc_id, text, lang in docs:
        words, text = (text or "").split(), text or ""
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
                  "E": smallest[text] < (float("inf") if doc_id is None else doc_id)}
        parts.setdefault(lang or "", []).append(({name for name in failed if failed[name]}, *marked.get(doc_id, (False, False))))
    expected, removed_by = {}, {}
    for part, rows in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), sum(name in row[0] for row in rows) - len(removed),
                    sum(row[0] == {name} for row in rows), sum(row[1] for row in removed), sum(row[2] for row in removed))
    got = filter_audit.filter_orders(odd_docs, labels).collect()
    assert len(got) == len(expected) == 600 * len(parts)
    for r in got:
        assert tuple(r)[3:9] == expected[r["part"], r["filter_order"], r["step"]]
        assert r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]]


def test_quality_of_held_out_documents(spark, sf001):
    quality = {r["doc_id"]: r["quality"] for r in read_table(spark, sf001, "labels").collect()}
    rows = text_quality.scored_documents(spark, sf001).collect()
    known = [r for r in rows if r["held_out"] and r["doc_id"] in quality]
    assert len(rows) == 1000 and len(known) > 60 and all(0 <= r["score"] <= 1 for r in rows)
    assert sum(r["predicted"] == quality[r["doc_id"]] for r in known) >= 0.93 * len(known)


def test_prior_and_risk_without_bad_examples():
    """Points around two centres: good ones are known, 60 % of the unlabelled ones are good."""
    rng = np.random.default_rng(2)
    points = lambda count, at: rng.normal(at, 1, (count, 3))
    network = text_quality.train(points(2000, 0), np.concatenate([points(3000, 0), points(2000, 3)]))
    assert abs(network.prior - 0.6) < 0.06
    assert (network.scores(points(500, 0)) > 0.5).mean() > 0.95 and (network.scores(points(500, 3)) < 0.5).mean() > 0.95


def test_scores_of_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10, 40)], "doc_id long, quality int, toxic int")
    rows = text_quality.with_quality(odd_docs, text_quality.train_on(odd_docs, labels)).collect()
    scores = {r["doc_id"]: r["quality_score"] for r in rows}
    assert len(rows) == odd_docs.count() and all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] == scores[3]
    nothing = text_quality.train_on(odd_docs.limit(0), labels)
    assert {r["quality_score"] for r in text_quality.with_quality(odd_docs, nothing).collect()} == {0.5}


@pytest.mark.parametrize("operator", [repetitions.run_report, lambda docs: text_quality.with_quality(docs, None),
                                      lambda docs: filter_audit.filter_orders(docs, docs.selectExpr("doc_id", "1 quality", "0 toxic"))])
def test_empty_table_gives_no_rows(odd_docs, operator):
    assert operator(odd_docs.where("doc_id < 0")).count() == 0
