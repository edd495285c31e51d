"""Whitening, filter audit and quality classifier against plain computations over small, odd inputs."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from essflow.llm import filter_audit, quality_classifier, whitening

# Whitening

VECTORS = "vec_id long, embedding array<double>, x string, id string, component int"


def vector_table(spark, vectors):
    """Vectors made up for the test, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, "x", "i", 9) for i, v in vectors], VECTORS).repartition(3)


def plain_whitening(vectors, components):
    """id -> (deviation, absolute whitened coordinates), and the shares of variance, from the covariance matrix itself."""
    kept = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in vectors if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    distinct = [list(x) for x in sorted({tuple(x) for _, x in kept})]
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    centred = np.array(distinct) - np.array(sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    first = np.argsort(-values)[:components]
    first = first[values[first] > 1e-9 * values.max()]
    rows = [(i, sum((n * c - s) ** 2 for c, s in zip(x, sums)), *np.round(np.abs((np.array(x) - np.array(sums) / n) @ axes[:, first] / np.sqrt(values[first])), 6)) for i, x in kept]
    return rows, values[first] / values.sum(), n


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    random.seed(4)
    vectors = [(i, [random.gauss(0, 2.0 ** -k) + 3 for k in range(6)] + [5.0]) for i in range(300)]
    vectors += [(1, vectors[1][1])] * 50 + [(900, None), (901, [None] + [0.0] * 6), (902, [float("nan")] * 7), (903, [float("inf")] * 7), (None, vectors[2][1])]
    rows = whitening.whiten(vector_table(spark, vectors)).collect()
    want, shares, n = plain_whitening(vectors, 4)
    number = lambda i: -1 if i is None else i
    assert len(rows) == 4 * len(want)
    for k in range(4):
        got = sorted((number(r["vec_id"]), r["deviation"], abs(r["whitened"])) for r in rows if r["component"] == k + 1)
        assert np.allclose(got, sorted((number(i), d, w[k]) for i, d, *w in want), rtol=1e-12, atol=1e-5)
        assert [x[1] for x in got] == [d for _, _, d in sorted((number(i), w[0], d) for i, d, *w in want)]
    assert all(r["n"] == n and r["identity_error"] < 1e-9 and r["explained"] == pytest.approx(shares[r["component"] - 1]) for r in rows)


def test_directions_without_variance_give_no_component(spark):
    flat = [(i, [float(i % 7), 2.0 * (i % 7), 1.0]) for i in range(40)]  # all on one line
    rows = whitening.whiten(vector_table(spark, flat)).collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 40 and all(r["identity_error"] < 1e-9 and r["explained"] == pytest.approx(1) for r in rows)
    assert whitening.whiten(vector_table(spark, [(1, [1.0, 2.0])] * 3)).count() == 0
    assert whitening.whiten(vector_table(spark, [(1, None)])).count() == 0
    assert whitening.whiten(vector_table(spark, flat).limit(0)).columns[0] == "vec_id"
    # A shorter vector counts as filled up with zeros.
    uneven = whitening.whiten(vector_table(spark, [(1, [1.0, 0.0]), (2, [1.0]), (3, [3.0, 1.0])])).collect()
    assert {r["n"] for r in uneven} == {2} and sorted(r["vec_id"] for r in uneven) == [1, 2, 3]


def test_ill_conditioned_vectors_keep_their_small_components(spark):
    random.seed(5)
    wide = [(i, [random.gauss(0, 1e6), random.gauss(0, 1)]) for i in range(200)]
    rows = whitening.whiten(vector_table(spark, wide)).collect()
    assert {r["component"] for r in rows} == {1, 2} and rows[0]["identity_error"] < 1e-9


# Filter audit

def plain_audit(docs, labels):
    """Every order of the filters applied one after the other to every document."""
    ids = defaultdict(list)
    for i, text, _ in docs:
        ids[text or ""].append(i)

    def failing(i, text):
        text, words = text or "", [w for w in re.split("[ \t-\r]+", text or "") if w]
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and any(j is None or j < i for j in ids[text])}

    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    parts, rows = defaultdict(list), []
    for i, text, part in docs:
        parts[part or ""].append((i, failing(i, text)))
    for part, members in parts.items():
        removed_by = defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, before = [m for m in left if m[1][name]], sum(m[1][name] for m in members)
                left = [m for m in left if not m[1][name]]
                removed_by[name] += len(gone)
                rows.append([part, "".join(order), step, len(left), len(gone), before - len(gone), sum(m[1][name] and sum(m[1].values()) == 1 for m in members),
                             sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)])
        for row in rows[-600:]:
            row.append(removed_by[row[1][row[2] - 1]])
    return sorted(map(tuple, rows))


def test_audit_equals_filtering_in_every_order(spark, texts):
    many = " ".join(f"w{i}" for i in range(220))
    docs = [(i, text, ("en", None, "", "fr")[k % 4]) for k, (i, text) in enumerate(texts)]
    docs += [(100 + i, many, "en" if i % 2 else "fr") for i in range(9)] + [(100, many, "de")] + [(200 + i, f"{many} {i} # A", "en") for i in range(4)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 210, 2)] + [(101, None, 1), (103, 1, 0), (103, 1, 0), (None, 1, 1)]
    table = spark.createDataFrame([(*doc, 1, "m") for doc in docs], "doc_id long, text string, lang string, n int, mask string").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(table, marks).collect())) == plain_audit(docs, labels)
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
    assert filter_audit.audit_filters(table, marks.limit(0)).agg({"good_lost": "max"}).first()[0] == 0


def test_neighbour_swaps_visit_every_order_once():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.neighbour_swaps(n):
            order[at:at + 2] = reversed(order[at:at + 2])
            seen.add(tuple(order))
        assert len(seen) == len(filter_audit.neighbour_swaps(n)) + 1 == np.prod(range(1, n + 1), dtype=int)


# Quality classifier

def made_up_documents():
    """Plain sentences, and made-up junk of repeated, shouted or marked words; each with its label."""
    random.seed(7)
    word = lambda: "".join(random.choice("aeiourstnlm") for _ in range(random.randint(2, 9)))
    plain = lambda: " ".join(word() for _ in range(random.randint(20, 200))).capitalize() + ".\nAnd more."
    junk = (lambda: " ".join([word()] * 60), lambda: " ".join(word().upper() + "!!" for _ in range(70)), lambda: " | ".join(word() + "%%%" for _ in range(60)))
    return [(i, random.choice(junk)() if i % 5 == 0 else plain(), int(i % 5 > 0)) for i in range(800)]


def test_classifier_tells_held_out_documents_apart(spark, texts):
    docs = made_up_documents()
    odd = [(1000 + k, text) for k, (_, text) in enumerate(texts)] + [(None, "no id"), (3, docs[3][1])]
    table = spark.createDataFrame([(i, t, 1, "g") for i, t, _ in docs] + [(i, t, 0, None) for i, t in odd], "doc_id long, text string, score int, good string").repartition(3)
    labels = spark.createDataFrame([(i, good) for i, _, good in docs] + [(None, 1), (5000, 0), (1000, None)], "doc_id long, quality int")
    rows = quality_classifier.classify_quality(table, labels, learn=table["doc_id"] % 4 != 0).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    truth = {i: good for i, _, good in docs}
    held_out = [r for r in rows if r["doc_id"] in truth and r["doc_id"] % 4 == 0]
    assert all(r["held_out"] for r in held_out) and np.mean([r["predicted"] == truth[r["doc_id"]] for r in held_out]) > 0.97
    assert next(r for r in rows if r["doc_id"] is None)["held_out"]
    no_labels = quality_classifier.classify_quality(table, labels.limit(0), learn=table["doc_id"] > 0).collect()
    assert {r["score"] for r in no_labels} == {0.5}
    assert quality_classifier.classify_quality(table.limit(0), labels, learn=table["doc_id"] > 0).count() == 0


def test_statistics_equal_plain_counts(texts):
    given = [(text or "").encode() for _, text in texts]
    for text, row in zip(given, quality_classifier.text_statistics(given)):
        found = dict(zip(quality_classifier.STATISTICS, row))
        words = [w.lower() for w in re.split(rb"[ \t-\r]+", text) if w]
        lines = [tuple(re.split(rb"[ \t-\r]+", line.strip(b" \t\v\f\r").lower())) for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
        assert found["words"] == pytest.approx(np.log1p(len(words)))
        assert found["distinct_words"] == pytest.approx(len(set(words)) / max(1, len(words)))
        assert found["commonest_word"] == pytest.approx(max(map(words.count, set(words)), default=0) / max(1, len(words)))
        assert found["distinct_pairs"] == pytest.approx(len(set(zip(words, words[1:]))) / max(1, len(words) - 1))
        assert found["distinct_lines"] == pytest.approx(len(set(lines)) / max(1, len(lines)))
        assert found["capitals"] == pytest.approx((len(re.findall(rb"[A-Z]", text)) / max(1, len(text))) ** 0.5)


def test_isotonic_steps_never_fall_and_keep_the_mean():
    raw, good, n = np.arange(6) / 5, np.array([0, 3, 1, 4, 2, 5]), np.array([4, 5, 5, 5, 5, 5])
    at, chance = quality_classifier.isotonic(raw, good, n)
    assert (np.diff(chance) > 0).all() and (np.diff(at) > 0).all()
    assert chance.tolist() == pytest.approx([0, 0.4, 0.6, 1])
