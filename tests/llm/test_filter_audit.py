"""The filter audit against documents removed one by one, in every order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from tillwright.llm.filter_audit import audit_filters, difference, failing_documents, union
from tillwright.sources.warehouse import Stages


def test_merges_equal_set_operations():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, rng.integers(1, 2000), rng.integers(0, 700))) for _ in range(2))
        assert difference(a, b).tolist() == sorted(set(a.tolist()) - set(b.tolist()))
        assert union(a, b).tolist() == sorted(set(a.tolist()) | set(b.tolist()))


def simulated(rows: list[tuple[str, str, bool, bool]], filters: str) -> dict:
    out, totals = {}, {}
    for part in {row[0] for row in rows}:
        for order in permutations(filters):
            left = [row for row in rows if row[0] == part]
            every = left
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                totals[part, name] = totals.get((part, name), 0) + len(removed)
                failing = sum(name in row[1] for row in every)
                alone = sum(row[1] == name for row in every)
                lost = (sum(row[2] for row in removed), sum(row[3] for row in removed))
                out[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), alone, *lost)
    return {key: (*value, totals[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_audit_equals_removing_documents_in_every_order(spark):
    rng = random.Random(3)
    docs, labels, rows = [], [], []
    for doc_id in range(400):
        part = rng.choice(["", "de", "de", "de"])
        fails = "".join(name for name in "PQR" if rng.random() < 0.3)
        good, toxic = rng.random() < 0.4, rng.random() < 0.2
        docs.append((doc_id // 2, part, fails))
        labels.append((doc_id // 2, int(good), int(toxic)))
    known = {}
    for doc_id, good, toxic in labels:
        before = known.get(doc_id, (0, 0))
        known[doc_id] = (max(before[0], good), max(before[1], toxic))
    rows = [(part, fails, bool(known[i][0]), bool(known[i][1])) for i, part, fails in docs]
    audit = audit_filters(
        spark.createDataFrame(docs, "doc_id long, part string, fails string"),
        spark.createDataFrame([*labels, (None, 1, 1), (9999, 1, None)], "doc_id long, quality int, toxic int"),
        "PQR",
        Stages(spark),
    )
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.collect()}
    assert got == simulated(rows, "PQR")


def test_text_filters_on_odd_texts(spark):
    plain = " ".join(f"w{i}" for i in range(200))
    texts = {
        1: (plain, ""),
        2: (plain, "E"),
        3: (None, "A"),
        4: ("", "AE"),
        5: ("word " * 300, "B"),
        6: ("word " * 10 + "|", "ABD"),
        7: ("ÄÖÜ ABC", "AC"),
        8: (plain + " x", ""),
        9: ("long" * 500_000, "A"),
    }
    docs = spark.createDataFrame([(i, None, text, "x") for i, (text, _) in texts.items()], "doc_id long, part string, text string, fails string")
    got = {r["doc_id"]: (r["part"], r["fails"]) for r in failing_documents(docs, Stages(spark)).collect()}
    assert got == {i: ("", fails) for i, (_, fails) in texts.items()}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, part string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    stages = Stages(spark)
    assert audit_filters(failing_documents(docs, stages), labels, "AE", stages).count() == 0
