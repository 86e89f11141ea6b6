"""The filter audit against a brute-force run of every order."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from marginlake.llm import jobs
from marginlake.llm.filter_audit import audit_filters, repeat_failures, rule_failures


def failures_of(rows) -> list[set[str]]:
    first = {}
    for r in rows:
        first[r.text or ""] = min(r.doc_id, first.get(r.text or "", r.doc_id))
    found = []
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": first[text] < r.doc_id}.items() if fails})
    shared = defaultdict(set)
    for r, f in zip(rows, found):
        shared[r.doc_id] |= f
    return [shared[r.doc_id] for r in rows]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_order_matches_a_plain_run(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = jobs.read(spark, path, "documents").collect()
    labels = jobs.read(spark, path, "labels").collect()
    good, toxic = ({r.doc_id for r in labels if r[c] == 1} for c in ("quality", "toxic"))
    expected, shapley, failures = {}, defaultdict(int), failures_of(rows)
    parts = {r.source or "" for r in rows}
    for order in permutations("ABCDE"):
        for step, name in enumerate(order):
            counts = {part: [0] * 6 for part in parts}
            for r, fails in zip(rows, failures):
                c, early = counts[r.source or ""], fails & set(order[:step])
                removed = name in fails and not early
                c[0] += not early and not removed
                c[1] += removed
                c[2] += name in fails and not removed
                c[3] += fails == {name}
                c[4] += removed and r.doc_id in good
                c[5] += removed and r.doc_id in toxic
            for part, c in counts.items():
                expected[part, "".join(order), step + 1] = c
                shapley[part, name] += c[1]
    found = jobs.filter_interactions(spark, path).collect()
    assert len(found) == len(expected) == 600 * len(parts)
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[
            r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter]


def test_odd_tables(spark):
    # Made-up rows: a missing id, a repeated id, a missing part, a clashing column name.
    docs = spark.createDataFrame([(1, "a", "x", 0), (1, "b", "x", 0), (2, None, None, 0), (3, "", "", 0), (None, "a", "x", 0)],
                                 "doc_id long, text string, src string, fails int")
    failures = rule_failures(docs, {"A": F.col("text") == "a"}) | {"E": repeat_failures(docs)}
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, failures, {}, "src").collect()}
    assert len(found) == 8
    assert (found["x", "AE", 1].removed, found["x", "AE", 1].kept, found["x", "AE", 2].removed) == (2, 1, 0)
    assert (found["", "AE", 2].removed, found["", "EA", 1].kept, found["", "EA", 2].removed) == (1, 1, 0)
    none = docs.where("false")
    assert audit_filters(none, {"A": none.selectExpr("doc_id AS id")}, {}, "src").count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs, {}, {}, "src")
