"""Text counts against plain Python, and verdicts on labelled texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from marginlake.llm import jobs
from marginlake.llm.quality_cascade import RULES, Rule, cheapest_first, judge_quality


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_match_plain_python(spark, folder, request):
    docs = jobs.read(spark, request.getfixturevalue(folder), "documents")
    expected = Counter((r.doc_id, *plain_counts(r.text or "")) for r in docs.collect())
    found = jobs.document_quality(spark, request.getfixturevalue(folder)).collect()
    assert Counter(tuple(r[:6]) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_labelled_texts(spark, medium_dir):
    labels = jobs.read(spark, medium_dir, "labels").select("doc_id", "quality")
    judged = jobs.document_quality(spark, medium_dir).where("NOT base_failed").join(labels, "doc_id").collect()
    assert all(r.kept for r in judged if r.quality == 1)
    poor = [r for r in judged if r.quality == 0]
    assert sum(r.kept for r in poor) <= 0.05 * len(poor)


def test_odd_texts(spark):
    # Made-up texts: null, empty, blank, unusual spaces, a very long one, a repeated row, a clashing column name.
    texts = [None, "", " \n\t\n ", "a\x0bb\x0cc d e", "a b c a b c a", "x\n x\nx\n\nx", "é#ß " * 200_000, "word " * 60]
    texts += [texts[-1]]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert [tuple(found[i][1:6]) for i in range(len(texts))] == [plain_counts(t or "") for t in texts]
    assert not any(r.kept for r in found.values())
    assert judge_quality(docs.where("false")).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first(spark):
    rules = [Rule(name, lambda text, counts: False) for name in "abc"]
    rejects = np.array([[1, 1, 0], [1, 1, 0], [1, 0, 0], [0, 0, 1]], bool)
    # "a" covers all that "b" rejects, so "b" comes last though it is cheaper than "c".
    assert [r.name for r in cheapest_first(rules, np.array([1.0, 0.9, 3.0]), rejects)] == ["a", "c", "b"]
    text = " ".join(f"word{i} and" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text.upper()), (3, text.replace(" ", "!# "))], "doc_id long, text string")
    for order in (RULES, RULES[::-1]):
        assert {r.doc_id: r.kept for r in judge_quality(docs, order).collect()} == {1: True, 2: False, 3: False}
