"""The manifest against a tree built and folded in plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marginlake.llm import jobs
from marginlake.llm.merkle_manifest import prove_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands before and after its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, node in enumerate(at):
            run = node - node % 8
            paths[leaf].append(("".join(nodes[run:node]), "".join(nodes[node + 1:run + 8])))
            at[leaf] = node // 8
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def proofs(rows, changed) -> Counter:
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r.lang].append(r)
    langs = sorted(by_lang, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r.doc_id, leaf_of([r[c] for c in COLUMNS])))
        trees[lang] = tree([leaf_of([r[c] for c in COLUMNS]) for r in by_lang[lang]])
    root, tops = tree([trees[lang][0] for lang in langs])
    found = Counter()
    for lang, top in zip(langs, tops):
        subroot, paths = trees[lang]
        for r, path in zip(by_lang[lang], paths):
            node = leaf_of(changed(r))
            for before, after in path + top:
                node = h(before, node, after)
            found[r.doc_id, leaf_of([r[c] for c in COLUMNS]), subroot, root, h(*(b + a for b, a in path + top)), node,
                  node == root] += 1
    return found


def without_capitals(r):
    values = [r[c] for c in COLUMNS]
    if zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text:
        values[-1] = re.sub("[A-Z]", lambda m: m[0].lower(), r.text)
    return values


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_proofs_match_a_plain_tree(spark, folder, request):
    path = request.getfixturevalue(folder)
    docs = jobs.read(spark, path, "documents").withColumn("n_chars", F.col("n_chars").cast("long"))
    found = jobs.document_manifest(spark, path).collect()
    assert Counter(map(tuple, found)) == proofs(docs.collect(), without_capitals)
    assert 0 < sum(r.verified for r in found) < len(found)


@pytest.mark.parametrize("n", [0, 1, 2, 8, 9, 65, 130])
def test_small_and_uneven_trees(spark, n):
    # Made-up rows: 130 have repeated ones, a language with a single row and columns with clashing names.
    rows = [(i % 100, f"Text {i % 100}", None if i % 5 == 0 else "en" if i != 57 else "de", "s", None) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = prove_rows(docs.withColumns({"grp": F.lit(1), "path": F.lit("x")}), "lang", COLUMNS).collect()
    assert Counter(map(tuple, found)) == (proofs(docs.collect(), lambda r: [r[c] for c in COLUMNS]) if n else Counter())
    assert all(r.verified for r in found)
