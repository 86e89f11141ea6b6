"""Mixing a corpus to target weights with soft domain membership, in DataFrame operations only.

A classifier fitted on labelled documents gives every document a probability for each
domain.  Nonnegative document rates are then fitted so that the expected tokens of each
domain match its target.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.session import checkpoint_dir


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], fit_rows: int = 20_000,
                      features: int = 1 << 14) -> DataFrame:
    """The tokens of each document and its probability for each domain.

    ``docs`` has ``id`` and ``text``, ``labelled`` has ``id`` and ``domain``.  Multinomial
    logistic regression on hashed, length-normalised word counts is fitted on up to
    ``fit_rows`` labelled documents drawn by a hash of their id; every document is scored
    over its whole text.  Without two labelled domains all documents have equal
    probabilities.  Returns ``id``, ``tokens`` (white-space-delimited) and ``p``, an array.
    """
    spaced = F.translate(F.lower(F.coalesce("text", F.lit(""))), "\t\n\r\f\v", " " * 5)
    words = F.array_remove(F.split(spaced, " "), "").alias("words")
    number = F.coalesce(*(F.when(F.col("domain") == d, F.lit(float(i))) for i, d in enumerate(domains)))
    drawn = (labelled.where(F.col("domain").isin(domains)).select("id", number.alias("label"))
             .orderBy(F.xxhash64("id"), "label").limit(fit_rows))
    train = docs.join(F.broadcast(drawn), "id").select("label", words)  # fit_rows at most
    if train.select("label").distinct().count() < 2:
        even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
        return docs.select("id", words).select("id", F.size("words").alias("tokens"), even.alias("p"))
    steps = [HashingTF(inputCol="words", outputCol="counts", numFeatures=features),
             Normalizer(inputCol="counts", outputCol="features"),
             LogisticRegression(family="multinomial", maxIter=30, regParam=1e-4)]
    scored = Pipeline(stages=steps).fit(train).transform(docs.select("id", words))
    # The classifier knows labels up to the largest one met; later domains have no labelled document.
    padded = F.slice(F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(domains))), 1, len(domains))
    return scored.select("id", F.size("words").alias("tokens"), padded.alias("p"))


def rate_after(steps: list[list[float]], n: int) -> F.Column:
    """The rate of a document with probabilities ``p`` for ``n`` domains: 1, changed by each step and never below 0."""
    taken = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    change = lambda step: sum((F.col("p")[i] * step[i] for i in range(n)), F.lit(0.0))
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - change(step)))


def fit_rates(members: DataFrame, targets: list[float], turns: int = 40, tolerance: float = 1e-6) -> F.Column:
    """Fit document rates by projected-gradient least squares, as an expression over ``p``.

    The gradient of the squared gap between a domain's expected share of tokens and its
    target changes a document's rate by its probabilities alone, so each turn is one
    aggregation of the table and a small step vector; rates below 0 are set to 0.  Steps
    are scaled by the inverse of the domains' second moments, which makes few turns enough.

    The steps taken so far are an array that the expression folds over.  It has the same form
    in every turn, so Spark compiles one aggregation and not a longer one for each turn.
    """
    n = len(targets)
    p = [F.col("p")[i] for i in range(n)]
    tokens = F.col("tokens").cast("double")
    moments = members.agg(F.sum(tokens), *(F.sum(tokens * p[i] * p[j]) for i in range(n) for j in range(n))).first()
    if not moments[0]:
        return F.lit(1.0)
    scale = np.linalg.pinv(np.array(moments[1:]).reshape(n, n) / moments[0], rcond=1e-9)
    steps, before = [], None
    for _ in range(turns):
        rate = rate_after(steps, n)
        shares = members.agg(*(F.sum(tokens * rate * p[i]) for i in range(n))).first()
        gap = np.array(shares) / moments[0] - targets
        if np.abs(gap).max() < tolerance or before is not None and np.abs(gap - before).max() < tolerance:
            break  # the targets are met, or as close as they can be
        before = gap
        steps.append((scale @ gap).tolist())
    return rate_after(steps, n)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_column: str = "doc_id",
                   text_column: str = "text", domain_column: str = "domain", fit_rows: int = 20_000) -> DataFrame:
    """Give every document a rate, so that the mix has the target share of tokens in each domain.

    ``labelled`` holds the id and domain of some documents; ``targets`` maps domains to
    weights, which are scaled to sum to 1.  The mix has as many expected tokens as the
    corpus.  A rate is how often a document is to be read: ``copies`` rounds it up or down
    by a hash of the id, so that it is right on average.

    Returns one row per input row: the id, ``tokens``, ``p`` (probability of each domain in
    sorted order), ``rate`` and ``copies``.  Null and empty texts have no tokens and don't
    count.  Targets that no rates can meet are met as closely as possible.  Labelled rows
    with a null or unknown domain, or of no document, and further columns are ignored.
    """
    if not targets or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError("targets must be nonnegative and not all 0")
    checkpoint_dir(docs.sparkSession)
    domains = sorted(targets)
    members = domain_posteriors(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
        labelled.select(F.col(id_column).alias("id"), F.col(domain_column).alias("domain")), domains,
        fit_rows).checkpoint()
    rate = fit_rates(members, [targets[d] / sum(targets.values()) for d in domains])
    draw = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return members.withColumn("rate", rate).select(
        F.col("id").alias(id_column), "tokens", "p", "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))
