"""How corpus filters interact: what each one removes, first or last, in every order.

Each filter is known by the ids of the documents that fail it, stored as a table of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlake.session import checkpoint_dir, scratch_path

MOST_FILTERS = 7  # their orders, 5,040 with seven, all appear in the result


def rule_failures(docs: DataFrame, rules: Mapping[str, Column], id_column: str = "doc_id") -> dict[str, DataFrame]:
    """Store the ids of the documents that meet each condition, one table for each, in one pass over the texts."""
    spark = docs.sparkSession
    path, failing = scratch_path(spark, "verdicts"), scratch_path(spark, "failures")
    # Stored before they are dealt out, as Spark would evaluate the rules again to drop texts that pass them all.
    docs.select(F.col(id_column).alias("id"), F.array(*(F.when(c, name) for name, c in rules.items())).alias("failed")
                ).write.parquet(path)
    (spark.read.parquet(path).select("id", F.explode(F.array_compact("failed")).alias("filter"))
     .write.partitionBy("filter").parquet(failing))
    tables = spark.read.schema("id long, filter string").parquet(failing)
    return {name: tables.where(F.col("filter") == name).select("id") for name in rules}


def repeat_failures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the ids of documents whose text another document with a smaller id has; null counts as empty.

    Texts are told apart by their SHA-256.  The smallest id of each repeated text is stored
    before the join, so that Spark can split a text that very many documents share.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path, failing = scratch_path(spark, "digests"), scratch_path(spark, "failures")
    docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256)).alias("digest")
                ).write.parquet(path)
    digests = spark.read.parquet(path)
    repeated = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").checkpoint()
    digests.join(repeated, "digest").where("id > first").select("id").write.parquet(failing)
    return spark.read.parquet(failing)


def flagged(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each id that some table holds, with a number whose bit i is set if the i-th table does."""
    each = (t.select("id", F.lit(1 << i).alias("bit")) for i, t in enumerate(tables.values()))
    return reduce(DataFrame.unionAll, each).groupBy("id").agg(F.bit_or("bit").alias("bits"))


def audit_filters(docs: DataFrame, failures: Mapping[str, DataFrame], labels: Mapping[str, DataFrame],
                  part_column: str, id_column: str = "doc_id") -> DataFrame:
    """Account for every filter at every place in every order, for each part of the corpus.

    ``failures`` maps one-letter filter names to tables of failing ids, ``labels`` names of
    labels to tables of the ids that have them.  Documents of a part that fail the same
    filters fare alike in every order, so they are counted as one class first.  What
    survives the filters before a step is then a left-anti join of the classes with those
    that fail one of them, and what the step removes a left-semi join of the survivors with
    the classes that fail its filter.  Neither depends on the order of the filters before.

    Returns one row per part, ``filter_order`` and ``step`` (from 1): ``filter``, ``kept``,
    ``removed``, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing no
    other filter), ``lost_<label>`` (removed documents with the label) and ``shapley``, the
    documents that the filter removes summed over all orders.  A null part counts as an
    empty string.  Rows with the same id share their failures and labels; rows without an
    id fail nothing.  An empty table gives no rows; further columns are ignored.
    """
    names, n = list(failures), len(failures)
    if not 0 < n <= MOST_FILTERS or any(len(name) != 1 for name in names):
        raise ValueError(f"name 1 to {MOST_FILTERS} filters by one letter each")
    checkpoint_dir(docs.sparkSession)
    lost = ["lost_" + label for label in labels]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"))
    fates = rows.join(flagged(failures).withColumnRenamed("bits", "fails"), "id", "left")
    if labels:
        fates = fates.join(flagged(labels).withColumnRenamed("bits", "has"), "id", "left")
    classes = fates.groupBy("part", F.coalesce("fails", F.lit(0)).alias("fails")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col("has").bitwiseAND(1 << i) > 0).alias(c) for i, c in enumerate(lost))
    ).checkpoint()

    bits = [1 << i for i in range(n)]
    inside = lambda numbers, test: F.explode(F.filter(F.array(*map(F.lit, numbers)), test))
    failing = classes.select("part", "fails", inside(bits, lambda b: b.bitwiseAND(F.col("fails")) > 0).alias("filter"))
    # ``done`` is the set of filters before a step, as bits.
    gone = failing.select("part", "fails", inside(range(1 << n), lambda s: s.bitwiseAND(F.col("filter")) > 0).alias("done"))
    every = classes.withColumn("done", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
    survivors = every.join(gone.distinct(), ["part", "fails", "done"], "left_anti")
    to_come = lambda: inside(bits, lambda b: b.bitwiseAND(F.col("done")) == 0).alias("filter")
    removed = survivors.select("*", to_come()).join(failing, ["part", "fails", "filter"], "left_semi")

    steps = classes.select("part").distinct().withColumn("done", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1))))
    alive = survivors.groupBy("part", "done").agg(F.sum("n").alias("alive"))
    taken = removed.groupBy("part", "done", "filter").agg(F.sum("n").alias("removed"), *(F.sum(c).alias(c) for c in lost))
    counts = (steps.join(alive, ["part", "done"], "left").select("*", to_come())
              .join(taken, ["part", "done", "filter"], "left").na.fill(0))
    # Orders in which the filters before a step are these.
    orders = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), F.bit_count("done") + 1)
    same = Window.partitionBy("part", "filter")
    last = F.col("done") + F.col("filter") == (1 << n) - 1
    counts = counts.withColumns({
        "shapley": F.sum(F.col("removed") * orders).over(same),
        "unique_fails": F.max(F.when(last, F.col("removed"))).over(same),
        "redundant": F.max(F.when(F.col("done") == 0, F.col("removed"))).over(same) - F.col("removed")})
    places = [("".join(order), i + 1, name, bits[names.index(name)], sum(bits[names.index(o)] for o in order[:i]))
              for order in permutations(names) for i, name in enumerate(order)]
    every_order = docs.sparkSession.createDataFrame(places, "filter_order string, step int, name string, filter int, done int")
    return counts.join(F.broadcast(every_order), ["done", "filter"]).select(  # of fixed size, by MOST_FILTERS
        "part", "filter_order", "step", F.col("name").alias("filter"), (F.col("alive") - F.col("removed")).alias("kept"),
        "removed", "redundant", "unique_fails", *lost, "shapley")
