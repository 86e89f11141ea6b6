"""Results follow the input: changed tables, lines that arrive again, and degenerate values."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from marginlake.ml.explain import explain_margin
from marginlake.operators.forecast_eval import prediction_errors, regression_metrics
from marginlake.operators.statistics import correlation_matrix, mann_whitney
from marginlake.plans import demand_jobs, sales_jobs, streaming_jobs


def _copy(source: str) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            shutil.copyfile(os.path.join(source, name), os.path.join(folder, name))
    return folder


def test_changed_order_lines_show_in_the_next_job(spark, small_dir):
    folder = _copy(small_dir)
    before = sales_jobs.load_sales_facts(spark, folder).count()
    file = os.path.join(folder, "order_lines.parquet")
    lines = pq.read_table(file)
    pq.write_table(lines.slice(0, lines.num_rows // 2), file)
    assert 0 < sales_jobs.load_sales_facts(spark, folder).count() < 0.6 * before


def test_lines_quarantined_once_stay_out_of_both_streams(spark, odd_dir):
    folder = _copy(odd_dir)
    file = os.path.join(folder, "order_lines.parquet")
    lines = pq.read_table(file)
    os.remove(file)
    late = pc.greater_equal(pc.cast(lines["loaded_at"], "date32"), pc.cast(pc.strptime("2025-08-26", "%Y-%m-%d", "s"), "date32"))
    facts, demand = tempfile.mkdtemp(prefix="facts-"), tempfile.mkdtemp(prefix="demand-")
    for i, part in enumerate((lines.filter(pc.invert(late)), lines.filter(late))):
        pq.write_table(part, os.path.join(folder, f"order_lines_{i}.parquet"))
        loaded = streaming_jobs.load_sales_stream(spark, folder, facts, facts + "/_checkpoint")
        daily = streaming_jobs.stream_daily_demand(spark, folder, demand, demand + "/_checkpoint")
    expected = sales_jobs.load_sales_facts(spark, odd_dir)
    ids = lambda df: sorted(r.line_id for r in df.select("line_id").collect())
    assert ids(loaded) == ids(expected)
    assert daily.exceptAll(demand_jobs.daily_demand(spark, odd_dir).select(daily.columns)).count() == 0
    refused = spark.read.parquet(facts + "/quarantine").count()
    replayed = streaming_jobs.load_sales_stream(spark, folder, facts, facts + "/_second_checkpoint")
    assert ids(replayed) == ids(expected) and spark.read.parquet(facts + "/quarantine").count() == refused


def test_equal_values_have_no_test_result(spark):
    values = spark.range(70_001).selectExpr("0.1D AS v", "IF(id % 3 = 0, 'a', 'b') AS g")
    row = mann_whitney(values, "v", "g", "a", "b", "a against b").first()
    assert row.p_value is None


def test_equal_actuals_have_no_r_squared(spark):
    scores = spark.range(1000).selectExpr("DATE'2025-01-01' AS score_date", "'c' AS channel", "'k' AS category",
                                          "'m' AS model", "0.1D AS actual", "0.2D AS prediction")
    assert regression_metrics(prediction_errors(scores)).first().r2 is None


def test_dependent_terms_come_back_empty(spark):
    lines = spark.range(200).selectExpr(
        "rand(1) AS margin_ratio", "rand(2) AS commission_share", "rand(3) AS shipping_share",
        "rand(4) AS product_cost_share", "0D AS discount_share", "1 + id % 5 AS units_sold",
        "IF(id % 2 = 0, 'a', 'b') AS channel_name", "IF(id % 3 = 0, 'x', 'y') AS category_name")
    terms = {r.term: r.coefficient for r in explain_margin(lines).collect()}
    assert terms.pop("discount_share") is None and len(terms) == 7 and None not in terms.values()


def _counted(df):
    """The same rows, and a count of how many were read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_regression_reads_its_lines_once(spark):
    lines, read = _counted(spark.range(200).selectExpr(
        "rand(1) AS margin_ratio", "rand(2) AS commission_share", "rand(3) AS shipping_share",
        "rand(4) AS product_cost_share", "rand(5) AS discount_share", "1 + id % 5 AS units_sold",
        "IF(id % 2 = 0, 'a', 'b') AS channel_name", "IF(id % 3 = 0, 'x', 'y') AS category_name"))
    assert explain_margin(lines).count() == 8
    assert read.value == 200


def test_correlations_read_their_rows_once(spark):
    rows, read = _counted(spark.range(100).selectExpr("double(id) AS a", "IF(id = 7, double('nan'), 5D - 2 * id) AS b"))
    found = {(r.var_x, r.var_y): r.correlation for r in correlation_matrix(rows, ["a", "b"]).collect()}
    assert abs(found["a", "b"] + 1) < 1e-12 and found["a", "a"] == 1
    assert read.value == 100
