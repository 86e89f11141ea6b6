"""Planning jobs and report filters against reference SQL, their laws, and the pages they filter."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from marginlake.operators.planning import forecast_accuracy, forecast_next_days
from marginlake.plans import demand_jobs, forecast_jobs, planning_jobs as J
from marginlake.plans import report_jobs as R
from marginlake.plans.sales_jobs import VALID_FACTS_SQL
from marginlake.sources.files import current_table, replace_table
from tests.sqlcheck import assert_same_rows, duckdb_rows

CASES = [(J.customer_profitability, J.CUSTOMER_PROFITABILITY_SQL), (J.promotion_impact, J.PROMOTION_IMPACT_SQL),
         (J.plan_replenishment, J.PLAN_REPLENISHMENT_SQL), (J.stockout_losses, J.STOCKOUT_LOSSES_SQL)]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, medium_dir, odd_dir, job, sql):
    for folder in (medium_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_effects_add_up_to_the_change_in_margin(spark, medium_dir):
    rows = J.margin_change_drivers(spark, medium_dir).collect()
    _, expected = duckdb_rows(f"""
        SELECT ch.channel_name, c.category_name, coalesce(sum(margin_amount) FILTER (year(sale_date) = 2024), 0),
          coalesce(sum(margin_amount) FILTER (year(sale_date) = 2025), 0)
        FROM ({VALID_FACTS_SQL}) v JOIN channels ch USING (channel_id) JOIN products p USING (product_id)
        JOIN categories c USING (category_id) GROUP BY ALL""", medium_dir)
    assert sorted(tuple(r)[:4] for r in rows) == sorted(expected)
    for r in rows:
        effects = r.volume_effect + r.price_effect + r.discount_effect + r.cost_effect
        assert abs(effects - float(r.margin_2025 - r.margin_2024)) < 0.005


def test_effects_of_one_product(spark):
    lines = spark.sql("""SELECT 1 AS product_id, 'web' AS channel_name, 'k' AS category_name, * FROM VALUES
        (DATE'2024-05-01', 10, 5.00BD, 0.00BD, 20.00BD, 30.00BD), (DATE'2025-05-01', 20, 6.00BD, 10.00BD, 60.00BD, 50.00BD)
        AS t(sale_date, units_sold, gross_unit_price, discount_amount, total_costs_amount, margin_amount)""")
    row = J.planning.margin_change_drivers(lines, 2024, 2025).first()
    assert (row.volume_effect, row.price_effect, row.discount_effect, row.cost_effect) == (30.0, 20.0, -10.0, -20.0)


def test_forecast_covers_every_series_and_day(spark, medium_dir):
    demand = demand_jobs.daily_demand(spark, medium_dir).cache()
    last = F.lit(demand.agg(F.max("sale_date")).first()[0])
    rows = forecast_next_days(demand, last)
    assert rows.count() == 30 * demand.select("channel", "category").distinct().count()
    assert rows.where("predicted_units IS NULL OR predicted_units < 0 OR isnan(predicted_units)").count() == 0
    accuracy = forecast_accuracy(demand, last).first()
    assert accuracy.root_mean_squared_error <= 1.1 * accuracy.error_of_means


def test_measures_under_filters_match_filtered_lines(spark, small_dir):
    rows = {(r.by_date, r.by_channel, r.by_category): r for r in R.report_under_filters(spark, small_dir).collect()}
    assert len(rows) == 8
    for (date, channel, category), row in rows.items():
        _, [expected] = duckdb_rows(f"""
            SELECT sum(net_sales_amount), sum(units_sold), count(DISTINCT order_id),
              sum(margin_amount) FILTER (ch.channel_type = 'Direct')
            FROM ({VALID_FACTS_SQL}) v LEFT JOIN channels ch USING (channel_id) LEFT JOIN products p USING (product_id)
            LEFT JOIN categories c USING (category_id)
            WHERE ({not date} OR sale_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')
              AND ({not channel} OR channel_name = 'Marketplace Alpha') AND ({not category} OR category_name = 'Kitchen')
            """, small_dir)
        assert (row.net_sales, row.units, row.orders, row.direct_margin) == expected


def test_report_dimensions_are_written_and_linked(spark, small_dir):
    target = tempfile.mkdtemp(prefix="dimensions-")
    for _ in range(2):  # a rerun replaces the dimensions
        rows = R.build_report_dimensions(spark, small_dir, target).collect()
    assert len(rows) == 13 and all(r.repeated_keys == 0 and r.unmatched_rows == 0 for r in rows if r.dimension != "product")
    assert current_table(spark, target + "/channel").count() == 4


def test_failed_replacement_leaves_the_table_whole(spark):
    target = tempfile.mkdtemp(prefix="served-")
    assert replace_table(spark.range(3), target) == 3
    with pytest.raises(ValueError):
        replace_table(spark.range(0), target)
    with pytest.raises(Exception):
        replace_table(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), target)
    assert current_table(spark, target).count() == 3
    replace_table(spark.range(5), target)
    assert current_table(spark, target).count() == 5


def test_validation_reports_and_served_forecast_are_written(spark, small_dir):
    target = tempfile.mkdtemp(prefix="validation-")
    written = forecast_jobs.write_validation_reports(spark, small_dir, target)
    assert written == {"leaderboard": 6, "channel_errors": 4, "category_errors": 10}
    assert current_table(spark, target + "/leaderboard").exceptAll(forecast_jobs.validate_forecast(spark, small_dir)).isEmpty()
    rows = forecast_jobs.publish(spark, small_dir, target + "/served")
    assert rows == current_table(spark, target + "/served").count() == forecast_jobs.publish_forecast(spark, small_dir).count()
