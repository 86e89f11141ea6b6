"""Measures, profiles and report pages against plain Python over the rows that they summarise."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marginlake.plans import forecast_jobs as FJ
from marginlake.plans import quality_jobs as QJ
from marginlake.plans import report_jobs as R
from marginlake.plans import sales_jobs as S
from marginlake.plans import statistics_jobs as ST
from marginlake.plans import stock_jobs as K
from marginlake.plans.context import Shop

RAW_TABLES = {"order_lines", "stock_snapshots", "customers", "products", "categories", "channels", "payment_methods",
              "shipping_services", "warehouses", "promotions", "forecast_scores"}


def dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def share(part, whole):
    return pytest.approx(float(part) / float(whole)) if whole else None


def mean(values):
    values = [float(v) for v in values if v is not None]
    return pytest.approx(sum(values) / len(values)) if values else None


def groups_of(rows: list[dict], visuals: dict) -> dict:
    """The rows of every group of every visual, and all rows under ('total', None)."""
    groups = defaultdict(list)
    for row in rows:
        groups["total", None].append(row)
        for visual, column in visuals.items():
            groups[visual, str(row[column])].append(row)
    return groups


def page_of(df) -> dict:
    return {(r.pop("visual"), r.pop("group_value")): r for r in dicts(df)}


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return dicts(Shop.of(spark, small_dir).valid_enriched)


@pytest.fixture(scope="module")
def stock(spark, small_dir):
    return dicts(K.stock_risk(spark, small_dir))


@pytest.fixture(scope="module")
def published(spark, small_dir):
    numbers = ("actual", "prediction", "error", "abs_error")
    return [r | {n: None if r[n] is None else float(r[n]) for n in numbers} for r in dicts(FJ.publish_forecast(spark, small_dir))]


def test_null_profile_counts_missing_cells(spark, odd_dir):
    expected = {}
    for path in glob.glob(os.path.join(odd_dir, "*.parquet")):
        name, table = os.path.basename(path)[:-8], pq.read_table(path)
        if name in RAW_TABLES:
            expected |= {(name, c): (table[c].null_count, pytest.approx(100 * table[c].null_count / table.num_rows))
                         for c in table.column_names if table[c].null_count}
    assert expected and {(r.table_name, r.column_name): (r.nulls, r.null_pct)
                         for r in QJ.null_profile(spark, odd_dir).collect()} == expected


def test_rule_breaches(spark, odd_dir):
    found = {(r.table_name, r.column_name, r.rule): r.breaches for r in QJ.check_rules(spark, odd_dir).collect()}
    facts = dicts(S.load_sales_facts(spark, odd_dir))
    counts = dicts(K.load_inventory_facts(spark, odd_dir))
    negative = lambda rows, c: sum(r[c] is not None and r[c] < 0 for r in rows)
    expected = {("sales_facts", c, "non_negative"): negative(facts, c) for c in (
        "gross_unit_price", "discount_amount", "product_cost_amount", "commission_amount", "payment_fee_amount",
        "allocated_shipping_cost")}
    expected |= {("inventory_facts", c, "non_negative"): negative(counts, c) for c in (
        "stock_available", "stock_reserved", "incoming_units", "reorder_point")}
    raw = {name: pq.read_table(os.path.join(odd_dir, f"{name}.parquet")) for name in (
        "channels", "payment_methods", "shipping_services", "promotions", "products", "order_lines")}
    for table, columns in {"channels": ["commission_rate"], "payment_methods": ["fee_rate", "fee_fixed"],
                           "shipping_services": ["estimated_cost", "delivery_days"], "promotions": ["discount_rate"],
                           "products": ["standard_cost", "standard_price", "lead_time_days"]}.items():
        expected |= {(table, c, "non_negative"): pc.sum(pc.less(raw[table][c].cast("double"), 0.0)).as_py() or 0
                     for c in columns}
    expected |= {("order_lines", c, "not_null"): raw["order_lines"][c].null_count for c in ("customer_id", "payment_method_id")}
    expected["promotions", "end_date", "not_before_start"] = pc.sum(
        pc.less(raw["promotions"]["end_date"], raw["promotions"]["start_date"])).as_py() or 0
    expected["sales_facts", "units_sold", "positive"] = sum(r["units_sold"] is not None and r["units_sold"] <= 0 for r in facts)
    expected["sales_facts", "discount_amount", "not_above_gross"] = sum(
        None not in (r["discount_amount"], r["units_sold"], r["gross_unit_price"])
        and r["discount_amount"] > r["units_sold"] * r["gross_unit_price"] for r in facts)
    assert found == expected


def test_approximate_baskets_are_close(spark, medium_dir):
    exact = {r["customer_segment"]: r for r in dicts(R.basket_measures(spark, medium_dir))}
    found = {r["customer_segment"]: r for r in dicts(R.approx_basket_measures(spark, medium_dir))}
    assert exact and found.keys() == exact.keys()
    for segment, row in found.items():
        for name in ("orders", "products", "customers"):
            assert abs(row[name] - exact[segment][name]) <= 0.05 * exact[segment][name]
        assert row["net_per_order"] * row["orders"] == pytest.approx(
            exact[segment]["net_per_order"] * exact[segment]["orders"])


def test_stock_page_and_measures(spark, small_dir, stock):
    groups = groups_of(stock, {"risk_level": "risk_level", "category": "category_name", "warehouse": "warehouse_name"})
    expected = {key: {"positions": len(rows), "available": sum(r["stock_available"] for r in rows),
                      "high_risk": sum(r["high_risk_flag"] for r in rows),
                      "mean_cover_days": mean(r["cover_days"] for r in rows)} for key, rows in groups.items()}
    assert page_of(R.report_stock(spark, small_dir)) == expected
    counts = dicts(K.load_inventory_facts(spark, small_dir))
    newest = [r for r in counts if r["snapshot_date"] == max(c["snapshot_date"] for c in counts)]
    warehouse = {(r["product_id"], r["warehouse_id"]): r["warehouse_name"] for r in stock}
    for row in dicts(R.stock_measures(spark, small_dir)):
        page = expected["warehouse", row["warehouse"]]
        assert {k: row[k] for k in page} == page
        assert row["high_risk_share"] == share(page["high_risk"], page["positions"])
        here = [r for r in newest if warehouse[r["product_id"], r["warehouse_id"]] == row["warehouse"]]
        assert row["reserved"] == sum(r["stock_reserved"] for r in here)
        assert row["incoming"] == sum(r["incoming_units"] for r in here)


def test_forecast_page(spark, small_dir, published):
    expected = {}
    for key, rows in groups_of([r | {"day": r["score_date"]} for r in published], {"channel": "channel", "date": "day"}).items():
        known = [r for r in rows if r["actual"] is not None]
        expected[key] = {"mean_abs_error": mean(r["abs_error"] for r in known),
                         "mean_error": mean(r["error"] for r in known),
                         "actual_units": pytest.approx(sum(r["actual"] for r in known)),
                         "predicted_units": pytest.approx(sum(r["prediction"] for r in rows))}
    assert len(expected) > 3 and page_of(R.report_forecast(spark, small_dir)) == expected


def test_extended_measures(spark, small_dir, lines, published):
    found = {r.pop("channel"): r for r in dicts(R.extended_measures(spark, small_dir))}
    assert found.keys() == {r["channel_name"] for r in dicts(spark.read.parquet(f"{small_dir}/channels.parquet"))}
    for channel, row in found.items():
        sold = [r for r in lines if r["channel_name"] == channel]
        scored = [r for r in published if r["channel"] == channel and r["actual"] is not None]
        net = sum(r["net_sales_amount"] for r in sold)
        low = sum(r["margin_pct"] is not None and float(r["margin_pct"]) < 0.1 for r in sold)
        squares = [r["error"] ** 2 for r in scored]
        assert row == {
            "cost_ratio": share(sum(r["total_costs_amount"] for r in sold), net),
            "commission_ratio": share(sum(r["commission_amount"] for r in sold), net),
            "low_margin_lines": low, "low_margin_share": share(low, len(sold)),
            "total_error": pytest.approx(sum(r["error"] for r in scored)) if scored else None,
            "rmse": pytest.approx((sum(squares) / len(squares)) ** 0.5) if scored else None,
            "mape_fraction": mean(r["abs_error"] / r["actual"] for r in scored if r["actual"])}, channel


def test_quality_page(spark, small_dir, lines):
    expected = {("control", r.control): {"value": r.result} for r in QJ.quality_controls(spark, small_dir).collect()}
    expected |= {("margin_band", band): {"value": n} for band, n in Counter(r["margin_band"] for r in lines).items()}
    losses = Counter(r["category_name"] for r in lines if r["margin_amount"] < 0)
    expected |= {("negative_by_category", c): {"value": losses[c]} for c in {r["category_name"] for r in lines}}
    expected["negative_total", None] = {"value": losses.total()}
    assert page_of(R.report_quality(spark, small_dir)) == expected


def test_product_page_and_dimension(spark, small_dir):
    mart = dicts(S.product_profitability(spark, small_dir))
    total = lambda rows, name: sum(r[name] for r in rows)
    assert page_of(R.report_products(spark, small_dir)) == {
        key: {"products": len(rows), "units": total(rows, "units"), "margin": total(rows, "margin"),
              "net_sales": total(rows, "net_sales"), "margin_pct": share(total(rows, "margin"), total(rows, "net_sales"))}
        for key, rows in groups_of(mart, {"category": "category_name"}).items()}
    products, categories = (pq.read_table(f"{small_dir}/{t}.parquet").to_pylist() for t in ("products", "categories"))
    by_id = {c["category_id"]: c for c in categories}
    found = dicts(R.reporting_product_dimension(spark, small_dir))
    assert sorted(found, key=lambda r: r["product_id"]) == [
        {name: (by_id[p["category_id"]] | p)[name] for name in found[0]}
        for p in sorted(products, key=lambda p: p["product_id"]) if p["category_id"] in by_id]


def test_cost_shares_of_every_line(spark, odd_dir):
    found = {r.pop("line_id"): r for r in dicts(ST.cost_shares(spark, odd_dir))}
    sales = dicts(S.load_sales_facts(spark, odd_dir))
    assert len(found) == len(sales) > 0
    for r in sales:
        net = r["net_sales_amount"]
        ratio = lambda part, whole: None if part is None or whole is None else share(part, whole)
        assert found[r["line_id"]] == {
            "commission_share": ratio(r["commission_amount"], net), "shipping_share": ratio(r["allocated_shipping_cost"], net),
            "product_cost_share": ratio(r["product_cost_amount"], net),
            "discount_share": ratio(r["discount_amount"], r["units_sold"] * r["gross_unit_price"]),
            "margin_ratio": None if r["margin_pct"] is None else pytest.approx(float(r["margin_pct"]))}


def test_selected_predictions(spark, small_dir):
    kept = [r for r in dicts(FJ.prediction_errors(spark, small_dir)) if r["model"] == "ridge"
            and r["channel"] == "Marketplace Alpha" and "2025-10-01" <= str(r["score_date"]) <= "2025-11-30"]
    order = lambda r: (r["score_date"], r["category"])
    assert kept and sorted(dicts(FJ.filter_predictions(spark, small_dir)), key=order) == sorted(kept, key=order)


def test_statistics_report_stacks_both_tests(spark, small_dir):
    report = {r.pop("comparison"): r for r in dicts(ST.margin_statistics_report(spark, small_dir))}
    assert report.keys() == {"direct_vs_marketplace", "channels"}
    for name, job in (("direct_vs_marketplace", ST.mann_whitney_channel_type), ("channels", ST.kruskal_wallis_channels)):
        single = job(spark, small_dir).first().asDict()
        assert {k: report[name][k] for k in ("p_value", "verdict")} == {
            "p_value": pytest.approx(single["p_value"]), "verdict": single["verdict"]}
