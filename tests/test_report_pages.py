"""Every visual of the report pages against a plain sum over the lines it covers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from marginlake.plans import report_jobs as R
from marginlake.plans.context import Shop


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    """The valid sales lines with all their names."""
    return [r.asDict() for r in Shop.of(spark, small_dir).valid_enriched.collect()]


def measures(rows: list[dict]) -> dict:
    total = lambda name: sum(r[name] for r in rows if r[name] is not None)
    distinct = lambda name: len({r[name] for r in rows} - {None})
    net, margin = total("net_sales_amount"), total("margin_amount")
    return {"net_sales": net, "margin": margin, "margin_pct": pytest.approx(float(margin) / float(net)) if net else None,
            "orders": distinct("order_id"), "customers": distinct("customer_id"), "products": distinct("product_id"),
            "units": total("units_sold"), "lines": len(rows), "discounts": total("discount_amount"),
            "commission": total("commission_amount"), "total_costs": total("total_costs_amount"),
            "shipping_costs": total("allocated_shipping_cost"),
            "net_per_order": pytest.approx(float(net) / distinct("order_id")) if rows else None,
            "discount_rate": pytest.approx(float(total("discount_amount")) / float(
                sum(r["units_sold"] * r["gross_unit_price"] for r in rows)))}


MONTH = lambda r: str(r["sale_date"].month)
PAGES = [
    (R.report_overview, {}, {"channel": "channel_name", "channel_type": "channel_type", "month_number": MONTH}),
    (R.report_customers, {}, {"customer_segment": "customer_segment", "loyalty_level": "loyalty_level", "region": "region"}),
    (R.report_costs, {}, {"channel": "channel_name", "category": "category_name", "margin_band": "margin_band"}),
    (R.drill_product, {"product_id": R.DRILL_PRODUCT_ID}, {
        "channel": "channel_name", "month_number": MONTH,
        "channel_payment": lambda r: " / ".join(x for x in (r["channel_name"], r["payment_method_name"]) if x)}),
    (R.drill_channel, {"channel_name": R.DRILL_CHANNEL}, {
        "category": "category_name", "month_number": MONTH,
        "product_promotion": lambda r: f"{r['product_id']} / {r['promotion_type'] or 'No promotion'}"}),
    (R.drill_category, {"category_name": R.DRILL_CATEGORY}, {
        "channel": "channel_name", "brand": "brand_name",
        "subcategory_product": lambda r: f"{r['subcategory_name'] or ''} / {r['product_id']}"}),
]


@pytest.mark.parametrize("page,selection,visuals", PAGES, ids=lambda x: getattr(x, "__name__", ""))
def test_page_equals_plain_sums(spark, small_dir, lines, page, selection, visuals):
    groups = defaultdict(list)
    for line in lines:
        if all(line[k] == v for k, v in selection.items()):
            groups["total", None].append(line)
            for visual, group in visuals.items():
                groups[visual, group(line) if callable(group) else line[group]].append(line)
    found = page(spark, small_dir).collect()
    assert len(found) == len(groups) > 3
    for row in found:
        expected = measures(groups[row.visual, row.group_value])
        got = {k: v for k, v in row.asDict().items() if k not in ("visual", "group_value")}
        assert got == {k: expected[k] for k in got}, (row.visual, row.group_value)
