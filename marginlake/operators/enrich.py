"""Dimension attributes for sales lines.

``attach`` joins only the dimensions a mart needs, since Spark keeps an inner
join even when none of its columns are used.  Product and customer tables grow
with the business, so their joins are left to the planner's size checks;
channel, payment, shipping, category and promotion tables stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.functions.money import margin_band

NO_PROMOTION = "No promotion"

# Dimension name -> (table, join key, columns taken)
_DIMENSIONS = {
    "product": ("products", "product_id",
                ("product_code", "product_name", "sku", "category_id", "brand_name", "brand_segment",
                 "supplier_name")),
    "customer": ("customers", "customer_id",
                 ("customer_code", "customer_segment", "country", "region", "city", "loyalty_level")),
    "channel": ("channels", "channel_id", ("channel_name", "channel_type", "commission_rate")),
    "payment": ("payment_methods", "payment_method_id", ("payment_method_name",)),
    "shipping": ("shipping_services", "shipment_id", ("service_name",)),
}


def product_dimension(products: DataFrame, categories: DataFrame, how: str = "inner") -> DataFrame:
    """Products with their category row's names.

    With ``how="inner"`` products without a category row drop out; with
    ``"left"`` they stay with NULL names.
    """
    cats = categories.select("category_id", "category_name", "subcategory_name")
    return products.join(cats, "category_id", how)


def attach(lines: DataFrame, shop, dims) -> DataFrame:
    """Join the named dimensions ('product', 'category', 'customer', 'channel',
    'payment', 'shipping', 'promotion') to sales lines.

    'category' implies the product join and is an inner join: lines whose
    product has no category row drop out.  'promotion' is a left join.
    """
    dims = set(dims)
    df = lines
    if "category" in dims:
        dims.add("product")
    for name in ("product", "customer", "channel", "payment", "shipping"):
        if name not in dims:
            continue
        table, key, cols = _DIMENSIONS[name]
        if name == "product" and "category" in dims:
            right = product_dimension(shop.raw("products"), shop.raw("categories")).select(
                key, *cols, "category_name", "subcategory_name")
        else:
            right = shop.raw(table).select(key, *cols)
        wanted = [c for c in right.columns if c == key or c not in df.columns]
        df = df.join(right.select(*wanted), key, "inner")
    if "promotion" in dims:
        promo = shop.raw("promotions").select(
            "promotion_id", "promotion_name", "promotion_type",
            F.col("discount_rate").alias("promotion_discount_rate"))
        df = df.join(promo, "promotion_id", "left")
    return df


def enriched_lines(facts: DataFrame, shop) -> DataFrame:
    """The wide sales view: all attributes, English month name and margin band."""
    df = attach(facts, shop, ("category", "customer", "channel", "payment", "shipping", "promotion"))
    return df.withColumns({
        "year": F.year("sale_date"),
        "month": F.month("sale_date"),
        "month_name": F.date_format("sale_date", "MMMM"),
        "margin_band": margin_band("margin_amount", "margin_pct"),
    })


ENRICHED_COLUMNS = (
    "line_id", "sale_date", "year", "month", "month_name", "product_code", "product_name",
    "category_name", "subcategory_name", "brand_name", "supplier_name", "customer_code",
    "customer_segment", "region", "loyalty_level", "channel_name", "channel_type",
    "payment_method_name", "service_name", "promotion_id", "promotion_name", "promotion_type",
    "promotion_discount_rate", "margin_band",
)

COMPACT_COLUMNS = (
    "line_id", "order_id", "sale_date", "product_name", "category_name", "subcategory_name",
    "brand_name", "supplier_name", "customer_code", "channel_name", "channel_type",
    "payment_method_name", "service_name", "promotion_name", "units_sold", "net_sales_amount",
    "total_costs_amount", "margin_amount", "margin_pct",
)


def enriched_sales(enriched: DataFrame) -> DataFrame:
    """Wide view with promotion labels: 'No promotion' when no promotion applied."""
    return enriched.withColumns({
        "promotion_name": F.coalesce("promotion_name", F.lit(NO_PROMOTION)),
        "promotion_type": F.coalesce("promotion_type", F.lit(NO_PROMOTION)),
    }).select(*ENRICHED_COLUMNS)


def enriched_sales_compact(enriched: DataFrame) -> DataFrame:
    """Narrow view: names and money columns, promotion NULLs left as they are."""
    return enriched.select(*COMPACT_COLUMNS)
