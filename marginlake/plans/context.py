"""A shop's raw tables and the derived frames every job builds on.

``Shop(spark, path)`` reads the raw Parquet tables under ``path`` and exposes
the costed facts, the silver and gold sales lines and their enriched forms as
lazily built DataFrames.  A job that reads the lines once gets a plan from the raw
files to its result, in which Spark reads only the columns that the result needs.
A job that reads them several times opens its ``Shop`` with ``reread``; the costed
lines are then stored once, and every later step scans the stored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.operators import demand, enrich, inventory, sales
from marginlake.operators.ordering import assign_keys
from marginlake.session import scratch_path
from marginlake.sources.tables import read_table


class Shop:
    def __init__(self, spark: SparkSession, base_path: str, reread: bool = False):
        self.spark = spark
        self.base_path = base_path
        self.reread = reread
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, base_path: str, reread: bool = False) -> Shop:
        """A new ``Shop`` for a folder.

        Each job opens its own, so it reads the tables as they are now; only the
        frames within one job share stored tables.
        """
        return cls(spark, base_path, reread)

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once as a Parquet table under the session's checkpoint
        folder and read it back.

        Later steps scan the stored table with column pruning and filter pushdown
        instead of repeating the deduplication and joins, and a lost executor costs a
        re-read.  The table is deleted when the application ends.
        """
        path = scratch_path(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.base_path, name)
        return self._raw[name]

    # ---- sales -------------------------------------------------------------
    @cached_property
    def costed_lines(self) -> DataFrame:
        lines = sales.cost_lines(self.raw("order_lines"), *self._cost_tables())
        return self.stored("costed_lines", lines) if self.reread else lines

    def cost(self, records: DataFrame) -> DataFrame:
        """Cost single records of order lines (see ``sales.cost_new_lines``)."""
        return sales.cost_new_lines(records, *self._cost_tables())

    def _cost_tables(self) -> list[DataFrame]:
        return [self.raw(name) for name in ("products", "customers", "channels", "payment_methods", "shipping_services",
                                            "promotions")]

    @cached_property
    def facts_full(self) -> DataFrame:
        """Loadable fact lines with ``ordered_at`` and ``created_at`` kept."""
        return sales.loadable(self.costed_lines)

    @cached_property
    def facts(self) -> DataFrame:
        """The sales fact lines (without the surrogate key)."""
        return self.facts_full.select(*sales.FACT_COLUMNS)

    @cached_property
    def fact_table(self) -> DataFrame:
        """The stored fact table: ``sales_key`` numbers lines by sale time, then line id.

        The lines are put in order before they are costed, so the shuffle carries no amounts
        and the costed lines are written once.
        """
        lines = sales.dedup_lines(self.raw("order_lines")).withColumn("sale_date", F.to_date("ordered_at"))
        matched = sales.match_dimensions(lines, *self._cost_tables()).where("quarantine_reason IS NULL")
        keyed = assign_keys(matched, ["ordered_at", "line_id"], "sales_key", derive=sales.cost_matched)
        return keyed.select("sales_key", *sales.FACT_COLUMNS, "created_at")

    @cached_property
    def quarantine(self) -> DataFrame:
        return sales.quarantined(self.costed_lines)

    @cached_property
    def clean(self) -> DataFrame:
        return sales.clean_sales(self.facts)

    def store_clean(self, path: str) -> None:
        """Write the silver sales lines to ``path``; the facts and all frames built on them read that table from then on."""
        costed = sales.cost_lines(self.raw("order_lines"), *self._cost_tables())
        sales.clean_sales(sales.loadable(costed).select(*sales.FACT_COLUMNS)).write.mode("overwrite").parquet(path)
        self.clean = self.spark.read.parquet(path)
        self.facts = self.clean.select(*sales.FACT_COLUMNS)

    @cached_property
    def valid(self) -> DataFrame:
        return sales.valid_sales(self.facts)

    @cached_property
    def product_dimension(self) -> DataFrame:
        """Products whose category row exists, with its names."""
        return enrich.product_dimension(self.raw("products"), self.raw("categories"))

    @cached_property
    def product_attributes(self) -> DataFrame:
        """Every product, with its category names when the category row exists."""
        return enrich.product_dimension(self.raw("products"), self.raw("categories"), how="left")

    def with_dims(self, lines: DataFrame, *dims: str) -> DataFrame:
        """Attach only the named dimension attributes to sales lines."""
        return enrich.attach(lines, self, dims)

    @cached_property
    def enriched(self) -> DataFrame:
        """Every fact line with all dimension attributes and its margin band."""
        return enrich.enriched_lines(self.facts, self)

    # ---- stock -------------------------------------------------------------
    @cached_property
    def inventory_checked(self) -> DataFrame:
        counts = inventory.resolve_snapshots(self.raw("stock_snapshots"), self.raw("products"), self.raw("warehouses"))
        return self.stored("stock_counts", counts) if self.reread else counts

    @cached_property
    def inventory_facts(self) -> DataFrame:
        """Inventory fact rows (without the surrogate key)."""
        return inventory.loadable(self.inventory_checked)

    @cached_property
    def inventory_table(self) -> DataFrame:
        """The stored inventory table: ``inventory_key`` numbers rows by date, product, warehouse."""
        keyed = assign_keys(self.inventory_facts, ["snapshot_date", "product_id", "warehouse_id"],
                            "inventory_key")
        return keyed.select("inventory_key", *inventory.INVENTORY_COLUMNS)

    @cached_property
    def stock_risk(self) -> DataFrame:
        return inventory.stock_risk(self.inventory_facts, self.facts, self.product_attributes,
                                    self.raw("warehouses"))

    # ---- demand ------------------------------------------------------------
    @cached_property
    def daily_demand(self) -> DataFrame:
        return demand.daily_demand(self.with_dims(self.facts, "channel", "category"))

    # ---- report inputs -----------------------------------------------------
    @cached_property
    def valid_enriched(self) -> DataFrame:
        """Valid lines with every dimension attribute and the margin band."""
        return enrich.enriched_lines(self.valid, self)

    @cached_property
    def valid_named(self) -> DataFrame:
        """Valid lines with product, category and channel names."""
        return self.with_dims(self.valid, "category", "channel")
