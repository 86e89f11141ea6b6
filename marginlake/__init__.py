"""marginlake: margin, stock and demand analytics for a multichannel shop, on Spark.

The package turns raw order lines and stock counts into costed fact tables,
bronze/silver/gold layers, margin marts, data-quality profiles, statistics and
demand forecasts.  Every operator is a function from DataFrames to a DataFrame
so that Catalyst plans the whole job; the ``plans`` modules bind operators to a
directory of raw Parquet tables.
"""

__version__ = "0.1.0"
