"""Retail ticket analytics and product recommendation on Spark.

The package turns exported shopping tickets into clean purchase lines, a product
catalog, per-product sales statistics, ranked reports and implicit-feedback
recommendations.  Every operator is a function from DataFrames to DataFrames so
that Catalyst plans the whole flow; the ``jobs`` module binds the operators to
tables stored as Parquet files in one folder.
"""

from tillroll.params import Window

__all__ = ["Window"]
