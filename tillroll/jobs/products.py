"""Window product tables and sales rankings over the stored ``baskets`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.basket_sql import product_tables_sql
from tillroll.jobs.cleaning import baskets
from tillroll.operators import catalog as cat
from tillroll.operators import cleaning as cln
from tillroll.operators import rankings as rk
from tillroll.operators import sales as sa
from tillroll.operators import together as tg
from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, DEFAULT_TOP_K, Window, check_k
from tillroll.plans.product_tables import ProductTables
from tillroll.sources.tables import stored


def window_tables(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> ProductTables:
    """The product tables of one window of the stored baskets."""
    window = Window.of(end_date, days)
    b = baskets(spark, tables_dir)
    return ProductTables(cln.window_lines(b, window), cln.basket_tickets(b, window))


def average_price(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Unweighted mean unit price of each product, to cents."""
    return window_tables(spark, tables_dir, end_date, days).average_price.select("product", "avg_price")


AVERAGE_PRICE_SQL = product_tables_sql("SELECT product, avg_price FROM prices")


def product_ids(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """The window's catalog: consecutive ids from 100000 in name order, with the mean price."""
    return window_tables(spark, tables_dir, end_date, days).catalog


PRODUCT_IDS_SQL = product_tables_sql("SELECT item_id, product, avg_price FROM catalog")


def ticket_products(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Repeats of a product within a ticket merged."""
    return sa.ticket_products(window_tables(spark, tables_dir, end_date, days).lines)


TICKET_PRODUCTS_SQL = product_tables_sql("SELECT client, ticket_id, product, units, amount FROM merged")


def encode_products(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Merged ticket products with catalog ids instead of names, ticket id dropped."""
    return window_tables(spark, tables_dir, end_date, days).coded


ENCODE_PRODUCTS_SQL = product_tables_sql("SELECT client, item_id, units, amount FROM coded")


def interactions(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per client and product, the number of tickets holding it."""
    return window_tables(spark, tables_dir, end_date, days).interactions


INTERACTIONS_SQL = product_tables_sql("SELECT client, item_id, n_tickets FROM interactions")


def units_income(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Total units and income per product id."""
    return window_tables(spark, tables_dir, end_date, days).units_income


UNITS_INCOME_SQL = product_tables_sql("SELECT item_id, units, income FROM item_stats")


def times_purchased(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Number of tickets holding each product."""
    return window_tables(spark, tables_dir, end_date, days).times_purchased


TIMES_PURCHASED_SQL = product_tables_sql("SELECT item_id, times_purchased FROM item_stats")


def catalog_with_sales(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Catalog rows with their total units and income."""
    return window_tables(spark, tables_dir, end_date, days).catalog_with_sales


CATALOG_WITH_SALES_SQL = product_tables_sql("SELECT item_id, product, avg_price, units, income FROM item_stats")


def item_stats(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """The six-column product table of a window."""
    return window_tables(spark, tables_dir, end_date, days).item_stats


ITEM_STATS_SQL = product_tables_sql(
    "SELECT item_id, product, avg_price, units, income, times_purchased FROM item_stats"
)


def total_income(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row: total income of the window (null without lines)."""
    return sa.total_income(window_tables(spark, tables_dir, end_date, days).income)


TOTAL_INCOME_SQL = product_tables_sql("SELECT CAST(SUM(income) AS DECIMAL(38,2)) AS total_income FROM item_stats")


def income_share(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each product's share of the window's income, in percent to two decimals."""
    return sa.income_share(window_tables(spark, tables_dir, end_date, days).item_stats)


INCOME_SHARE_SQL = product_tables_sql("SELECT item_id, product, income, share FROM shares")


def window_summary(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Headline counts of the window."""
    t = window_tables(spark, tables_dir, end_date, days)
    return sa.window_summary(t.lines, t.merged)


WINDOW_SUMMARY_SQL = product_tables_sql(
    """SELECT (SELECT COUNT(*) FROM lines) AS n_lines,
       (SELECT COUNT(*) FROM (SELECT DISTINCT client, ticket_id FROM lines)) AS n_tickets,
       (SELECT COUNT(DISTINCT client) FROM lines) AS n_clients,
       (SELECT COUNT(DISTINCT product) FROM lines) AS n_products,
       (SELECT COUNT(*) FROM interactions) AS n_interactions,
       (SELECT CAST(SUM(amount) AS DECIMAL(38,2)) FROM lines) AS total_income"""
)


def catalog_preview(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """The first twenty dictionary entries of the window by id."""
    return cat.catalog_preview(window_tables(spark, tables_dir, end_date, days).product_ids)


CATALOG_PREVIEW_SQL = product_tables_sql("SELECT item_id, product FROM catalog ORDER BY item_id LIMIT 20")


def _ranked_sql(metric_column: str, extra: str = "", k: int = DEFAULT_TOP_K) -> str:
    columns = f", {metric_column}" if metric_column != "income" else ""
    return product_tables_sql(
        f"""SELECT * FROM (
  SELECT CAST(dense_rank() OVER (ORDER BY {metric_column} DESC) AS INTEGER) AS rank, item_id, product{columns},
         income, share{extra}
  FROM shares) WHERE rank <= {k}"""
    )


def top_popularity(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Most popular products by tickets, with ties."""
    check_k(k)
    return rk.top_popularity(window_tables(spark, tables_dir, end_date, days).item_stats, k)


TOP_POPULARITY_SQL = _ranked_sql("times_purchased")


def top_units(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Products with the most units sold, with ties."""
    check_k(k)
    return rk.top_units(window_tables(spark, tables_dir, end_date, days).item_stats, k)


TOP_UNITS_SQL = _ranked_sql("units")


def top_income(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Products with the highest income, with ties and the window total."""
    check_k(k)
    return rk.top_income(window_tables(spark, tables_dir, end_date, days).item_stats, k)


TOP_INCOME_SQL = _ranked_sql("income", extra=", total_income")


def bought_together(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """For each product, the k others most often in the same ticket, with confidence and lift."""
    check_k(k)
    tables = window_tables(spark, tables_dir, end_date, days)
    return tg.bought_together(stored(tables.merged, "bought_together"), tables.product_ids, k)


BOUGHT_TOGETHER_SQL = product_tables_sql(
    f"""SELECT item_id, rank, product, other_item_id, other_product, n_tickets,
       n_tickets / times AS confidence, n_tickets / times / (other_times / n) AS lift
FROM (
  SELECT a.item_id, b.item_id AS other_item_id, a.product, b.product AS other_product, COUNT(*) AS n_tickets,
         CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY COUNT(*) DESC, b.item_id) AS INTEGER) AS rank,
         any_value(a.times_purchased) AS times, any_value(b.times_purchased) AS other_times
  FROM (SELECT * FROM merged JOIN item_stats USING (product)) a
  JOIN (SELECT * FROM merged JOIN item_stats USING (product)) b
    ON a.client = b.client AND a.ticket_id = b.ticket_id AND a.item_id <> b.item_id
  GROUP BY a.item_id, b.item_id, a.product, b.product
), (SELECT COUNT(*) AS n FROM (SELECT DISTINCT client, ticket_id FROM merged)) WHERE rank <= {DEFAULT_TOP_K}"""
)


def item_stats_filled_clients(
    spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The product table when anonymous tickets take the previous known client."""
    window = Window.of(end_date, days)
    filled = cln.fill_null_clients(baskets(spark, tables_dir)).drop("filled")
    return ProductTables(cln.window_lines(filled, window)).item_stats


ITEM_STATS_FILLED_CLIENTS_SQL = product_tables_sql(
    "SELECT item_id, product, avg_price, units, income, times_purchased FROM item_stats"
).replace(
    "FROM baskets\n)",
    """FROM (SELECT * REPLACE (coalesce(client, last_value(client IGNORE NULLS) OVER (
          ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS client) FROM baskets)
)""",
)
