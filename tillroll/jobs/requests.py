"""Jobs over the run requests table: checks, client existence and per-request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.basket_sql import PRODUCT_OF_NAME, TICKETS_CTE
from tillroll.jobs.cleaning import baskets
from tillroll.jobs.sources import _source_key
from tillroll.operators import cleaning as cln
from tillroll.operators import requests as rq
from tillroll.session import output_folder
from tillroll.sources.tables import read_table


def job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_requests")


def validate_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request parameters with the first failing check; invalid requests are quarantined.

    The quarantine (the invalid rows with their reason) is written to the
    job's output folder, replacing an earlier run over the same table.
    """
    checked = rq.validate_requests(job_requests(spark, tables_dir))
    folder = output_folder(spark, "validate_job_requests", _source_key(tables_dir))
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(f"{folder}/rejected")
    return checked


def client_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, whether its client has a ticket in the request's own window."""
    return rq.client_exists(job_requests(spark, tables_dir), cln.basket_tickets(baskets(spark, tables_dir)))


def request_top_income(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per valid report request, the top products by income of its own window."""
    requests = job_requests(spark, tables_dir)
    windows = rq.request_windows(requests)
    lines = cln.ticket_lines(cln.drop_anonymous_tickets(cln.basket_tickets(baskets(spark, tables_dir))))
    top = rq.windowed_top_income(lines, windows, k)
    return windows.join(top, ["start", "end"]).select("request_id", "rank", "product", "income", "share")


# Reference SQL (DuckDB).
_REQUEST_FIELDS = """CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_day,
       CASE WHEN regexp_full_match(trim(client, ' '), '[0-9]+') THEN TRY_CAST(trim(client, ' ') AS BIGINT) END AS client_id"""

VALIDATE_JOB_REQUESTS_SQL = f"""SELECT request_id, end_day AS end_date, days, client_id AS client, top_n,
  reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN end_day IS NULL THEN 'bad_end_date'
                 WHEN days IS NULL OR days < 1 THEN 'bad_days'
                 WHEN client_id IS NULL THEN 'bad_client' END AS reason
  FROM (SELECT request_id, days, top_n, {_REQUEST_FIELDS} FROM job_requests)
)"""

CLIENT_EXISTS_SQL = (
    "WITH "
    + TICKETS_CTE
    + f""",
r AS (SELECT request_id, days, {_REQUEST_FIELDS} FROM job_requests)
SELECT request_id, client_id AS client,
  COALESCE(client_id IS NOT NULL AND end_day IS NOT NULL AND days >= 1 AND EXISTS (
    SELECT 1 FROM tickets t WHERE t.client = r.client_id
      AND t.day BETWEEN end_day - (days - 1) * INTERVAL 1 DAY AND end_day), false) AS exists
FROM r"""
)

REQUEST_TOP_INCOME_SQL = (
    "WITH "
    + TICKETS_CTE
    + f""",
r AS (
  SELECT request_id, CAST(end_day - (days - 1) * INTERVAL 1 DAY AS DATE) AS start_day, end_day
  FROM (SELECT request_id, days, {_REQUEST_FIELDS} FROM job_requests)
  WHERE end_day IS NOT NULL AND days >= 1
),
exploded AS (
  SELECT client, day, unnest(items) AS item FROM tickets WHERE client IS NOT NULL
),
lines AS (
  SELECT {PRODUCT_OF_NAME.format(name="item.name")} AS product, item.amount AS amount, day
  FROM exploded
  WHERE item IS NOT NULL AND item.name IS NOT NULL AND item.name <> 'None'
    AND item.units IS NOT NULL AND item.amount IS NOT NULL AND item.units <> 0
),
w AS (SELECT DISTINCT start_day, end_day FROM r),
per_product AS (
  SELECT w.start_day, w.end_day, l.product, CAST(SUM(l.amount) AS DECIMAL(38,2)) AS income
  FROM w JOIN lines l ON l.day BETWEEN w.start_day AND w.end_day
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY start_day, end_day ORDER BY income DESC) AS INTEGER) AS rank,
         CAST(SUM(income) OVER (PARTITION BY start_day, end_day) AS DECIMAL(38,2)) AS total_income
  FROM per_product
)
SELECT r.request_id, k.rank, k.product, k.income,
  CASE WHEN k.total_income <> 0 THEN CAST(
    CAST(sign(CAST(k.income * 100 AS HUGEINT)) * sign(CAST(k.total_income * 100 AS HUGEINT))
         * ((2 * 10000 * abs(CAST(k.income * 100 AS HUGEINT)) + abs(CAST(k.total_income * 100 AS HUGEINT)))
            // (2 * abs(CAST(k.total_income * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS share
FROM r JOIN ranked k ON r.start_day = k.start_day AND r.end_day = k.end_day
WHERE k.rank <= 5"""
)
