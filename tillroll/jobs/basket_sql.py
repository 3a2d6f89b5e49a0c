"""Reference SQL (DuckDB dialect) for the basket queries, used to test the Spark jobs.

Each text assumes the stored tables are registered as views under their table
names.  The pieces below build the common steps; every query module composes
its own statement from them next to the job it checks.
"""

from __future__ import annotations

from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, Window


def _window(end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> Window:
    return Window.of(end_date, days)


# Baskets with the written day: first ten characters, a strict yyyy-MM-dd date.
TICKETS_CTE = """tickets AS (
  SELECT seq, _id AS ticket_id, mall, client, items, date,
         CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM baskets
)"""

# Product name rule: delete [ ] ( ) and turn commas into periods.
PRODUCT_OF_NAME = "replace(replace(replace(replace(replace({name}, '[', ''), ']', ''), '(', ''), ')', ''), ',', '.')"


def window_tickets_cte(end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> str:
    w = _window(end_date, days)
    return (
        TICKETS_CTE
        + f""",
window_tickets AS (
  SELECT * FROM tickets WHERE day BETWEEN DATE '{w.start.isoformat()}' AND DATE '{w.end.isoformat()}'
)"""
    )


def lines_cte(end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> str:
    product = PRODUCT_OF_NAME.format(name="item.name")
    return (
        window_tickets_cte(end_date, days)
        + f""",
exploded AS (
  SELECT seq, client, ticket_id, day, mall,
         unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
  FROM window_tickets WHERE client IS NOT NULL
),
lines AS (
  SELECT seq, CAST(pos AS INTEGER) AS pos, client, ticket_id, {product} AS product,
         item.units AS units, item.amount AS amount, day, mall
  FROM exploded
  WHERE item IS NOT NULL AND item.name IS NOT NULL AND item.name <> 'None'
    AND item.units IS NOT NULL AND item.amount IS NOT NULL AND item.units <> 0
)"""
    )


# Everything down to item_stats; the mean price is exact (common multiple of units).
PRODUCT_TABLES_CTES = """,
merged AS (
  SELECT client, ticket_id, product, CAST(SUM(units) AS BIGINT) AS units,
         CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
  FROM lines GROUP BY client, ticket_id, product
),
parts AS (
  SELECT product, units, SUM(amount) AS amount, COUNT(*) AS n FROM lines GROUP BY product, units
),
multiples AS (
  SELECT product, list_reduce(list(CAST(abs(units) AS HUGEINT)), lambda a, b: lcm(a, b)) AS l,
         SUM(n) AS n
  FROM parts GROUP BY product
),
numerators AS (
  SELECT p.product, SUM(CAST(p.amount * 100 AS HUGEINT) * (m.l // p.units)) AS num, m.l, m.n
  FROM parts p JOIN multiples m USING (product) GROUP BY p.product, m.l, m.n
),
prices AS (
  SELECT product,
         CAST(CAST(sign(num) * ((2 * abs(num) + l * n) // (2 * l * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_price
  FROM numerators
),
catalog AS (
  SELECT CAST(99999 + row_number() OVER (ORDER BY product) AS INTEGER) AS item_id, product, avg_price
  FROM prices
),
coded AS (
  SELECT m.client, c.item_id, m.units, m.amount FROM merged m JOIN catalog c USING (product)
),
interactions AS (
  SELECT client, item_id, COUNT(*) AS n_tickets FROM coded GROUP BY client, item_id
),
item_stats AS (
  SELECT c.item_id, c.product, c.avg_price,
         CAST(SUM(m.units) AS BIGINT) AS units, CAST(SUM(m.amount) AS DECIMAL(38,2)) AS income,
         CAST(COUNT(*) AS BIGINT) AS times_purchased
  FROM catalog c JOIN merged m USING (product)
  GROUP BY c.item_id, c.product, c.avg_price
),
shares AS (
  SELECT s.*, t.total_income,
         CASE WHEN t.total_income <> 0 THEN CAST(
           CAST(sign(CAST(s.income * 100 AS HUGEINT)) * sign(CAST(t.total_income * 100 AS HUGEINT))
                * ((2 * 10000 * abs(CAST(s.income * 100 AS HUGEINT)) + abs(CAST(t.total_income * 100 AS HUGEINT)))
                   // (2 * abs(CAST(t.total_income * 100 AS HUGEINT)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS share
  FROM item_stats s, (SELECT CAST(SUM(income) AS DECIMAL(38,2)) AS total_income FROM item_stats) t
)"""


def product_tables_sql(select: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> str:
    return "WITH " + lines_cte(end_date, days) + PRODUCT_TABLES_CTES + "\n" + select


def tickets_sql(select: str) -> str:
    return "WITH " + TICKETS_CTE + "\n" + select


def window_tickets_sql(select: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> str:
    return "WITH " + window_tickets_cte(end_date, days) + "\n" + select


def client_hash_sql(client: str) -> str:
    """DuckDB text of the 32-bit client fold: low half of ``v XOR (v >>> 32)``, signed."""
    low = f"((CAST({client} AS HUGEINT) + 18446744073709551616) % 18446744073709551616)"
    folded = f"(xor({low}, {low} // 4294967296) % 4294967296)"
    return f"CAST(CASE WHEN {folded} >= 2147483648 THEN {folded} - 4294967296 ELSE {folded} END AS INTEGER)"
