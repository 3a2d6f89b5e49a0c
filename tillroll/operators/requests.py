"""Run requests: parameter checks, client existence and per-request report windows.

A request names an end date, a number of days, a client and a count of
recommendations, all as typed by a person.  ``validate_requests`` types them
and gives the first failing check; later steps take only valid windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_client_text, rounded_ratio, strict_day
from tillroll.sources.tables import stored

REASONS = ("bad_end_date", "bad_days", "bad_client")


def _valid_days(days: Column) -> Column:
    return days.isNotNull() & (days >= 1)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Typed request parameters with ``valid`` and the first failing ``reason`` (null when valid)."""
    end = strict_day("end_date")
    client = parse_client_text("client")
    typed = requests.select(
        "request_id", end.alias("end_date"), "days", client.alias("client"), "top_n"
    )
    reason = (
        F.when(F.col("end_date").isNull(), F.lit(REASONS[0]))
        .when(~_valid_days(F.col("days")), F.lit(REASONS[1]))
        .when(F.col("client").isNull(), F.lit(REASONS[2]))
    )
    return typed.select("*", reason.isNull().alias("valid"), reason.alias("reason")).select(
        "request_id", "end_date", "days", "client", "top_n", "valid", "reason"
    )


def request_windows(requests: DataFrame) -> DataFrame:
    """``(request_id, client, start, end)`` of every request whose window is valid (client may be null)."""
    end = strict_day("end_date")
    days = F.col("days")
    return (
        requests.select("request_id", parse_client_text("client").alias("client"), end.alias("end"), days)
        .where(F.col("end").isNotNull() & _valid_days(days))
        .select("request_id", "client", F.date_sub("end", days - 1).alias("start"), "end")
    )


def client_days(tickets: DataFrame) -> DataFrame:
    """``(client, days)``: the distinct days on which each client has a ticket, at most those of the calendar."""
    known = tickets.where(F.col("client").isNotNull() & F.col("day").isNotNull())
    return known.groupBy("client").agg(F.collect_set("day").alias("days"))


def client_exists(requests: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per request, whether its client has a ticket dated inside the request's own window.

    Each client is one row with its days, and each distinct (client, window) is
    looked up once, so a card that many tickets and requests share multiplies
    no rows.  The answers are joined back to the requests.
    """
    windows = request_windows(requests).where(F.col("client").isNotNull())
    asked = windows.select("client", "start", "end").distinct()
    hits = (
        asked.join(client_days(tickets), "client")
        .where(F.exists("days", lambda day: day.between(F.col("start"), F.col("end"))))
        .select("client", "start", "end")
    )
    found = windows.join(hits, ["client", "start", "end"]).select("request_id").distinct().withColumn("_hit", F.lit(True))
    return requests.select("request_id", parse_client_text("client").alias("client")).join(
        found, "request_id", "left"
    ).select("request_id", "client", F.coalesce("_hit", F.lit(False)).alias("exists"))


def windowed_product_income(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Income and line count of every product in each ``(start, end)`` window, without copying lines.

    The income of ``[start, end]`` is the running total at ``end`` minus the
    one at ``start - 1``, so only those endpoint days matter.  Lines are summed
    per (product, day) and stored, as several steps read them; each sale day is
    assigned to the first endpoint on or after it; the sums are rolled up per (product, endpoint) and accumulated over the numbered
    endpoints.  Work grows with products × distinct endpoints - never with
    lines × windows - and each product's running total is one small sorted
    partition.
    """
    daily = stored(
        lines.groupBy("product", "day").agg(F.sum("amount").alias("income"), F.count(F.lit(1)).alias("n")),
        "product_day_income",
    )
    ends = windows.select("start", "end", F.col("end").alias("point"), F.lit(1).alias("sign"))
    befores = windows.select("start", "end", F.date_sub("start", 1).alias("point"), F.lit(-1).alias("sign"))
    points = ends.unionByName(befores)
    # One row per distinct endpoint day (at most the days of the calendar), numbered in order.
    marks = points.select("point").distinct().select(
        "point", F.row_number().over(W.orderBy("point")).alias("idx")
    )
    # One row per distinct sale day: the first endpoint on or after it.
    sale_days = daily.select("day").distinct()
    buckets = (
        sale_days.join(marks, F.col("day") <= F.col("point"))
        .groupBy("day")
        .agg(F.min("idx").alias("idx"))
    )
    per_mark = (
        daily.join(buckets, "day")
        .groupBy("product", "idx")
        .agg(F.sum("income").alias("income"), F.sum("n").alias("n"))
    )
    last_idx = marks.agg(F.max("idx")).scalar()
    first = per_mark.groupBy("product").agg(F.min("idx").alias("first"))
    dense = first.select("product", F.explode(F.sequence("first", last_idx)).alias("idx"))
    running = W.partitionBy("product").orderBy("idx").rowsBetween(W.unboundedPreceding, W.currentRow)
    totals = dense.join(per_mark, ["product", "idx"], "left").select(
        "product",
        "idx",
        F.sum(F.coalesce("income", F.lit(0))).over(running).alias("cum_income"),
        F.sum(F.coalesce("n", F.lit(0))).over(running).alias("cum_n"),
    )
    lookups = points.join(marks, "point").select("start", "end", "idx", "sign")
    return (
        totals.join(lookups, "idx")
        .groupBy("start", "end", "product")
        .agg(
            F.sum(F.col("cum_income") * F.col("sign")).cast("decimal(38,2)").alias("income"),
            F.sum(F.col("cum_n") * F.col("sign")).alias("n"),
        )
        .where(F.col("n") > 0)
    )


def windowed_top_income(lines: DataFrame, windows: DataFrame, k: int = 5) -> DataFrame:
    """Per window, the products with the ``k`` highest distinct incomes (dense rank) and their share."""
    income = windowed_product_income(lines, windows.select("start", "end").distinct())
    per_window = W.partitionBy("start", "end")
    ranked = income.select(
        "start",
        "end",
        "product",
        "income",
        F.sum("income").over(per_window).cast("decimal(38,2)").alias("total_income"),
        F.dense_rank().over(per_window.orderBy(F.desc("income"))).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return ranked.select(
        "start", "end", "rank", "product", "income",
        rounded_ratio(F.col("income") * 100, F.col("total_income"), 2, precision=10).alias("share"),
    )
