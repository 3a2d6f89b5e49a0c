"""Recommendation jobs: training on a window, and serving from saved factor tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.cleaning import DEFAULT_CLIENT, baskets
from tillroll.jobs.products import window_tables
from tillroll.jobs.requests import _REQUEST_FIELDS, job_requests
from tillroll.jobs.reports import ingested_tables, write_report
from tillroll.jobs.sources import _source_key, read_interactions, read_item_dictionary, save_text_tables, saved_text_tables
from tillroll.functions.columns import parse_client_text
from tillroll.operators import catalog as cat
from tillroll.operators import cleaning as cln
from tillroll.operators import recommend as rc
from tillroll.operators import sales as sa
from tillroll.params import DEFAULT_DAYS, DEFAULT_END_DATE, DEFAULT_RECOMMENDATIONS, DEFAULT_TOP_K, Window, check_k
from tillroll.plans.product_tables import ProductTables
from tillroll.session import output_folder
from tillroll.sources.export import read_export_files
from tillroll.sources.tables import read_table, stored

NAMED_COLUMNS = ["client", "rank", "item_id", "product", "score"]
NAMED_SCHEMA = "client bigint, rank int, item_id int, product string, score float"


def client_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_factors")


def item_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_factors")


def score_items(spark: SparkSession, tables_dir: str, client: int = DEFAULT_CLIENT) -> DataFrame:
    """Every saved item scored for one client by the dot product of their factors."""
    return rc.score_items(client_factors(spark, tables_dir), item_factors(spark, tables_dir), client)


def top_recommendations(
    spark: SparkSession, tables_dir: str, client: int = DEFAULT_CLIENT, n: int = DEFAULT_RECOMMENDATIONS
) -> DataFrame:
    """The n best-scored saved items for one client."""
    return rc.top_scores(score_items(spark, tables_dir, client), n)


def name_recommendations(
    spark: SparkSession, tables_dir: str, client: int = DEFAULT_CLIENT, n: int = DEFAULT_RECOMMENDATIONS
) -> DataFrame:
    """A client's top recommendations with every distinct dictionary name of each item."""
    names = read_item_dictionary(spark, tables_dir).distinct()
    return top_recommendations(spark, tables_dir, client, n).join(names, "item_id").select(*NAMED_COLUMNS)


def top_recommendations_all(spark: SparkSession, tables_dir: str, n: int = DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """The n best-scored saved items for every client of the saved model."""
    return rc.top_recommendations_all(client_factors(spark, tables_dir), item_factors(spark, tables_dir), n)


def recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request served from the saved model with its own number of items.

    Every distinct requested client is scored once, for the largest count asked
    of it, and requests take their first ``top_n`` rows of that list.
    """
    requests = job_requests(spark, tables_dir).select(
        "request_id", parse_client_text("client").alias("client"), "top_n"
    ).where(F.col("client").isNotNull() & (F.col("top_n") >= 1))
    wanted = requests.groupBy("client").agg(F.max("top_n").alias("n"))
    clients = client_factors(spark, tables_dir).join(wanted, "client").select("client", "features", "n")
    best = rc.top_items_per_client(clients, item_factors(spark, tables_dir))
    return (
        requests.join(best, "client")
        .where(F.col("rank") <= F.col("top_n"))
        .select("request_id", "rank", "item_id", "score")
    )


def _named(recommendations: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    return recommendations.join(catalog_ids.select("item_id", "product"), "item_id").select(*NAMED_COLUMNS)


def als_train(spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> DataFrame:
    """Fit implicit ALS on the window's interactions; returns the client and item factors."""
    tables = window_tables(spark, tables_dir, end_date, days)
    return rc.factors_table(rc.train(tables.interactions, tables.clients, unique_pairs=True))


def recommend(
    spark: SparkSession,
    tables_dir: str,
    client: int = DEFAULT_CLIENT,
    end_date: str = DEFAULT_END_DATE,
    days: int = DEFAULT_DAYS,
    n: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """Train on the window and name the n best products for one client.

    The client is checked against the window's clients first; an unknown client
    gets no rows and nothing is trained.
    """
    n = check_k(n, "n")
    tables = window_tables(spark, tables_dir, end_date, days)
    known = tables.clients.where(F.col("client") == F.lit(client).cast("bigint")).limit(1).count() > 0
    if not known:
        return spark.createDataFrame([], NAMED_SCHEMA)
    trained = rc.train(tables.interactions, tables.clients, unique_pairs=True)
    top = rc.top_scores(rc.score_items(trained.client_factors, trained.item_factors, client), n)
    return _named(top, tables.product_ids)


def recommend_all_clients(
    spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
    n: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """Train once on the window and write the n best products of every trained client."""
    n = check_k(n, "n")
    window = Window.of(end_date, days)
    tables = window_tables(spark, tables_dir, end_date, days)
    trained = rc.train(tables.interactions, tables.clients, unique_pairs=True)
    folder = output_folder(spark, "recommend_all_clients", f"{_source_key(tables_dir)}/{window.label}")
    factors = trained.client_factors.select("client", "features", F.lit(n).alias("n"))
    best = rc.top_items_per_client(factors, trained.item_factors)
    _named(best, tables.product_ids).write.mode("overwrite").parquet(f"{folder}/recommendations")
    return spark.read.parquet(f"{folder}/recommendations").select(*NAMED_COLUMNS)


def recommend_excluding_bought(
    spark: SparkSession, tables_dir: str, client: int | None = None, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
    n: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """Train on the window and name the n best products that each client, or only ``client``, has not bought there.

    A returned product counts as bought.  Clients without purchases get no rows.
    """
    n = check_k(n, "n")
    tables = window_tables(spark, tables_dir, end_date, days)
    interactions = stored(tables.interactions, "recommend_excluding_bought")
    trained = rc.train(interactions, tables.clients, unique_pairs=True)
    wanted = interactions if client is None else interactions.where(F.col("client") == F.lit(client).cast("bigint"))
    bought = wanted.groupBy("client").agg(F.collect_set("item_id").alias("excluded"))
    factors = trained.client_factors.join(bought, "client").select("client", "features", F.lit(n).alias("n"), "excluded")
    return _named(rc.top_items_per_client(factors, trained.item_factors), tables.product_ids)


def evaluate_recommender(
    spark: SparkSession, tables_dir: str, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS, test_days: int = 30,
    n: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """How many clients buy a recommended product in the window's last ``test_days`` days, which training does not see.

    One row: the clients with purchases in both periods, and the shares of them that bought one of their n best
    products by the model, and one of the n most popular products.
    """
    n, test_days, window = check_k(n, "n"), check_k(test_days, "test_days"), Window.of(end_date, days)
    if test_days >= window.days:
        raise ValueError(f"test_days must be below days, got {test_days!r} and {days!r}")
    lines = cln.window_lines(baskets(spark, tables_dir), window)
    held_out = F.col("day") > F.lit(window.end - dt.timedelta(days=test_days))
    tables = ProductTables(lines.where(~held_out))
    later = lines.where(held_out).select("client", "product").distinct()
    interactions = stored(tables.interactions, "evaluate_recommender")
    trained = rc.train(interactions, unique_pairs=True)
    tested = stored(later.join(trained.client_factors.select("client"), "client", "left_semi"), "evaluate_recommender")
    clients = trained.client_factors.join(tested, "client", "left_semi").select("client", "features", F.lit(n).alias("n"))
    own = rc.top_items_per_client(clients, trained.item_factors).join(tables.product_ids, "item_id").select("client", "product")
    most_bought = sa.times_purchased(interactions).orderBy(F.desc("times_purchased"), "item_id").limit(n)
    popular = most_bought.join(tables.product_ids, "item_id").select("product")
    hits = tested.join(own, ["client", "product"], "left_semi"), tested.join(popular, "product", "left_semi")
    n_clients, by_model, by_popularity = (x.agg(F.countDistinct("client").alias("n")).scalar() for x in (tested, *hits))
    return spark.range(1).select(
        n_clients.alias("n_clients"),
        F.try_divide(by_model, n_clients).alias("model_hit_rate"),
        F.try_divide(by_popularity, n_clients).alias("popularity_hit_rate"),
    )


def recommend_from_files(spark: SparkSession, folder: str, client: int = DEFAULT_CLIENT, n: int = DEFAULT_RECOMMENDATIONS) -> DataFrame:
    """Train on interaction files saved in ``folder`` and name the n best items of one client from its dictionary files.

    The folder holds ``interactions`` and ``items`` as ``write_tables`` saves them.  Items without a dictionary
    name are left out.
    """
    return _recommend_from_lines(*saved_text_tables(spark, folder), client, check_k(n, "n"))


def recommend_from_export(
    spark: SparkSession, path: str, client: int = DEFAULT_CLIENT, end_date: str = DEFAULT_END_DATE, days: int = DEFAULT_DAYS,
    k: int = DEFAULT_TOP_K, n: int = DEFAULT_RECOMMENDATIONS,
) -> DataFrame:
    """From raw export files at ``path`` to a sales report and recommendations for one client, in one run.

    Tickets and quarantine, item_stats and rankings, interaction and dictionary files are written under the shared
    folder, where a rerun of the same window replaces them.  The model is trained from the saved files.  A client
    without a ticket in the window gets no rows and nothing is trained; the report is written all the same.
    """
    window, k, n = Window.of(end_date, days), check_k(k), check_k(n, "n")
    if isinstance(client, bool) or not isinstance(client, int) or not -(2**63) <= client < 2**63:
        raise ValueError(f"client must be a 64-bit integer, got {client!r}")
    folder = output_folder(spark, "recommend_from_export", _source_key(path))
    tables = ingested_tables(read_export_files(spark, path), window, folder)
    out = f"{folder}/{window.label}"
    write_report(tables, out, k)
    interactions, _ = save_text_tables(tables, out)
    if tables.clients.where(F.col("client") == client).isEmpty():
        return spark.createDataFrame([], NAMED_SCHEMA)
    return _recommend_from_lines(interactions, tables.product_ids, client, n)


def _recommend_from_lines(interactions: DataFrame, dictionary: DataFrame, client: int, n: int) -> DataFrame:
    """The n best items of one client by a model of saved interactions; of several names, the first in order."""
    ratings = interactions.select("client", "item_id", "n_tickets")
    if ratings.where(F.col("client") == F.lit(client).cast("bigint")).isEmpty():
        return ratings.sparkSession.createDataFrame([], NAMED_SCHEMA)
    trained = rc.train(ratings)
    top = rc.top_scores(rc.score_items(trained.client_factors, trained.item_factors, client), n)
    return _named(top, dictionary.groupBy("item_id").agg(F.min("product").alias("product")))


def recommend_from_text(
    spark: SparkSession, tables_dir: str, client: int = DEFAULT_CLIENT, n: int = DEFAULT_RECOMMENDATIONS
) -> DataFrame:
    """Train on saved interaction lines and name the n best items of one client from the saved dictionary.

    As a batch recommender run it also writes its report: the id ranges of the
    interactions and the first twenty dictionary entries.
    """
    n = check_k(n, "n")
    interactions = read_interactions(spark, tables_dir).select("client", "item_id", "n_tickets")
    dictionary = read_item_dictionary(spark, tables_dir)
    folder = output_folder(spark, "recommend_from_text", _source_key(tables_dir))
    interactions.agg(
        F.min("client").alias("min_client"), F.max("client").alias("max_client"),
        F.min("item_id").alias("min_item_id"), F.max("item_id").alias("max_item_id"),
    ).write.mode("overwrite").parquet(f"{folder}/id_ranges")
    cat.catalog_preview(dictionary).write.mode("overwrite").parquet(f"{folder}/dictionary_preview")
    return _recommend_from_lines(interactions, dictionary, client, n)


# Reference SQL (DuckDB) for serving from saved factors.
def _scores_sql(client_filter: str) -> str:
    return f"""scores AS (
  SELECT c.client, i.item_id,
         CAST(list_dot_product(CAST(c.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS score
  FROM client_factors c, item_factors i {client_filter}
)"""


SCORE_ITEMS_SQL = "WITH " + _scores_sql(f"WHERE c.client = {DEFAULT_CLIENT}") + "\nSELECT client, item_id, score FROM scores"

_RANKED = """ranked AS (
  SELECT client, CAST(row_number() OVER (PARTITION BY client ORDER BY score DESC, item_id) AS INTEGER) AS rank,
         item_id, score FROM scores
)"""

TOP_RECOMMENDATIONS_SQL = (
    "WITH " + _scores_sql(f"WHERE c.client = {DEFAULT_CLIENT}") + ",\n" + _RANKED
    + f"\nSELECT client, rank, item_id, score FROM ranked WHERE rank <= {DEFAULT_RECOMMENDATIONS}"
)

TOP_RECOMMENDATIONS_ALL_SQL = (
    "WITH " + _scores_sql("") + ",\n" + _RANKED
    + f"\nSELECT client, rank, item_id, score FROM ranked WHERE rank <= {DEFAULT_RECOMMENDATIONS}"
)

NAME_RECOMMENDATIONS_SQL = (
    "WITH " + _scores_sql(f"WHERE c.client = {DEFAULT_CLIENT}") + ",\n" + _RANKED
    + """,
names AS (
  SELECT DISTINCT item_id, product FROM (
    SELECT CASE WHEN regexp_full_match(id_part, '[+-]?[0-9]+') THEN TRY_CAST(id_part AS INTEGER) END AS item_id,
           regexp_replace(name_part, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS product
    FROM (
      SELECT regexp_extract(value, '^(.*?) {5}(.*)$', 1) AS id_part,
             regexp_extract(value, '^(.*?) {5}(.*)$', 2) AS name_part
      FROM item_dictionary_text WHERE regexp_matches(value, ' {5}')
    )
  ) WHERE item_id IS NOT NULL AND product <> ''
)"""
    + f"\nSELECT r.client, r.rank, r.item_id, n.product, r.score FROM ranked r JOIN names n USING (item_id) "
    f"WHERE r.rank <= {DEFAULT_RECOMMENDATIONS}"
)

RECOMMEND_REQUESTS_SQL = (
    "WITH " + _scores_sql("") + ",\n" + _RANKED
    + f""",
r AS (SELECT request_id, top_n, {_REQUEST_FIELDS} FROM job_requests)
SELECT r.request_id, k.rank, k.item_id, k.score
FROM r JOIN ranked k ON k.client = r.client_id
WHERE k.rank <= r.top_n"""
)
