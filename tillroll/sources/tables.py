"""Loading the stored tables: one Parquet file or folder per table, in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_folder

#: About as many days as a table's busiest part spans; more shuffle partitions than that share the days.
DAYS_A_YEAR = 365


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as stored; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(folder, name))


def dealt_by_day(df: DataFrame, key: str, day: str = "day") -> DataFrame:
    """``df`` with each day's rows in one task or, where partitions outnumber a year's days, in a few.

    A write partitioned by day then makes few files a day, and many tasks share the work even if the table is
    small: the number of partitions is given, so Spark does not merge them.  ``key`` deals a day's rows out.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(key), F.lit(max(1, partitions // DAYS_A_YEAR)))
    return df.repartition(partitions, day, part)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back from there.

    A lost executor then costs no recomputation, and Spark knows the table's true size when it plans joins.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
