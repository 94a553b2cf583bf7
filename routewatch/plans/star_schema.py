"""The traffic history as a fact table with month and route dimensions, for reporting tools.

Routes keep their keys: a rerun takes over the stored route table and numbers
only routes it has not seen.  Facts are summed per month and route before
they meet the route table, so a busy route is one row per month in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from routewatch import config as C
from routewatch.sources.published import commit, latest_run, new_run_id, read_table, table_run_path, write_table

MEASURES = ("passengers", "commercial_units", "direct_flights")
TABLES = ("months", "routes", "facts")


def calendar(master: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last one with traffic."""
    span = master.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return (span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("date"))
            .select((F.year("date") * 100 + F.month("date")).alias("month_key"), "date",
                    F.year("date").alias("year"), F.month("date").alias("month")))


def keyed_routes(found: DataFrame, known: DataFrame | None) -> DataFrame:
    """The known routes with their keys, and new keys above them for all others."""
    numbered = F.monotonically_increasing_id()
    if known is None:
        return found.select(numbered.alias("route_key"), *C.ROUTE_GRAIN)
    first = F.coalesce(known.agg(F.max("route_key") + 1).scalar(), F.lit(0))
    new = found.join(known, list(C.ROUTE_GRAIN), "left_anti").select(numbered.alias("id"), *C.ROUTE_GRAIN)
    return known.unionByName(new.select((F.col("id") + first).alias("route_key"), *C.ROUTE_GRAIN))


def publish_star_schema(spark: SparkSession, master: DataFrame, root: str) -> DataFrame:
    """Write the three tables in one commit; returns the stored facts with their keys resolved."""
    run_id = new_run_id()

    def put(name: str, df: DataFrame) -> DataFrame:
        path = table_run_path(root, name, run_id)
        write_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    known = read_table(spark, root, "routes") if latest_run(spark, root, "routes") else None
    sums = master.groupBy("date", *C.ROUTE_GRAIN).agg(*(F.sum(m).alias(m) for m in MEASURES))
    months = put("months", calendar(master))
    routes = put("routes", keyed_routes(master.select(*C.ROUTE_GRAIN).distinct(), known))
    facts = put("facts", sums.join(routes, list(C.ROUTE_GRAIN))
                .select((F.year("date") * 100 + F.month("date")).alias("month_key"), "route_key", *MEASURES))
    commit(spark, root, run_id, list(TABLES), "parquet")
    return facts.join(months, "month_key").join(routes, "route_key").select("date", *C.ROUTE_GRAIN, *MEASURES)
