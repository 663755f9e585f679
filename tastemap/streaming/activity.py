"""Streaming rating counts. State is one row per period and group, not per rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tastemap.functions.dates import utc_day, utc_month_start
from tastemap.operators.features import clean_ratings
from tastemap.operators.joins import join_dimension
from tastemap.plans.stored_segments import assign_to_given_centers
from tastemap.runtime import union_by_name
from tastemap.storage.folders import TableFolder
from tastemap.storage.upserts import UpsertTable
from tastemap.streaming.feeds import Feed, replay_ratings, get_or_create_lookup_table


def stream_rating_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain row counts per UTC month and rating value, for drift monitoring.

    Undated rows are counted under a null month, and NaN or infinite ratings under a null rating.
    """
    output = TableFolder(spark, output_dir)
    feed = feed or replay_ratings(spark, data_dir, output)
    ratings = clean_ratings(feed.ratings(spark)).withColumn(
        "month_start", utc_month_start("ts")
    )
    keys = ["month_start", "rating"]
    counts = ratings.groupBy(*keys).agg(count("*").alias("n_rows"))
    table = UpsertTable(
        output.subfolder("rating_distribution"), keys, counts.schema.toDDL()
    )
    feed.run_updates(counts, table.upsert, output)
    return table.read()


def stream_cluster_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Track each stored segment's rating volume and mean rating per UTC day.

    Users are assigned to the input centers once, on the first run; unassigned users get a null cluster.
    A late rating updates the row for its event date. Undated and invalid ratings are excluded.
    """
    output = TableFolder(spark, output_dir)
    feed = feed or replay_ratings(spark, data_dir, output)
    assignments = get_or_create_lookup_table(
        output,
        "assignments",
        "user_id BIGINT, cluster BIGINT",
        lambda: assign_to_given_centers(spark, data_dir),
    )
    keys = ["rating_date", "cluster"]
    schema = "rating_date DATE, cluster BIGINT, n_ratings BIGINT, rating_sum DOUBLE, avg_rating DOUBLE"
    table = UpsertTable(output.subfolder("daily_activity"), keys, schema)

    def upsert_daily_totals(batch_name: str, ratings: DataFrame) -> None:
        if table.has_batch(batch_name):
            return
        dated_ratings = clean_ratings(ratings).select(
            "user_id", "rating", utc_day("ts").alias("rating_date")
        )
        valid_ratings = dated_ratings.where(
            "rating IS NOT NULL AND rating_date IS NOT NULL"
        )
        enriched = join_dimension(
            valid_ratings, assignments.read(near=valid_ratings), "user_id"
        )
        totals = (
            union_by_name(
                [
                    enriched.selectExpr(
                        *keys,
                        "1L AS n_ratings",
                        "rating AS rating_sum",
                        "true AS is_new"
                    ),
                    table.read(),
                ]
            )
            .groupBy(*keys)
            .agg(
                *(F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")),
                F.max("is_new").alias("is_new")
            )
        )
        table.upsert(
            batch_name,
            totals.where("is_new").withColumn(
                "avg_rating", expr("rating_sum / n_ratings")
            ),
        )

    feed.run_batches(upsert_daily_totals, output)
    return table.read().drop("rating_sum")
