"""Streaming job that maintains the item dimension from the item log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.models import dimensions, staging
from basketry.session import using_settings
from basketry.streaming.follower import Follower

CATALOG = "dim_item"


def stream_catalog(
    item_logs_df: DataFrame, runner: Follower, state_partitions: int | None = None
) -> StreamingQuery:
    """Maintain each item's latest attributes and latest positive price.

    The streaming state holds two max aggregates per item, so a late-arriving event never overwrites
    a newer one but can still supply the price. Each micro-batch upserts the items it updated.

    The number of state partitions is fixed when the query first starts and defaults to one per core.
    """
    spark = item_logs_df.sparkSession
    catalog_table = runner.table(CATALOG)
    num_partitions = state_partitions or spark.sparkContext.defaultParallelism
    items_df = dimensions.items(
        dimensions.parse_item_versions(staging.filter_valid_item_logs(item_logs_df))
    )
    with using_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return runner.start(
            CATALOG,
            items_df,
            lambda batch: catalog_table.merge(batch.rows, ["item_key"]),
            mode="update",
        )
