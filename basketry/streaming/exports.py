"""Streaming ingestion of order export files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from basketry.session import run_concurrently
from basketry.sources.exports import (
    accepted_records,
    classify_lines,
    check_no_hidden_files,
    rejected_lines,
)
from basketry.streaming.follower import MicroBatch, Follower

EXPORTED_ORDERS = "exported_orders"
LOAD_REPORT = "export_load_report"


def follow_exports(
    lines: DataFrame, follower: Follower, inbox: str | None = None
) -> StreamingQuery:
    """Ingest each export file once: append accepted records, quarantine rejected lines and add a load report row.

    A file must be complete when it appears. If `inbox` is given, each batch first checks it for hidden files.
    """
    orders_table = follower.table(EXPORTED_ORDERS)
    report_table = follower.table(LOAD_REPORT)
    quarantine_table = follower.warehouse.quarantine("streamed_exports")

    def process_batch(batch: MicroBatch) -> None:
        if inbox:
            check_no_hidden_files(orders_table.spark, inbox)
        classified_df = classify_lines(batch.rows).persist()
        outputs = {
            orders_table: accepted_records(classified_df),
            quarantine_table: rejected_lines(classified_df),
            report_table: _aggregate_by_file(classified_df),
        }
        try:
            run_concurrently(
                orders_table.spark,
                [partial(batch.append, table, df) for table, df in outputs.items()],
            )
        finally:
            classified_df.unpersist()

    return follower.start(EXPORTED_ORDERS, lines, process_batch)


def load_report(follower: Follower) -> DataFrame:
    """Return each file's skipped, accepted and rejected line counts and accepted basket value, summed across batches."""
    report_df = follower.table(LOAD_REPORT).read()
    return report_df.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in report_df.columns[1:])
    )


def _aggregate_by_file(classified_df: DataFrame) -> DataFrame:
    verdicts = ("skipped", "accepted", "rejected")
    return classified_df.groupBy("file_name").agg(
        *(
            expr(f"count_if(verdict = '{verdict}') AS {verdict}_lines")
            for verdict in verdicts
        ),
        expr(
            "coalesce(sum(total_basket_value) FILTER (WHERE verdict = 'accepted'), 0) AS accepted_basket_value"
        ),
    )
