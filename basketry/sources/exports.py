"""Read and validate order exports: CSV files with one order per line.

Spark's CSV reader tolerates stray quotes and merges the fields after an unclosed quote into one value.
This module instead validates each line independently against a strict CSV format.
"""

from pyspark.sql import DataFrame, SparkSession

from basketry.functions.text import read_amount, read_time, read_whole_number
from basketry.sources.files import list_hidden_files

# Record fields in file order, each mapped to the parser that converts it to its target type.
FIELD_PARSERS = {
    "time_order_received_utc": read_time,
    "purchase_key": str,
    "customer_key": str,
    "delivery_distance_line_meters": read_whole_number,
    "service_fee": read_amount,
    "courier_base_fee": read_amount,
    "total_basket_value": read_amount,
    "item_basket_description": str,
}
REQUIRED_FIELDS = ("time_order_received_utc", "purchase_key")
HEADER = ",".join(FIELD_PARSERS)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]+|"")*+"|[^",]*)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_LINE_EXPRS = (
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "value AS line_text",
)


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in `folder` as (file_name, line_text) rows."""
    check_no_hidden_files(spark, folder)
    return spark.read.text(folder).selectExpr(*_LINE_EXPRS)


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines as files arrive in `folder`, with the same schema as `read_export_lines`."""
    check_no_hidden_files(spark, folder)
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        .text(folder)
        .selectExpr(*_LINE_EXPRS)
    )


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if `folder` contains non-empty hidden files, whose orders Spark would silently skip."""
    if hidden_files := list_hidden_files(spark, folder):
        raise ValueError(
            f"Spark cannot read files whose names start with _ or . so rename these in {folder}: {hidden_files}"
        )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed fields and add a `verdict` (skipped, accepted, rejected) and a rejection `reason`."""
    fields_expr = (
        rf"regexp_extract_all(concat(line_text, ','), r'\G({_CSV_FIELD_PATTERN}),')"
    )
    unquote_expr = """nullif(IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f), '')"""
    raw_fields = {
        name: f"get(fields, {index})" for index, name in enumerate(FIELD_PARSERS)
    }
    rejection_rules = {
        "bad_quoting": f"NOT line_text RLIKE r'{_CSV_LINE_PATTERN}'",
        "wrong_field_count": f"size(fields) != {len(FIELD_PARSERS)}",
        **{
            f"missing_{name}": f"{raw_fields[name]} IS NULL" for name in REQUIRED_FIELDS
        },
        **{
            f"unreadable_{name}": f"{raw_fields[name]} IS NOT NULL AND {name} IS NULL"
            for name in FIELD_PARSERS
        },
    }
    rejection_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in rejection_rules.items()
    )
    skip_condition = f"coalesce(line_text, '') IN ('', '{HEADER}')"
    return (
        lines_df.selectExpr(
            "*", f"transform({fields_expr}, f -> {unquote_expr}) AS fields"
        )
        .selectExpr(
            "*",
            *(
                f"{parse(raw_fields[name])} AS {name}"
                for name, parse in FIELD_PARSERS.items()
            ),
        )
        .selectExpr(
            "* EXCEPT (fields)",
            f"CASE WHEN {skip_condition} THEN NULL {rejection_cases} END AS reason",
        )
        .selectExpr(
            "*",
            f"IF({skip_condition}, 'skipped', IF(reason IS NULL, 'accepted', 'rejected')) AS verdict",
        )
    )


def accepted_records(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("verdict = 'accepted'").drop(
        "line_text", "reason", "verdict"
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("verdict = 'rejected'").drop(*FIELD_PARSERS, "verdict")
