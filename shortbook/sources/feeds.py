"""Schemas and readers for the Parquet source feeds."""

from pyspark.sql import DataFrame, SparkSession

_BARS_SCHEMA = (
    "symbol string, bar_date date, high double, low double, open_price double, close_price double, "
    "volume double, adj_close double, fetched_at timestamp_ntz"
)
_DISCLOSURES_SCHEMA = "positionsinhaber string, emittent string, isin string, position_text string, datum string, landed_on date"

SCHEMAS = {
    "disclosures": _DISCLOSURES_SCHEMA,
    "foreign_disclosures": _DISCLOSURES_SCHEMA,
    "disclosure_files": "file_id bigint, file_name string, downloaded_at timestamp_ntz, csv_text string",
    "price_bars": _BARS_SCHEMA,
    "index_bars": _BARS_SCHEMA,
    "listings": (
        "isin string, exch_code string, security_type string, match_rank int, ticker string, security_name string"
    ),
    "mapping_calls": (
        "call_id bigint, called_at timestamp_ntz, http_status int, request_json string, response_json string"
    ),
    "name_reviews": "review_id bigint, name_a string, name_b string, same_holder int, queued_on date",
    "stored_holders": "id_holder bigint, org_name string, update_time timestamp_ntz",
    "stored_issuers": "id_issuer bigint, isin string, ticker string, security_name string, update_time timestamp_ntz",
    "stored_positions": (
        "position_date date, holder string, isin string, position_pct double, covering int, increase int"
    ),
    "stored_stocks": (
        "bar_date date, high double, low double, open_price double, close_price double, volume double, "
        "adj_close double, ticker string"
    ),
}


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_feed(spark: SparkSession, name: str) -> DataFrame:
    """Return a DataFrame with the feed's schema that the optimizer recognizes as empty."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def stream_feed(
    spark: SparkSession, input_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, reading at most `max_files` per micro-batch."""
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(input_dir, recursiveFileLookup=True)
    )
