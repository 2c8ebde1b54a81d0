"""Build identifier service requests and parse the logged responses. This module makes no network calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    exists,
    floor,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shortbook.operators.issuers import HOME_EXCHANGE, SECURITY_TYPE
from shortbook.operators.numbering import add_sequential_ids

# Defined by the service: maximum jobs per request, identifier type for ISINs, and success status code.
JOBS_PER_REQUEST = 100
ID_TYPE = "ID_ISIN"
HTTP_OK = 200

REQUEST_SCHEMA = "array<struct<idValue: string>>"
# Read matches as raw JSON strings so that a malformed later match cannot null out the first one.
RESPONSE_SCHEMA = "array<struct<data: array<string>>>"
MATCH_SCHEMA = "ticker string, name string"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_mapping_requests(
    isins_df: DataFrame,
    batch_size: int = JOBS_PER_REQUEST,
    exchange: str = HOME_EXCHANGE,
    security_type: str = SECURITY_TYPE,
) -> DataFrame:
    """Batch distinct ISINs, in ascending order, into JSON arrays of at most `batch_size` jobs."""
    job = struct(
        lit(ID_TYPE).alias("idType"),
        col("isin").alias("idValue"),
        lit(exchange).alias("exchCode"),
        lit(security_type).alias("securityType"),
    )
    return (
        add_sequential_ids(isins_df, ["isin"], "place", last=-1)
        .groupBy(floor(col("place") / batch_size).alias("batch_id"))
        .agg(
            count("*").cast("int").alias("job_count"),
            to_json(sort_array(collect_list(job))).alias("request"),
        )
    )


def _parse_json_object_array(json_col: Column, schema: str) -> Column:
    """Parse `json_col`, returning null unless it is exactly one JSON array containing only objects.

    `from_json` alone would accept a bare object, null elements and trailing text. Trailing text is
    detected by wrapping the input as the first element of a two-element array.
    """
    is_single_array = json_col.rlike(r"\A\s*\[") & (
        json_array_length(concat(lit("["), json_col, lit(",0]"))) == 2
    )
    parsed = array(
        when(is_single_array, from_json(json_col, schema, _STRICT_JSON_OPTIONS))
    )
    return get(F.filter(parsed, lambda elements: ~exists(elements, isnull)), 0)


def _validate_calls(calls_df: DataFrame) -> DataFrame:
    """Add the parsed `jobs` and `results`, and a rejection `reason` that is null for valid calls."""
    parsed_df = calls_df.withColumns(
        {
            "jobs": _parse_json_object_array(col("request_json"), REQUEST_SCHEMA),
            "results": _parse_json_object_array(col("response_json"), RESPONSE_SCHEMA),
        }
    )
    reason = (
        when(col("http_status") != HTTP_OK, "status")
        .when(col("jobs").isNull(), "request")
        .when(col("results").isNull(), "response")
        .when(size("jobs") != size("results"), "result_count")
    )
    return parsed_df.withColumn("reason", reason)


def find_invalid_calls(calls_df: DataFrame) -> DataFrame:
    """Return the calls whose results cannot be paired with their jobs, with a rejection `reason`."""
    return (
        _validate_calls(calls_df)
        .filter(col("reason").isNotNull())
        .drop("jobs", "results")
    )


def parse_mapping_responses(calls_df: DataFrame) -> DataFrame:
    """Explode valid calls into one row per job, with the first match from the result at the same index."""
    job_result_pairs = when(col("reason").isNull(), arrays_zip("jobs", "results"))
    first_match = from_json(
        get("pair.results.data", 0), MATCH_SCHEMA, _STRICT_JSON_OPTIONS
    )
    return (
        _validate_calls(calls_df)
        .select(
            "call_id",
            "called_at",
            posexplode(job_result_pairs).alias("job_index", "pair"),
        )
        .select(
            "call_id",
            "job_index",
            col("pair.jobs.idValue").alias("isin"),
            first_match["ticker"].alias("ticker"),
            first_match["name"].alias("name"),
            "called_at",
        )
    )


def get_latest_mappings(responses_df: DataFrame) -> DataFrame:
    """Return the `ticker` and `name` from the latest response for each `isin`, even if it had no match."""
    latest = F.max(struct("called_at", "call_id", "job_index", "ticker", "name"))
    return (
        responses_df.groupBy("isin")
        .agg(latest.alias("latest"))
        .select("isin", "latest.ticker", "latest.name")
    )
