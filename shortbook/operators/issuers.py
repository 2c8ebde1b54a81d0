"""Map securities to their tickers and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

# Default exchange code and security type for ticker lookups.
HOME_EXCHANGE = "GY"
SECURITY_TYPE = "Common Stock"


def select_best_listings(
    listings: DataFrame,
    exchange: str = HOME_EXCHANGE,
    security_type: str = SECURITY_TYPE,
) -> DataFrame:
    """Build a lookup table of `isin`, `ticker` and `name` from each security's best-matching listing.

    Listings are ordered by ascending match rank, with ties broken by ticker and then name, nulls last.
    """
    sort_key = struct(
        "match_rank",
        isnull("ticker"),
        "ticker",
        isnull("security_name"),
        col("security_name").alias("name"),
    )
    return (
        listings.filter(
            (col("exch_code") == exchange) & (col("security_type") == security_type)
        )
        .groupBy("isin")
        .agg(F.min(sort_key).alias("best"))
        .select("isin", "best.ticker", "best.name")
    )


def find_new_isins(df: DataFrame, issuers: DataFrame) -> DataFrame:
    """Return the distinct ISINs in `df` that are missing from the issuer dimension."""
    return df.select("isin").distinct().join(issuers, "isin", "left_anti")


def lookup_tickers(df: DataFrame, ticker_lookup: DataFrame) -> DataFrame:
    """Left join `ticker` and `name` on ISIN. Unmatched rows are kept, with nulls."""
    return df.join(ticker_lookup.select("isin", "ticker", "name"), "isin", "left")


def count_unmapped_securities(securities: DataFrame) -> int:
    """Count the securities that have no ticker."""
    return securities.filter(col("ticker").isNull()).count()


def get_distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers, so a ticker shared by several securities is priced only once."""
    return df.select("ticker").dropna().distinct()


def _with_priced_flag(securities: DataFrame, bars: DataFrame) -> DataFrame:
    priced_tickers = get_distinct_tickers(bars).withColumn("priced", lit(True))
    return securities.join(priced_tickers, "ticker", "left").fillna({"priced": False})


def find_unavailable_tickers(securities: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the tickers that have no price bars, with the number of securities mapped to each."""
    ticker_counts = (
        securities.dropna(subset="ticker")
        .groupBy("ticker")
        .agg(count("*").alias("isin_count"))
    )
    return ticker_counts.join(get_distinct_tickers(bars), "ticker", "left_anti")


def nullify_unpriced_tickers(securities: DataFrame, bars: DataFrame) -> DataFrame:
    """Set tickers that have no price bars to null, preserving the securities' rows and names."""
    ticker = when(col("priced"), col("ticker"))
    return _with_priced_flag(securities, bars).select(
        "isin", ticker.alias("ticker"), "name"
    )


def add_pricing_status(securities: DataFrame, bars: DataFrame) -> DataFrame:
    """Add `status`: `unmapped` if the ticker is null, `unpriced` if it has no price bars, otherwise `priced`."""
    status = (
        when(col("ticker").isNull(), "unmapped")
        .when(col("priced"), "priced")
        .otherwise("unpriced")
    )
    return (
        _with_priced_flag(securities, bars).withColumn("status", status).drop("priced")
    )
