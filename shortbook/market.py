"""Configuration for the market that a warehouse covers."""

from dataclasses import dataclass
from datetime import date

from shortbook.operators.issuers import HOME_EXCHANGE, SECURITY_TYPE
from shortbook.operators.prices import HOME_SUFFIX, INDEX_SYMBOL, INDEX_TICKER
from shortbook.period import HISTORY_START


@dataclass(frozen=True)
class Market:
    """Settings for ticker lookup, price and index symbols, and the history start date.

    Codes and symbols are matched exactly. All jobs on a warehouse must use the same market.
    """

    exchange: str = HOME_EXCHANGE
    security_type: str = SECURITY_TYPE
    suffix: str = HOME_SUFFIX
    index_symbol: str = INDEX_SYMBOL
    index_label: str = INDEX_TICKER
    history_start: date = HISTORY_START


DEFAULT_MARKET = Market()
