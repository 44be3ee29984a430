"""Record formats for each source. To add a source, declare a new ``RecordFormat``."""

from dataclasses import dataclass

from quoteloom.tables import CSV, MARKET, NEWS
from quoteloom.validation.rules import (
    Amount,
    Check,
    Constant,
    Forbidden,
    OptionalNamedObjects,
    OptionalText,
    Text,
    Time,
)

_NULL = Constant(None)


@dataclass(frozen=True, kw_only=True)
class RecordFormat:
    """A mapping from a source's payload fields to the unified coin schema, plus additional validation checks."""

    source: str
    external_id: Text
    symbol: Text | Constant
    name: Text | Constant = _NULL
    current_price: Amount | Constant = _NULL
    market_cap: Amount | Constant = _NULL
    volume_24h: Amount | Constant = _NULL
    price_change_24h: Amount | Constant = _NULL
    last_updated: Time
    checks: tuple[Check, ...] = ()


MARKET_FORMAT = RecordFormat(
    source=MARKET,
    external_id=Text("id"),
    symbol=Text("symbol"),
    name=Text("name"),
    current_price=Amount("current_price"),
    market_cap=Amount("market_cap"),
    volume_24h=Amount("total_volume"),
    price_change_24h=Amount("price_change_percentage_24h"),
    last_updated=Time("last_updated"),
)

CSV_FORMAT = RecordFormat(
    source=CSV,
    external_id=Text("id"),
    symbol=Text("symbol"),
    name=Text("name"),
    current_price=Amount("price"),
    market_cap=Amount("market_cap"),
    volume_24h=Amount("volume_24h"),
    price_change_24h=Amount("price_change_24h"),
    last_updated=Time("timestamp"),
    # Extra CSV values with no header column are archived under this key.
    checks=(Forbidden("null"),),
)

NEWS_AUTHORS = OptionalNamedObjects("authors")

NEWS_FORMAT = RecordFormat(
    source=NEWS,
    external_id=Text("id"),
    symbol=Constant("NEWS"),
    name=Text("title", max_length=100),
    current_price=Constant(0),
    market_cap=Constant(0),
    volume_24h=Constant(0),
    price_change_24h=Constant(0),
    last_updated=Time("date_published", iso_only=True),
    checks=(
        Text("url"),
        OptionalText("content_text"),
        OptionalText("content_html"),
        OptionalText("image"),
        NEWS_AUTHORS,
    ),
)

OTC_DESK_FORMAT = RecordFormat(
    source="otc_desk",
    external_id=Text("id"),
    symbol=Text("ticker"),
    current_price=Amount("mid", within=("quote",)),
    last_updated=Time("as_at"),
)

POLLED_FORMATS = (MARKET_FORMAT, CSV_FORMAT, NEWS_FORMAT)
