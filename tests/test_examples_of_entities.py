"""Example-based tests for entity reports and listings, covering ties, nulls and thresholds."""

import pytest

from quoteloom import tables
from quoteloom.catalog import get_all_jobs
from quoteloom.listings.pages import CoinRequest
from tests.support.examples import assert_table_equals, write_text_table

COINS = """
    coin_id source   external_id           symbol name               current_price market_cap last_updated
    1       market   a1                    A      Alpha              100           2000000000 01
    2       market   a2                    ' a'   Alpha              105           2000000000 02
    3       csv      a                     a      ''                 100           30         2025-02-28
    4       csv      b                     B      Beta               100           10         2025-02-27T23:59:59
    5       otc      b                     B      Beta               105.00000001  -          01
    6       csv      c                     C      -                  0             -          2025-02-28
    7       market   c                     C      Gamma              1             -          03
    8       market   z                     Z      ''                 1             9000000000 01
    9       rss_feed n1                    NEWS   "$A soars, alpha!" 0             0          02
    10      rss_feed n2345678901234567890X NEWS   'Alphabet a1'      0             0          02
    11      rss_feed n3                    NEWS   ''                 0             0          03
"""
ENTITIES = """
    entity_id canonical_symbol canonical_name primary_source primary_coin_id
    1         A                Alpha          market         2
    2         B                Beta           csv            1
    3         C                Gamma          csv            -
    4         D                Delta          csv            99
"""
OPTIONS = {
    "list_source_pages": {"page_size": 2},
    "dashboard_top_coins": {"recent": 3, "shown": 3, "charted": 1},
    "coin_page_counts": {
        "requests": [
            CoinRequest(min_price=100, max_price=105, page=2, page_size=3),
            CoinRequest("x"),
        ]
    },
}
EXPECTED_RESULTS = {
    "entity_counts": """
        entities mappings primary_mappings unlinked_coins empty_entities missing_primaries moved_primaries
        4        7        3                4              1              2                 1
    """,
    "entity_records": """
        coin_id entity_id recency_rank
        2       1         1
        1       1         2
        3       1         3
        5       2         1
        4       2         2
        7       3         1
        6       3         2
    """,
    "entity_quality_report": """
        canonical_symbol records source_count unpriced stale newest_update has_primary price_conflict
        A                3       2            0        0     02            yes         no
        B                2       2            0        1     01            no          yes
        C                2       2            1        0     03            yes         no
        D                0       0            0        0     -             no          no
    """,
    "multi_source_entities": """
        entity_id source_count sources    records
        1         2            csv,market 3
        2         2            csv,otc    2
        3         2            csv,market 2
    """,
    "price_spread": """
        canonical_symbol source_count min_price max_price    min_source max_source spread
        A                2            100       105          csv        market     0.05
        B                2            100       105.00000001 csv        otc        0.0500000001
    """,
    "primary_records": """
        coin_id canonical_symbol confidence is_founder primary_count
        1       A                1          no         2
        2       A                1          yes        2
        7       C                1          no         1
    """,
    "symbol_collisions": """
        source   canonical_symbol coins distinct_names largest_external_id total_market_cap
        market   A                2     1              a1                  4000000000
        rss_feed NEWS             3     3              n1                  0
    """,
    "backfill_entities": """
        canonical_symbol canonical_name     primary_source primary_coin_id coins
        Z                Z                  market         8               1
        NEWS             "$A soars, alpha!" rss_feed       9               3
    """,
    "news_entity_mentions": """
        external_id symbol matched_variants published_at
        n1          A      a,alpha          02
    """,
    "source_totals": """
        source   coins total_market_cap last_update
        market   4     13000000000      03
        csv      3     40               2025-02-28
        otc      1     -                01
        rss_feed 3     0                03
    """,
    "dashboard_cap_share": """
        external_id name market_cap share
        a           N/A  30         0.75
        b           Beta 10         0.25
        c           N/A  0          0
    """,
    "dashboard_headlines": """
        position headline           short_id
        1        'No title'         n3...
        2        "$A soars, alpha!" n1...
        3        'Alphabet a1'      n2345678901234567890...
    """,
    "dashboard_top_coins": """
        rank external_id market_cap_billions in_chart
        1    a2          2                   yes
        2    a1          2                   no
        3    c           -                   no
    """,
    "list_source_pages": """
        source   page position coin_id total_items total_pages
        csv      1    1        3       3           2
        csv      1    2        6       3           2
        csv      2    1        4       3           2
        rss_feed 1    1        11      3           2
        rss_feed 1    2        9       3           2
        rss_feed 2    1        10      3           2
    """,
    "coin_page_counts": """
        request page items_on_page total_items total_pages
        1       2    1             4           2
        2       1    0             0           0
    """,
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, tmp_path, name):
    write_text_table(tmp_path, tables.COINS, COINS)
    write_text_table(tmp_path, tables.ENTITIES, ENTITIES)
    write_text_table(
        tmp_path, tables.KNOWN_SYMBOLS, "symbol name variants \n A Alpha A,Alpha,alpha,"
    )
    assert_table_equals(
        get_all_jobs()[name](spark, str(tmp_path), **OPTIONS.get(name, {})),
        EXPECTED_RESULTS[name],
    )
