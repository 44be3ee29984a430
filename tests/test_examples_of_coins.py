"""Example-based tests for coin and coin update jobs, covering ties, nulls and thresholds."""

import pytest

from quoteloom import tables
from quoteloom.catalog import get_all_jobs
from tests.support.examples import assert_table_equals, write_text_table

COINS = """
    coin_id source external_id symbol name  current_price market_cap last_updated created_at updated_at
    1       market a           A      Alpha 9             100        11T10        01         20
    2       csv    idle        I      Idle  1             7          01           01         01
"""
# Update 3 is duplicated, 2 and 3 have the same ingestion time, 4 corrects 3, and 6 is ingested before 5.
UPDATES = """
    update_id run_id source external_id symbol name  current_price market_cap last_updated   ingested_at
    1         r1     market a           A      Alpha 10            110        11T10          11T11
    2         r2     market a           A      -     15            120        11T11          11T13
    3         r2     market a           A      -     22.50000001   130        11T12          11T13
    3         r2     market a           A      -     22.50000001   130        11T12          11T13
    4         r3     market a           A      Alpha 12            -          11T12          13
    5         r5     csv    a           ' a'   Alpha 18            5          12T12          13
    6         r4     csv    a           b      Beta  6             50         12T12:00:00.5  11
    7         r5     csv    A           A      ''    -             -          13             13
"""
RUNS = """
    run_id source status  records_processed started_at  completed_at
    r1     market success 1                 10          11T11
    r2     market success 3                 11T13       24
    r3     market success 1                 13          24T00:00:01
    r4     csv    failed  0                 11          11
    quiet  csv    success -                 11          -
    old    csv    success 9                 10T23:59:59 11
"""
ENTITIES = """
    entity_id canonical_symbol canonical_name primary_source primary_coin_id created_at
    1         A                Alpha          market         1               01
"""
MERGED_COINS = """
    source external_id symbol name  current_price market_cap last_updated created_at updated_at
    market a           A      Alpha 12            -          11T12        01         13
    csv    a           ' a'   Alpha 18            5          12T12        11         13
    csv    A           A      ''    -             -          13           13         13
    csv    idle        I      Idle  1             7          01           01         01
"""
EXPECTED_RESULTS = {
    "upsert_coins": MERGED_COINS,
    "stream_upsert_coins": MERGED_COINS,
    "upsert_outcome": """
        source run_id distinct_coins inserted updated superseded
        market r1     1              0        1       0
        market r2     1              0        1       1
        market r3     1              0        1       0
        csv    r4     1              1        0       0
        csv    r5     2              1        1       0
    """,
    "committed_coins": """
        source external_id name current_price run_id
        market a           -    22.50000001   r2
        csv    idle        Idle 1             -
    """,
    "late_records": """
        update_id newest_before seconds_late
        5         12T12:00:00.5 0.5
    """,
    "coin_identity_history": """
        source external_id version symbol name  valid_from valid_to observations
        market a           1       A      Alpha 20         11T13    2
        market a           2       A      -     11T13      13       2
        market a           3       A      Alpha 13         -        1
        csv    a           1       b      Beta  11         13       1
        csv    a           2       ' a'   Alpha 13         -        1
        csv    A           1       A      ''    13         -        1
        csv    idle        1       I      Idle  01         -        1
    """,
    "daily_source_totals": """
        source day coins total_market_cap
        market 11  1     130
        market 12  1     130
        market 13  1     0
        csv    11  2     57
        csv    12  2     57
        csv    13  3     12
    """,
    "daily_price_bars": """
        source external_id day open_price high_price low_price close_price quotes
        market a           11  10         15         10        12          3
        csv    a           12  18         18         6         6           2
    """,
    "price_jumps": """
        update_id previous_price current_price change_percent
        3         15             22.50000001   750000001/15000000
        6         18             6             -200/3
    """,
    "cross_source_price_history": """
        update_id canonical_symbol market_update_id market_price deviation
        5         A                4                12           0.5
        6         B                -                -            -
    """,
    "reconcile_runs": """
        run_id status  records_processed logged_updates verdict
        r1     success 1                 1              ok
        r2     success 3                 2              mismatch
        r3     success 1                 1              ok
        r4     failed  0                 1              uncommitted
        r5     -       -                 2              unlisted
        quiet  success -                 0              ok
    """,
    "stream_dedup_updates": """
        source current_price last_updated
        market 10            11T10
        market 15            11T11
        market 22.50000001   11T12
        market 12            11T12
        csv    18            12T12
        csv    6             12T12:00:00.5
        csv    -             13
    """,
    "stream_ingest_volume": """
        source window_start window_end updates unpriced delayed newest_update
        market 11           12         3       0        1       11T12
        market 13           14         1       0        1       11T12
        csv    11           12         1       0        0       12T12:00:00.5
        csv    13           14         2       1        1       13
    """,
    "resolve_master_entities": """
        canonical_symbol canonical_name primary_source primary_external_id created_at is_new
        A                Alpha          market         a                   01         no
        B                Curated        csv            a                   11         yes
    """,
    "link_entity_mappings": """
        source external_id canonical_symbol previous_symbol action  is_primary
        market a           A                A               kept    1
        csv    a           A                -               created 0
        csv    A           A                -               created 0
        csv    idle        I                I               kept    0
    """,
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_returns_expected_rows(spark, tmp_path, name):
    write_text_table(tmp_path, tables.COINS, COINS)
    write_text_table(tmp_path, tables.COIN_UPDATES, UPDATES)
    write_text_table(tmp_path, tables.RUNS, RUNS)
    write_text_table(tmp_path, tables.ENTITIES, ENTITIES)
    write_text_table(tmp_path, tables.KNOWN_SYMBOLS, "symbol name \n B Curated")
    assert_table_equals(
        get_all_jobs()[name](spark, str(tmp_path)), EXPECTED_RESULTS[name]
    )
