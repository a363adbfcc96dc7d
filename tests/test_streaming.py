"""Test that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import pytest
from pyspark.sql import functions as F

from tests.support import scratch_tables, collect_sorted_tuples
from waymark.operators.matching.settings import Register
from waymark.plans.geometry import load_municipality_outlines
from waymark.streaming.address_changes import (
    STATE_TABLE,
    get_latest_states,
    track_addresses,
)
from waymark.streaming.files import read_file_stream
from waymark.streaming.match_cache import CACHE_TABLE, MatchCache


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that adds a file to a stream and processes it, twice if ``replay`` is set."""

    def write_and_process(table, df, start_query, replay=False):
        def process_available():
            start_query(
                read_file_stream(spark, table, str(tmp_path / "arrivals"), 1)
            ).awaitTermination()

        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrivals"))
        process_available()
        if replay:
            # Delete the commit file to simulate a crash just after the batch was written.
            commit_path = max(tmp_path.glob("warehouse/streams/*/commits/[0-9]*"))
            commit_path.unlink()
            commit_path.with_name(f".{commit_path.name}.crc").unlink(missing_ok=True)
            process_available()

    return write_and_process


def test_streaming_address_states_match_batch_result(store, odd_country, deliver):
    changes_df = odd_country.address_changes
    for predicate, replay in (("change_id > 100", False), ("change_id < 200", True)):
        deliver(
            "address_changes",
            changes_df.filter(predicate),
            lambda stream_df: track_addresses(store, stream_df),
            replay,
        )
    assert collect_sorted_tuples(store.read(STATE_TABLE)) == collect_sorted_tuples(
        get_latest_states(changes_df)
    )


def test_cached_matches_are_reused_unless_forced(store, odd_country, deliver):
    addresses_df = odd_country.client_addresses.filter("row_id < 50")
    register = Register(odd_country.areas, odd_country.streets)
    unpublishable_register = Register(
        odd_country.areas, odd_country.streets.withColumn("publishable", F.lit(False))
    )

    deliver("client_addresses", addresses_df, MatchCache(store, register).follow)
    expected = collect_sorted_tuples(
        store.read(CACHE_TABLE).withColumn("client_rows", F.expr("2 * client_rows"))
    )
    deliver(
        "client_addresses",
        addresses_df,
        MatchCache(store, unpublishable_register).follow,
        replay=True,
    )
    assert collect_sorted_tuples(store.read(CACHE_TABLE)) == expected

    MatchCache(store, unpublishable_register, force=True).add(addresses_df)
    street_matches_df = store.read(CACHE_TABLE).filter("match_level = 'STREET'")
    assert set(collect_sorted_tuples(street_matches_df, "status")) == {("KO_11",)}


def test_scratch_tables_do_not_accumulate_across_batches(spark, store, odd_country):
    cache = MatchCache(store, Register(odd_country.areas, odd_country.streets))
    tables_per_batch = []
    for _ in range(10):
        cache.add(odd_country.client_addresses.filter("row_id < 5"))
        tables_per_batch.append(scratch_tables(spark))
    assert tables_per_batch == tables_per_batch[:1] * 10
