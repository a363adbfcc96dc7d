"""Tiled searches must match the join results without shuffling words, trigrams or pairs.

Street names, town names and their misspellings are synthetic.
"""

import random
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from tests.support import make_table, physical_plan
from waymark.operators.matching import joins
from waymark.operators.matching.settings import Register
from waymark.streaming.match_cache import MatchCache


def random_words(rng, count, alphabet="ABCO"):
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(count)}
        - {"A"}
    )


def make_match_streets_args(spark, reference_streets, input_streets):
    """Build the ``match_streets`` arguments from (zone, label) pairs."""
    rows = [
        {
            "street_code": f"{n:05}",
            "street_id": n % 11,
            "area_code": zone,
            "street_name": name,
        }
        for n, (zone, name) in enumerate(reference_streets)
    ]
    streets_df = make_table(spark, "streets", rows, active=True, publishable=True)
    roles_df = spark.createDataFrame(
        [("STREET", "RUE", "V")], ["element", "word", "default_role"]
    )
    keys_df = spark.createDataFrame(
        [(str(key), *key) for key in input_streets],
        ["match_key", "parent_key", "street"],
    )
    zones_df = spark.createDataFrame(
        [(zone, [zone]) for zone in dict(reference_streets)], ["match_key", "codes"]
    )
    return (
        keys_df,
        zones_df,
        Register(make_table(spark, "areas", []), streets_df, roles=roles_df),
    )


def test_standardization_does_not_shuffle_batch(store, odd_country, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    cache = MatchCache(store, Register(odd_country.areas, odd_country.streets))
    assert "hashpartitioning" not in physical_plan(
        cache.keyed(odd_country.client_addresses)
    )
