"""Tests for merging two JSON columns, checked against a recursive reference implementation."""

import json
import random
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import functions as F

from tests.support import collect_dicts, collect_sorted_tuples
from waymark.operators.json_merge import ConflictRule, merge_json


def parse_json_object(text):
    try:
        document = json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return {}
    return document if isinstance(document, dict) else {}


def expected_merge(a, b, rule):
    merged, conflict_count = a | b, 0
    for key in a.keys() & b.keys():
        if isinstance(a[key], dict) and isinstance(b[key], dict):
            merged[key] = expected_merge(a[key], b[key], "B_REPLACE_A")[0]
        else:
            concatenated = [
                item
                for side in (a[key], b[key])
                for item in (side if isinstance(side, list) else [side])
            ]
            merged[key] = {
                "B_REPLACE_A": b[key],
                "A_REPLACE_B": a[key],
                "CONCAT": concatenated,
            }[rule]
            conflict_count += 1
    return merged, conflict_count, leaves(merged)


def leaves(value):
    members = value.values() if isinstance(value, dict) else value
    return sum(map(leaves, members)) if isinstance(value, dict | list) else 1


def index_merge_results(rows):
    return {
        (row_id, rule): (parse_json_object(text), *counts)
        for row_id, rule, text, *counts in map(dict.values, rows)
    }


def test_merges_random_documents_with_duplicate_keys_and_special_characters(spark):
    rng = random.Random(1)
    keys = ['"a"', r'"\u0061"', '"A"', '""', r'"é\"/"']
    scalars = [
        "null",
        "true",
        "1.50",
        "-0",
        "1e400",
        "1" * 30,
        '"1"',
        '"{}"',
        r'"[\n\\]"',
        '":"',
        '""',
    ]

    def generate_json(depth, kind=None):
        kind = kind or rng.choice("sssoool" if depth else "s")
        members = (generate_json(depth - 1) for _ in range(rng.randrange(5)))
        if kind == "o":
            return (
                "{ "
                + ", ".join(f"{rng.choice(keys)}: {member}" for member in members)
                + "}"
            )
        return f"[\n{' , '.join(members)} ]" if kind == "l" else rng.choice(scalars)

    # The invalid inputs are synthetic.
    documents = [
        None,
        "",
        "[1]",
        '{"a": 1} x',
        *(generate_json(3, "o") for _ in range(120)),
    ]
    rows = [
        (n, rule.value, *pair)
        for n, pair in enumerate(pairwise(documents))
        for rule in ConflictRule
    ]
    input_df = spark.createDataFrame(rows, ["n", "rule", "value", "key"])
    merged_df = merge_json(input_df, ["n", "rule"], "value", "key", F.col("rule"))
    assert index_merge_results(collect_dicts(merged_df)) == {
        (n, rule): expected_merge(parse_json_object(a), parse_json_object(b), rule)
        for n, rule, a, b in rows
    }


def test_merge_handles_deep_nesting_and_preserves_number_formatting(spark):
    def nest_json(inner):
        return '{"k":' * 11 + inner + "}" * 11

    row = None, nest_json('{"a":1.50,"c":1}'), nest_json('{"b":[],"c":2E3}')
    input_df = spark.createDataFrame([row], "id int, a string, b string")
    merged_df = merge_json(input_df, ["id"], "a", "b", ConflictRule.A_REPLACE_B)
    assert collect_sorted_tuples(merged_df) == [
        (None, nest_json('{"a":1.50,"b":[],"c":2E3}'), 0, 2)
    ]
    assert merge_json(
        input_df.limit(0), ["id"], "a", "b", ConflictRule.CONCAT
    ).isEmpty()
