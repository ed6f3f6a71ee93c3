"""Check the SQL generated for key ranges against Python's bisect."""

from bisect import bisect_right

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from metatrail.sources.key_ranges import KeyRanges

KEYS = [None, *range(-1, 11)]


def select(expression, predicate="true"):
    statement = f"SELECT {expression} FROM (SELECT unnest(?) AS k) WHERE {predicate}"
    return [value for (value,) in duckdb.execute(statement, [KEYS]).fetchall()]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), max_size=12).map(sorted), st.integers(1, 4), st.data()
)
def test_partition_predicates_match_each_selected_key_exactly_once(
    bounds, num_partitions, data
):
    ranges = KeyRanges(bounds, num_partitions)
    range_ids = [0 if key is None else bisect_right(bounds, key) for key in KEYS]
    assert select(ranges.number_of("k")) == range_ids

    selected_ids = sorted(
        data.draw(st.sets(st.sampled_from(ranges.numbers), min_size=1))
    )
    predicates = ranges.conditions("k", selected_ids)
    assert len(predicates) <= num_partitions
    matched_keys = [key for predicate in predicates for key in select("k", predicate)]
    assert matched_keys == [
        key for key, range_id in zip(KEYS, range_ids) if range_id in selected_ids
    ]


def test_adjacent_ranges_are_merged():
    ranges = KeyRanges(["a", "b", "it's", "z"])
    assert ranges.conditions("k", [1, 2, 4]) == [
        "(k >= 'a' AND k < 'it''s') OR (k >= 'z')"
    ]
