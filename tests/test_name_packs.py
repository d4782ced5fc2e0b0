"""Test that packing index entries into compressed batches preserves rows and reduces shuffle size."""

import random

import pyarrow as pa
import pytest
from tests.test_name_joins import create_names_df, generate_name_variants
from tieout.functions import packs
from tieout.operators import similar_names
from tieout.operators.segment_index import SegmentIndex
from tieout.operators.similar_names import NameSearch


def get_shuffle_bytes_written(df) -> int:
    """Return the total shuffle bytes written by a DataFrame's exchanges. The DataFrame must already be collected."""
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
        nodes += [node.children().apply(idx) for idx in range(node.children().size())]
    return total_bytes


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("at_once", [1, 2000, 1 << 20])
def test_pack_round_trip_preserves_rows_and_groups(monkeypatch, kind, at_once):
    monkeypatch.setattr(packs, "_BYTES_AT_ONCE", at_once)
    rng = random.Random(0)
    rows = [
        (rng.randrange(5), name, rng.choice([None, 1, 2]))
        for name in [*generate_name_variants(1), "", "a\0b", "\n"] * 2
    ]
    schema = pa.schema({"group": pa.int32(), "name": kind, "start": pa.int32()})
    batches = pa.table(list(map(list, zip(*rows))), schema=schema).to_batches(7)
    actual = [
        (pack["group"], *row.values())
        for batch in packs.packed(batches, "group", "name", ["start"])
        for pack in batch.to_pylist()
        for row in packs.unpack_batch(pack[packs.PACK], "name").to_pylist()
    ]
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_shuffle_bytes_per_entry_are_below_half_the_name_length(spark):
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    left_df, right_df = (
        create_names_df(
            spark,
            {"".join(rng.choices(syllables, k=6)) + suffix for _ in range(3000)}
            | {"hooli"},
        )
        for suffix in (" trading corp", " bakery house")
    )
    search = NameSearch(left_df, right_df)
    pairs_df = search.scored_pairs(75)
    pairs_df.collect()
    assert (
        0
        < get_shuffle_bytes_written(pairs_df)
        < 12.5 * SegmentIndex(75).entries(search.names).count()
    )
