"""Tests for the number of index entries per name and for index rebuilds after a layout change."""

import json

from tests.test_name_index import RIGHT, count_newly_indexed_names
from tests.test_name_joins import create_names_df
from tieout.filesystem import Folder
from tieout.operators.segment_index import IS_PROBE, SegmentIndex
from tieout.operators.similar_names import NameSearch


def test_name_has_one_probe_per_offset(spark):
    name = "quick brown fox couriers ltd"
    probes_df = (
        SegmentIndex(75)
        .entries(NameSearch(create_names_df(spark, [name])).names)
        .filter(IS_PROBE)
    )
    assert probes_df.count() <= len(name) + 8


def test_index_with_legacy_layout_is_rebuilt(spark, tmp_path):
    count_newly_indexed_names(spark, tmp_path, RIGHT[:20])
    [manifest_path] = tmp_path.glob("threshold-75/_manifests/*.json")
    legacy_manifest = {
        key: value
        for key, value in json.loads(manifest_path.read_text()).items()
        if key != "layout"
    }
    Folder(spark, tmp_path).publish_text(
        f"threshold-75/_manifests/{2:012d}.json", json.dumps(legacy_manifest)
    )
    assert count_newly_indexed_names(spark, tmp_path, RIGHT[:20]) == 20
