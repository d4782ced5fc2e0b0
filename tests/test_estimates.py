"""Compare sketch-based and sample-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.comparing import assert_matches_sql
from tests.samples import read_table, write_tables
from tieout.plans import estimates
from tieout.queries import profiles


@pytest.fixture(scope="module")
def crowded_exports(tmp_path_factory):
    """Write skewed exports in which one account ID has a third of the rows and many company names."""
    usage, crm = (
        [
            {
                "row_id": n,
                "account_id": "hot" if n % 3 == 0 else f"id{n}",
                "company_name": f"{prefix} {n * n % 1009:x}",
            }
            for n in range(900)
        ]
        for prefix in ("Mill", "Mills")
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"), {"usage_export": usage, "crm_export": crm}
    )


@pytest.fixture(params=["exports", "awkward_exports", "crowded_exports"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_key_overlap_is_within_tolerance(spark, folder):
    tables = [read_table(folder, name) for name in ("usage_export", "crm_export")]
    report = {
        key: counts
        for key, *counts in profiles.approx_key_overlap(spark, folder).collect()
    }
    assert set(report) == set(estimates.OVERLAP_KEYS)
    for key, counts in report.items():
        left, right = ({row[key] for row in table} - {None} for table in tables)
        assert counts[:3] == pytest.approx(
            [len(left), len(right), len(left | right)], rel=0.03
        )
        assert counts[3] == pytest.approx(
            len(left & right), abs=0.03 * len(left | right)
        )


def test_approx_hot_keys_include_frequent_values_and_exclude_rare_values(spark, folder):
    usage = read_table(folder, "usage_export")
    exact_counts = Counter(
        (key, row[key])
        for row in usage
        for key in estimates.HOT_KEYS
        if row[key] is not None
    )
    report = {
        (key, value): row_count
        for key, value, row_count in profiles.approx_hot_keys(spark, folder).collect()
    }
    assert {
        value
        for value, row_count in exact_counts.items()
        if row_count >= 0.01 * len(usage)
    } <= set(report)
    for value, row_count in report.items():
        assert exact_counts[value] >= 0.005 * len(usage)
        assert row_count == pytest.approx(exact_counts[value], abs=0.002 * len(usage))


def test_approx_score_quantiles_have_rank_error_within_one_percent(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(estimates, "_SAMPLED_PAIRS", 30_000)
    report = profiles.approx_score_quantiles(spark, folder).collect()
    for key in ("account_id", "license_key"):
        names_by_key = defaultdict(lambda: (set(), set()))
        for side, table in enumerate(("usage_export", "crm_export")):
            for row in read_table(folder, table):
                if None not in (row[key], row["company_name"]):
                    names_by_key[row[key]][side].add(row["company_name"])
        pairs = {
            (a, b) for left, right in names_by_key.values() for a in left for b in right
        }
        scores = [brute_force.name_score(*pair) for pair in pairs]
        quantile_rows = [row for row in report if row.link_column == key]
        assert sorted(row.percent for row in quantile_rows) == (
            list(estimates.PERCENTS) if pairs else []
        )
        for row in quantile_rows:
            assert row.pairs == len(pairs) and row.score in scores
            assert 100 * sum(score < row.score for score in scores) <= (
                row.percent + 1
            ) * len(scores)
            assert 100 * sum(score <= row.score for score in scores) >= (
                row.percent - 1
            ) * len(scores)


def test_known_pair_counts_are_exact_for_skewed_key(spark, crowded_exports):
    report = profiles.blocking_key_quality(spark, crowded_exports)
    assert_matches_sql(report, profiles.BLOCKING_KEY_QUALITY_SQL, crowded_exports)
