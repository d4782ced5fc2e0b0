"""Tests that a collective entity resolution step shuffles only the affected rows."""

from tests.comparing import assert_same_rows
from tieout.operators.skew import equi_join
from tieout.plans import collective


def test_step_joins_only_people_in_newly_matched_accounts(
    spark, as_if_large, monkeypatch
):
    join_input_counts = []

    def spy_lookup_join(left, right, on):
        join_input_counts.extend([left.count(), right.count()])
        return equi_join(left, right, on)

    monkeypatch.setattr(collective, "lookup_join", spy_lookup_join)
    key_exprs = "string(id) as name_key", "string(null) as address"
    mentions = spark.range(1000).selectExpr(
        "id div 2 as company", "id as person", *key_exprs
    )
    crm_contacts = spark.range(1000).selectExpr(
        "string(id div 2) as crm_account_id", "-id as row_id", *key_exprs
    )
    matches = collective._match_people_within_accounts(
        mentions, spark.sql("select 7L as company, '7' as crm_account_id"), crm_contacts
    )
    assert_same_rows(
        matches, [(person, "7", -person, "name_in_account") for person in (14, 15)]
    )
    assert max(join_input_counts) == 2
