"""Tests that a CRM change triggers a name rematch only if the changed name can rank in an account's top matches."""

from datetime import UTC, datetime

from tests.comparing import assert_matches_sql
from tests.samples import write_tables
from tieout.plans import incremental
from tieout.plans.accounts import match_accounts
from tieout.queries import changes


def test_name_ranked_below_top_ten_does_not_trigger_rematch(
    spark, tmp_path, monkeypatch
):
    # Synthetic company name -> (number of existing CRM branches, suffix of a new branch upserted with a lower row_id).
    companies = {
        "Quick Brown Fox": (10, "xyz"),
        "Jumping Wizard": (9, "xyz"),
        "Velvet Sloth Hotel": (10, "x"),
    }
    branches = [
        f"{name} {digit}"
        for name, (count, _) in companies.items()
        for digit in range(count)
    ]
    upsert_fields = {
        "change_type": "upsert",
        "changed_at": datetime(2025, 7, 1, tzinfo=UTC),
    }
    tables = {
        "usage_export": [
            {"row_id": i, "company_name": name, "license_key": name}
            for i, name in enumerate(companies)
        ],
        "role_export": [
            {"license_key": name, "user_role": "Admin"} for name in companies
        ],
        "crm_export": [
            {"row_id": i, "account_id": name, "company_name": name}
            for i, name in enumerate(branches, 9)
        ],
        "crm_changes": [
            {
                **upsert_fields,
                "change_id": i,
                "row_id": i,
                "account_id": f"new {i}",
                "company_name": f"{name} {suffix}",
            }
            for i, (name, (_, suffix)) in enumerate(companies.items())
        ],
    }
    folder = write_tables(tmp_path, tables)
    rematched_names = set()

    def spy_match_accounts(accounts, *args, **kwargs):
        rematched_names.update(row.usage_company_name for row in accounts.collect())
        return match_accounts(accounts, *args, **kwargs)

    monkeypatch.setattr(incremental, "match_accounts", spy_match_accounts)
    df = changes.incremental_reconcile_accounts(spark, folder)
    assert_matches_sql(df, changes.INCREMENTAL_RECONCILE_ACCOUNTS_SQL, folder)
    assert rematched_names == {"Jumping Wizard", "Velvet Sloth Hotel"}
