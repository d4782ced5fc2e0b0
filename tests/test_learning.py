"""Evaluate learned matching and collective entity resolution on held-out labels. All people are fictional."""

from collections import defaultdict
from math import prod
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.comparing import assert_same_rows
from tests.samples import read_table, write_tables
from tieout.plans.collective import resolve_collectively
from tieout.queries import people
from tieout.sources.exports import ExportDirectory


def mean_squared_error(reviews, predict):
    return fmean((predict(review) - review["same_company"]) ** 2 for review in reviews)


def get_name_pair(review):
    return review["usage_name"], review["crm_name"]


def mask_labels(pairs_df, keep_condition):
    return pairs_df.withColumns(
        {
            column: F.when(keep_condition, F.col(column))
            for column in ("same", "different")
        }
    )


def make_reviewer(pairs_df, truthful=True):
    """Return a callback that looks up held-out labels for the requested pairs, inverted unless ``truthful``."""
    labels = {
        row[:2]: (row.same > row.different) == truthful for row in pairs_df.collect()
    }
    return lambda requested_pairs: {pair: labels[pair] for pair in requested_pairs}


def test_matches_propagate_iteratively_between_accounts_and_contacts(spark, tmp_path):
    """Matches propagate from an account ID to Ann, the renamed company, Bo and finally the unnamed company."""
    usage_records = [
        ("A", "Acme", "Ann Lee"),
        (None, "Acme Tools", "Lee, Ann"),
        (None, "Acme Tools", "Bo Ray"),
        (None, None, "Bo Ray"),
        (None, "Zzz", "Bo Ray"),
    ]
    usage = [
        {
            "row_id": n,
            "account_id": account,
            "company_name": company,
            "contact_name": name,
            "license_key": "K",
        }
        | {
            "contact_email": (
                "bo@home.example" if name == "Bo Ray" else "ann@home.example"
            )
        }
        for n, (account, company, name) in enumerate(usage_records)
    ]
    contacts = [
        ("A", "Acme", "Ann Lee"),
        ("A", "Acme", "Bo Ray"),
        ("B", "Bay", "Bo Ray"),
    ]
    crm = [
        {
            "row_id": n,
            "account_id": account,
            "company_name": company,
            "contact_first_name": name,
        }
        for n, (account, company, name) in enumerate(contacts)
    ]
    roles = [{"license_key": "K", "user_role": "Admin"}]
    export_dir = write_tables(
        tmp_path, {"usage_export": usage, "role_export": roles, "crm_export": crm}
    )
    resolved_df = people.collective_entity_resolution(spark, export_dir)
    assert_same_rows(
        resolved_df.select(
            "usage_company_name",
            "usage_contact_name",
            "crm_account_id",
            "crm_row_id",
            "evidence",
            "step",
        ),
        [
            ("Acme", None, "A", None, "account_id", 0),
            ("Acme", "Ann Lee", "A", 0, "name_in_account", 1),
            ("Acme Tools", "Lee, Ann", "A", 0, "name_in_account", 1),
            ("Acme Tools", None, "A", None, "contacts", 1),
            ("Acme Tools", "Bo Ray", "A", 1, "name_in_account", 2),
            (None, "Bo Ray", "A", 1, "name_in_account", 2),
            (None, None, "A", None, "contacts", 2),
            ("Zzz", "Bo Ray", "A", 1, "name_in_account", 2),
            ("Zzz", None, None, None, None, None),
        ],
    )


def test_collective_resolution_recovers_masked_account_ids(spark, exports):
    tables = ExportDirectory(spark, exports)
    crm_account_ids = {
        row["account_id"] for row in read_table(exports, "crm_export")
    } - {None}
    ground_truth = defaultdict(set)
    for row in read_table(exports, "usage_export"):
        if row["account_id"] in crm_account_ids:
            ground_truth[row["company_name"], row["license_key"]].add(row["account_id"])

    null_string = F.lit(None).cast("string")
    resolved_df = resolve_collectively(
        tables.usage.withColumn("account_id", null_string),
        tables.roles,
        tables.crm.withColumn("license_key", null_string),
    )
    accounts_df = resolved_df.filter("entity = 'account'").select(
        "usage_company_name", "usage_license_key", "crm_account_id"
    )
    predictions = [
        (row.crm_account_id, ground_truth[row[:2]])
        for row in accounts_df.collect()
        if row[:2] in ground_truth
    ]
    num_correct = sum(
        predicted_id in true_ids for predicted_id, true_ids in predictions
    )
    assert num_correct > 0.8 * len(predictions)
    assert num_correct > 0.9 * sum(
        predicted_id is not None for predicted_id, _ in predictions
    )
