"""Detect duplicate and conflicting CRM records, which cause multiple matches during reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.text import (
    PRODUCT_SEPARATOR,
    blank_to_null,
    email_address,
    has_words,
    normalize_name,
    product_list,
)
from tieout.operators.set_joins import jaccard_pairs, shared_items
from tieout.operators.similar_names import NameSearch
from tieout.operators.skew import lookup_join, salted_join
from tieout.plans import contacts
from tieout.scratch import stage, stage_if_large
from tieout.sources.layouts import CRM

DUPLICATE_NAME_THRESHOLD = 85
CONTACT_OVERLAP_THRESHOLD = 0.5
_VOTED_COLUMNS = ("company_name", "billing_country", "brand_id", "license_key")


def find_duplicate_names(
    crm: DataFrame, threshold: int = DUPLICATE_NAME_THRESHOLD
) -> DataFrame:
    """Return pairs of CRM account ids with similar names, their best score and whether they share a license key."""
    crm = CRM.conform(crm).filter("account_id is not null")
    account_names = (
        crm.filter(has_words("company_name"))
        .select("account_id", "company_name")
        .distinct()
    )
    account_names = stage(
        account_names.select(
            "account_id", normalize_name("company_name").alias("form")
        ).distinct(),
        "named-ids",
    )
    exact_matches = (
        account_names.groupBy("form")
        .count()
        .filter("count > 1")
        .selectExpr("form", "form", "100")
    )
    name_pairs = NameSearch(account_names).pairs(threshold).union(exact_matches)
    id_pairs = salted_join(
        name_pairs, account_names.toDF("a", "left_form"), "left_form"
    )
    id_pairs = salted_join(
        id_pairs, account_names.toDF("b", "right_form"), "right_form"
    )
    pair_columns = ["account_id_a", "account_id_b"]
    pairs = (
        id_pairs.filter("a != b")
        .groupBy(F.least("a", "b"), F.greatest("a", "b"))
        .max("score")
    )
    pairs = stage(pairs.toDF(*pair_columns, "score"), "duplicate-ids")

    licenses = stage_if_large(
        crm.select("account_id", "license_key").dropna().distinct(), "licenses"
    )
    licenses = lookup_join(
        licenses,
        licenses.groupBy("license_key").count().filter("count > 1"),
        "license_key",
        "semi",
    )
    shared_licenses = shared_items(
        pairs,
        *(licenses.withColumnRenamed("account_id", column) for column in pair_columns),
    )
    flags = shared_licenses.select(
        *pair_columns, F.lit(True).alias("same_license")
    ).distinct()
    return pairs.join(flags, pair_columns, "left").fillna({"same_license": False})


def find_duplicates_by_contacts(
    crm: DataFrame, threshold: float = CONTACT_OVERLAP_THRESHOLD
) -> DataFrame:
    """Return pairs of CRM account ids whose sets of email addresses reach ``threshold`` in Jaccard similarity.

    Company names are ignored. Accounts with only one email address are excluded.
    """
    account_emails = CRM.conform(crm).select(
        "account_id", email_address("contact_email").alias("address")
    )
    pairs = jaccard_pairs(account_emails.dropna().distinct(), threshold, least_size=2)
    return pairs.toDF("account_id_a", "account_id_b", "overlap")


def find_duplicate_contacts(crm: DataFrame) -> DataFrame:
    """Return email addresses shared by distinct CRM contacts, with account and spelling counts and the first row id."""
    return (
        CRM.conform(crm, "row_id")
        .filter(F.col("contact_email").contains("@"))
        .groupBy(*contacts.CRM_GRAIN)
        .agg(F.min("row_id").alias("row_id"))
        .groupBy(email_address("contact_email").alias("address"))
        .agg(
            F.count("*").alias("contacts"),
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct("contact_email").alias("spellings"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("contacts > 1")
    )


def build_golden_accounts(crm: DataFrame) -> DataFrame:
    """Build one golden record per CRM account id.

    Each column takes its most frequent non-null value, with ties broken by the earliest row. ``products`` is the
    union of the account's products. ``conflicts`` counts the columns that had more than one distinct value.
    """
    variants = (
        CRM.conform(crm, "row_id")
        .filter("account_id is not null")
        .groupBy("account_id", *_VOTED_COLUMNS, "products")
        .agg(F.count("*").alias("votes"), F.min("row_id").alias("row_id"))
    )
    field_entries = F.array(
        *(
            F.struct(F.lit(name).alias("field"), F.col(name).alias("value"))
            for name in _VOTED_COLUMNS
        )
    )
    product_entries = F.transform(
        product_list("products"),
        lambda product: F.struct(
            F.lit("product").alias("field"), product.alias("value")
        ),
    )
    value_counts = (
        variants.select(
            "account_id",
            "votes",
            "row_id",
            F.inline(F.concat(field_entries, F.coalesce(product_entries, F.array()))),
        )
        .groupBy("account_id", "field", "value")
        .agg(F.expr("struct(sum(votes) as votes, -min(row_id) as age) as standing"))
    )
    filters = {
        name: f"filter (where field = '{name}' and value is not null)"
        for name in (*_VOTED_COLUMNS, "product")
    }
    products = F.array_join(
        F.sort_array(F.expr(f"collect_list(value) {filters['product']}")),
        PRODUCT_SEPARATOR,
    )
    return value_counts.groupBy("account_id").agg(
        *(
            F.expr(f"max_by(value, standing) {filters[name]} as {name}")
            for name in _VOTED_COLUMNS
        ),
        blank_to_null(products).alias("products"),
        F.expr(
            " + ".join(f"int(count(*) {filters[name]} > 1)" for name in _VOTED_COLUMNS)
        ).alias("conflicts"),
    )
