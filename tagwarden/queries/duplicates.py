"""Duplicate detection and deduplication queries for customer records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.checks import email_format, mobile_number
from tagwarden.functions.text import is_filled
from tagwarden.operators import duplicates
from tagwarden.operators.similar_pairs import similar_pairs
from tagwarden.queries.crm import (
    BIRTH_DATE_COLUMNS,
    BUSINESS_KEY,
    CRM_CUSTOMER,
    survivorship_order,
    open_crm,
    read_table,
)

_BIRTH_COLUMNS = (*BIRTH_DATE_COLUMNS, "c_birth_country")


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently reviewed row for each business key and write the result."""
    return (
        open_crm(spark, data_dir)
        .cleaner()
        .deduplicate(CRM_CUSTOMER, BUSINESS_KEY, survivorship_order())
    )


def merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into one record per business key, filling missing values, and write the merge lineage."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    keyed_df = customers.rows.withColumn(
        "customer_key", F.nullif(F.upper(F.trim("c_customer_id")), F.lit(""))
    )
    fill_columns = [
        "c_salutation",
        "c_first_name",
        "c_last_name",
        "c_birth_country",
        "c_email_address",
        "c_ssn",
    ]
    golden_df = duplicates.merge_duplicates(
        keyed_df, customers.key, "customer_key", "c_last_review_date", fill_columns
    )
    with crm.warehouse.side_table(customers, "merged").replacing(
        golden_df
    ) as merged_df:
        lineage_df = duplicates.merge_lineage(
            keyed_df, merged_df, customers.key, "customer_key"
        )
        crm.warehouse.side_table(customers, "merged_into").replace(lineage_df)
    return merged_df


def fuzzy_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs by fuzzy name matching, blocking on birth date and birth country."""
    customers_df = read_table(spark, data_dir, "crm_customer")
    pairs_df = duplicates.fuzzy_duplicate_pairs(
        customers_df, "c_customer_sk", _full_name(), _BIRTH_COLUMNS, threshold=90
    )
    return pairs_df.toDF("left_sk", "right_sk", "score")


def fuzzy_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicates by fuzzy name matching and return each customer's group ID and group size."""
    customers_df = read_table(spark, data_dir, "crm_customer")
    groups_df = duplicates.fuzzy_duplicate_groups(
        customers_df, "c_customer_sk", _full_name(), _BIRTH_COLUMNS, threshold=90
    )
    return groups_df.toDF("c_customer_sk", "group_id", "group_size")


def approx_similar_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate email addresses across all customers. The search is exact for any string length."""
    customers_df = read_table(spark, data_dir, "app_customers")
    emails_df = customers_df.filter(email_format(F.col("email"))).select(
        F.lower("email").alias("text")
    )
    return similar_pairs(emails_df, threshold=95).toDF("email_a", "email_b", "score")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers that are transitively linked by a shared valid email address or phone number."""
    email, phone = F.col("email"), F.col("phone")
    match_keys = [
        F.when(email_format(email), F.lower(email)),
        F.when(mobile_number(phone), phone),
    ]
    return duplicates.link_clusters(
        read_table(spark, data_dir, "app_customers"), "id", match_keys
    )


def spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster birth country spellings without a reference list and suggest a canonical value per cluster."""
    return duplicates.spelling_clusters(
        read_table(spark, data_dir, "crm_customer"), "c_birth_country", threshold=90
    )


def _full_name() -> Column:
    first_name = F.col("c_first_name")
    last_name = F.col("c_last_name")
    return F.when(
        is_filled(first_name) & is_filled(last_name),
        F.concat_ws(" ", F.trim(first_name), F.trim(last_name)),
    )
