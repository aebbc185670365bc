"""Ad hoc column-level, row-level and referential integrity checks. Results are not persisted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.functions.checks import (
    email_format,
    email_strict,
    is_within_max_age,
    mobile_number,
)
from tagwarden.functions.text import is_filled
from tagwarden.operators import violations
from tagwarden.operators.addresses import check_international_addresses
from tagwarden.operators.run_reports import is_verdict
from tagwarden.operators.validation import check_column
from tagwarden.operators.violations import Condition
from tagwarden.queries.crm import AS_OF, CRM_CUSTOMER, SALUTATIONS, open_crm, read_table


def check_not_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every customer's name is neither null nor blank."""
    return check_column(
        read_table(spark, data_dir, "app_customers"), "id", "full_name", is_filled
    )


def check_email_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the basic format of every email address."""
    return check_column(
        read_table(spark, data_dir, "app_customers"), "id", "email", email_format
    )


def check_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every phone number is a ten-digit mobile number."""
    return check_column(
        read_table(spark, data_dir, "app_customers"), "id", "phone", mobile_number
    )


def check_max_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every registration is at most one calendar year old."""
    customers_df = read_table(spark, data_dir, "app_customers")
    return check_column(
        customers_df,
        "id",
        "registration_date",
        lambda col: is_within_max_age(col, AS_OF.date()),
    )


def check_email_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every email address against strict ASCII syntax and length limits."""
    return check_column(
        read_table(spark, data_dir, "crm_customer"),
        "c_customer_sk",
        "c_email_address",
        email_strict,
    )


def check_email_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check full email syntax, including non-ASCII local parts and domains, and report failure reasons."""
    customers_df = read_table(spark, data_dir, "crm_customer")
    return check_international_addresses(
        customers_df, "c_customer_sk", "c_email_address"
    )


def find_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells that violate ad hoc rules, each defined by a column, operator and operand."""
    conditions = [
        Condition("salutation", "c_salutation", "IN", SALUTATIONS),
        Condition("country", "c_birth_country", "NOT IN", ("UNKNOWN", "N/A", "")),
        Condition("birth_year", "c_birth_year", "BETWEEN", (1900, AS_OF.year)),
        Condition("review_date", "c_last_review_date", "<=", AS_OF.date()),
        Condition("email", "c_email_address", "CONTAINS", "@"),
    ]
    return violations.find_violations(
        read_table(spark, data_dir, "crm_customer"), "c_customer_sk", conditions
    )


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail each pattern rule tagged on the customer table."""
    return open_crm(spark, data_dir).cleaner().check_patterns(CRM_CUSTOMER)


def check_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with cross-column inconsistencies, which single-column rules cannot detect."""
    gender = F.col("c_gender")
    salutation = F.col("c_salutation")
    day = F.col("c_birth_day")
    month = F.col("c_birth_month")
    year = F.col("c_birth_year")
    in_range = day.between(1, 31) & month.between(1, 12) & year.between(1900, 9999)
    birth_date = F.when(in_range, F.concat_ws("-", year, month, day).try_cast("date"))
    inconsistencies = {
        "gender": (gender == "M") & salutation.isin("Ms.", "Miss", "Mrs", "Mrs.")
        | (gender == "F") & salutation.isin("Mr.", "Sir"),
        "birth_date": in_range & birth_date.isNull(),
        "reviewed_before_birth": birth_date > F.col("c_last_review_date"),
    }
    return violations.find_contradictions(
        read_table(spark, data_dir, "crm_customer"), "c_customer_sk", inconsistencies
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in edits and validation results that have no matching customer."""
    app_df, crm_df, edits_df = (
        read_table(spark, data_dir, name)
        for name in ("app_customers", "crm_customer", "crm_edits")
    )
    verdicts_df = read_table(spark, data_dir, "dq_results").filter(is_verdict())
    foreign_keys = {
        "edits": (edits_df, "c_customer_sk", crm_df, "c_customer_sk"),
        "app_verdicts": (
            verdicts_df.filter(F.col("table_name") == "APP_CUSTOMERS"),
            "record_id",
            app_df,
            "id",
        ),
        "crm_verdicts": (
            verdicts_df.filter(F.col("table_name") == "CRM_CUSTOMER"),
            "record_id",
            crm_df,
            "c_customer_sk",
        ),
    }
    orphan_dfs = (
        violations.find_orphan_keys(*foreign_key).select(
            F.lit(name).alias("reference_name"), "*"
        )
        for name, foreign_key in foreign_keys.items()
    )
    return reduce(DataFrame.unionByName, orphan_dfs)
