"""Queries that prepare, load, update and inspect tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.operators import rows
from tagwarden.operators.ordering import number_rows
from tagwarden.operators.run_reports import CHECK_KEY_COLUMNS
from tagwarden.queries.crm import (
    APP_CUSTOMERS,
    AS_OF,
    BIRTH_DATE_COLUMNS,
    CRM_CUSTOMER,
    GENDER_BY_SALUTATION,
    SIGNUPS,
    load_new_customers,
    open_crm,
    read_table,
)
from tagwarden.sources.folder import file_position
from tagwarden.sources.schemas import TEXT


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the working table as a full copy of the customer table."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    return crm.warehouse.working_copy(customers).replace(customers.rows)


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null gender column to the working table if it is missing. This is a metadata-only schema change."""
    crm = open_crm(spark, data_dir)
    working_table = crm.warehouse.working_copy(crm.catalog[CRM_CUSTOMER])
    working_table.add_column("cust_c_gender", TEXT)
    return working_table.read()


def derive_mapped_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gender derived from each customer's salutation."""
    salutations_df = read_table(spark, data_dir, "crm_customer").select(
        "c_customer_sk", "c_salutation"
    )
    return rows.derive_mapped_column(
        salutations_df, "c_salutation", "cust_c_gender", GENDER_BY_SALUTATION
    )


def assign_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyless signups with a random UUID on every row, including exact duplicates."""
    crm = open_crm(spark, data_dir)
    working_table = crm.warehouse.working_copy(crm.catalog[SIGNUPS])
    return working_table.replace(rows.assign_uuid(working_table.read()))


def prepare_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the customer table in a single write, adding a gender derived from the salutation and a stable UUID."""
    crm = open_crm(spark, data_dir)
    customers = crm.catalog[CRM_CUSTOMER]
    with_gender_df = rows.derive_mapped_column(
        customers.rows, "c_salutation", "cust_c_gender", GENDER_BY_SALUTATION
    )
    return crm.warehouse.working_copy(customers).replace(
        rows.assign_uuid(with_gender_df, key=customers.key)
    )


def load_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each signup request into the customer table once, quarantining unparseable dates."""
    return load_new_customers(open_crm(spark, data_dir))


def load_clean_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion cycle: clean and validate customers, load signups, then clean and validate all rows again."""
    crm = open_crm(spark, data_dir)
    before_load_df = crm.clean_and_validate(APP_CUSTOMERS, "DQ_1", AS_OF)
    # The warehouse directory is the only state the loader shares with the clean-and-validate runs.
    load_new_customers(open_crm(spark, data_dir, crm.warehouse.path))
    return before_load_df.unionByName(
        crm.clean_and_validate(APP_CUSTOMERS, "DQ_2", AS_OF)
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set birth dates with an out-of-range month or year to null and mark those customers as reviewed."""
    crm = open_crm(spark, data_dir)
    working_table = crm.warehouse.working_copy(crm.catalog[CRM_CUSTOMER])
    out_of_range = ~F.col("c_birth_month").between(1, 12) | ~F.col(
        "c_birth_year"
    ).between(1900, AS_OF.year)
    updates = {**dict.fromkeys(BIRTH_DATE_COLUMNS), "c_last_review_date": AS_OF.date()}
    return working_table.replace(
        rows.update_where(working_table.read(), out_of_range, updates)
    )


def assign_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all stored validation results from 1 to n in timestamp order, avoiding a single-partition sort."""
    columns = ["validation_timestamp", "validation_id", *CHECK_KEY_COLUMNS, "record_id"]
    sort_order = [*map(F.asc_nulls_last, columns), file_position()]
    numbered_df = number_rows(
        read_table(spark, data_dir, "dq_results").select(*columns),
        "row_num",
        sort_order,
    )
    return numbered_df.select("row_num", *columns)


def inspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter customers by column value, in this case the salutation 'Dr.'."""
    return rows.inspect_rows(
        read_table(spark, data_dir, "crm_customer"),
        {"c_salutation": "Dr."},
        ["c_customer_sk"],
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct salutations as a starting point for a list of allowed values."""
    return rows.distinct_values(
        read_table(spark, data_dir, "crm_customer"), "c_salutation"
    )
