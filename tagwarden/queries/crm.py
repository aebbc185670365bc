"""Tables, keys and business constants of the customer database used by the predefined jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwarden.plans.loading import FeedLoader
from tagwarden.project import Project
from tagwarden.sources.folder import DataFolder
from tagwarden.sources.schemas import DATE, INTEGER, TEXT, TIME, build_schema

# The reference timestamp for age and cutoff calculations, and its corresponding run id.
AS_OF = datetime(2025, 6, 1)
RUN_ID = "DQ_1748736000"

APP_CUSTOMERS = "CRM.APP_CUSTOMERS"
CRM_CUSTOMER = "CRM.CRM_CUSTOMER"
SIGNUPS = "LANDING.SIGNUPS"
TABLE_KEYS = {APP_CUSTOMERS: "id", CRM_CUSTOMER: "c_customer_sk", SIGNUPS: None}

BUSINESS_KEY = ("c_customer_id",)
BIRTH_DATE_COLUMNS = ("c_birth_day", "c_birth_month", "c_birth_year")
EDITABLE_COLUMNS = (
    "c_salutation",
    "c_last_name",
    "c_gender",
    "c_birth_month",
    "c_birth_country",
    "c_email_address",
    "c_payment_days",
)

# The allowed salutations, and the gender implied by specific spellings.
SALUTATIONS = ("Mr.", "Dr.", "Miss", "Ms.", "Sir", "Mrs.")
GENDER_BY_SALUTATION = {"Ms.": "F", "Miss": "F", "Mrs": "F", "Mr.": "M", "Sir": "M"}

SCHEMAS = {
    "app_customers": build_schema(
        id=INTEGER,
        email=TEXT,
        phone=TEXT,
        registration_date=DATE,
        full_name=TEXT,
        status=TEXT,
    ),
    "crm_customer": build_schema(
        c_customer_sk=INTEGER,
        c_customer_id=TEXT,
        c_salutation=TEXT,
        c_first_name=TEXT,
        c_last_name=TEXT,
        c_gender=TEXT,
        c_preferred_cust_flag=TEXT,
        c_birth_day=INTEGER,
        c_birth_month=INTEGER,
        c_birth_year=INTEGER,
        c_birth_country=TEXT,
        c_email_address=TEXT,
        c_ssn=TEXT,
        c_payment_days=TEXT,
        c_last_review_date=DATE,
    ),
    "signups": build_schema(
        request_id=INTEGER,
        email=TEXT,
        phone=TEXT,
        registration_date=TEXT,
        full_name=TEXT,
        status=TEXT,
        submitted_at=TIME,
    ),
    "crm_edits": build_schema(
        edit_id=INTEGER,
        c_customer_sk=INTEGER,
        column_name=TEXT,
        new_value=TEXT,
        edited_at=TIME,
    ),
}


def open_crm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Project:
    """Open the customer database in `data_dir` as a project, excluding other tables in that directory."""
    return Project(spark, data_dir, TABLE_KEYS, warehouse_dir, SCHEMAS, shared=True)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a single input table, for jobs that need neither rules nor a warehouse."""
    return DataFolder(spark, data_dir, SCHEMAS).read(table_name)


def survivorship_order() -> list[Column]:
    """Return the sort order that selects the surviving record when deduplicating customers."""
    return [F.desc_nulls_last("c_last_review_date"), F.asc("c_customer_sk")]


def load_new_customers(crm: Project) -> DataFrame:
    """Append the latest version of each new signup request to the customer table, and return that table."""
    signups_df = crm.folder.read("signups")
    sort_columns = (
        "submitted_at",
        "email",
        "phone",
        "registration_date",
        "full_name",
        "status",
    )
    loader = FeedLoader(
        crm.warehouse, crm.catalog[APP_CUSTOMERS], signups_df.schema, "request_id"
    )
    return loader.load(signups_df, [F.desc_nulls_last(name) for name in sort_columns])
