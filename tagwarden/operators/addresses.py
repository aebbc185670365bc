"""Strict email address validation, including internationalized addresses (RFC 6531, IDNA 2008)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.functions import kernels
from tagwarden.functions.checks import (
    HOST_NAME,
    MAILBOX_CHARACTERS,
    MAX_ADDRESS_LENGTH,
    MAX_MAILBOX_LENGTH,
)
from tagwarden.functions.text import cell, col_as_string, matches_whole
from tagwarden.sources.schemas import TEXT

# Top-level domains that are reserved for special use and cannot receive mail from the internet.
SPECIAL_USE_DOMAINS = (
    "arpa",
    "example",
    "invalid",
    "local",
    "localhost",
    "onion",
    "test",
)

# The mailbox name (local part) may also contain any visible non-ASCII character.
_ATOM = (
    rf"[{MAILBOX_CHARACTERS}[\p{{L}}\p{{M}}\p{{N}}\p{{P}}\p{{S}}&&[^\p{{ASCII}}]]]++"
)
_MAILBOX = rf"(?!\p{{M}}){_ATOM}(?:\.{_ATOM})*+"
# Labels allow letters, marks, digits and interior hyphens; '--' at positions 3-4 is reserved for 'xn--'.
_LABEL = r"(?!(?![Xx][Nn])[^.]{2}--)[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}-]*+(?<!-)"
_DOMAIN = rf"{_LABEL}(?:[.。．｡]{_LABEL})++"


def check_international_addresses(
    df: DataFrame, key_col: str, email_col: str, refuse_special_use: bool = False
) -> DataFrame:
    """Validate the syntax of a column of email addresses, without checking deliverability.

    Returns `record_id`, `checked_value` and `is_valid` (null for null input), plus `reason` for invalid
    addresses and `ascii_domain`, `needs_smtputf8` and `special_use_domain` for valid ones.
    Quoted local parts and address literals are rejected, as they are by mail providers.
    Only internationalized domains are converted in Python; everything else uses built-in Spark functions.
    """
    address, mailbox, domain, ascii_domain = map(
        F.col, ("checked_value", "mailbox", "domain", "ascii_domain")
    )
    is_idn = domain.rlike(r"(?i)[^\p{ASCII}]|xn--")
    to_ascii_udf = F.arrow_udf(kernels.ascii_domains, TEXT)
    encoded_domain = to_ascii_udf(
        F.when(is_idn & (F.length(domain) <= MAX_ADDRESS_LENGTH), domain)
    )
    parsed_df = (
        df.select(
            col_as_string(key_col).alias("record_id"),
            cell(email_col).alias("checked_value"),
        )
        .withColumn("mailbox", F.substring_index(address, "@", 1))
        .withColumn("domain", F.substring_index(address, "@", -1))
        .withColumn(
            "ascii_domain", F.when(is_idn, encoded_domain).otherwise(F.lower(domain))
        )
    )

    is_special_use = F.substring_index(ascii_domain, ".", -1).isin(*SPECIAL_USE_DOMAINS)
    address_length = F.greatest(
        F.octet_length(address), F.octet_length(mailbox) + 1 + F.length(ascii_domain)
    )
    reason = (
        F.when(F.regexp_count(address, F.lit("@")) != 1, "not exactly one @ sign")
        .when(address.rlike(r"[\p{Z}\p{C}]"), "white space or an invisible character")
        .when(address_length > MAX_ADDRESS_LENGTH, "address too long")
        .when(F.octet_length(mailbox) > MAX_MAILBOX_LENGTH, "mailbox name too long")
        .when(~matches_whole(mailbox, _MAILBOX), "malformed mailbox name")
        .when(~matches_whole(domain, _DOMAIN), "malformed domain")
        .when(address.isNotNull() & ascii_domain.isNull(), "domain has no ASCII form")
        .when(~matches_whole(ascii_domain, HOST_NAME), "malformed domain")
        .when(is_special_use & F.lit(refuse_special_use), "special-use domain")
    )
    is_valid = F.when(address.isNotNull(), F.col("reason").isNull())
    return parsed_df.withColumn("reason", reason).select(
        "record_id",
        "checked_value",
        is_valid.alias("is_valid"),
        "reason",
        F.when(is_valid, ascii_domain).alias("ascii_domain"),
        F.when(is_valid, mailbox.rlike(r"[^\p{ASCII}]")).alias("needs_smtputf8"),
        F.when(is_valid, is_special_use).alias("special_use_domain"),
    )
