"""Replace personal data (PII) with realistic surrogates using only built-in DataFrame functions.

Each mention is normalised to an entity: `+1 (202) 555-0143` and `202.555.0143` are the same phone number.
Each distinct entity gets one corpus-wide surrogate, derived from a keyed hash and formatted to match each
mention. No two entities share a surrogate, and no surrogate equals a detected value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwarden.functions.text import cell, matches_whole
from tagwarden.llm import pii_names
from tagwarden.llm.frames import unwrap_row, wrap_row
from tagwarden.llm.pii_kinds import KINDS, PiiKind
from tagwarden.operators.joins import LookupTable, salted_join
from tagwarden.sources.scratch import materialize, self_contained

_ATTEMPTS_PER_PASS = 4
# From this attempt on, a format's values are considered exhausted and surrogates grow longer than their originals.
_SAME_LENGTH_ATTEMPTS = 16
_HMAC_BLOCK = 64
_HMAC_INNER = 0x36
_HMAC_OUTER = 0x5C


def replace_personal_data(
    docs: DataFrame, secret: str, text_col: str = "text"
) -> DataFrame:
    """Replace PII in the text column and add `surrogates`: the `kind` and new `value` of each mention, in order.

    Supported kinds are defined in `pii_kinds.KINDS`. Surrogates preserve format, script and, for names, gender.
    The result is deterministic for a given `secret` and corpus. An entity keeps its surrogate across corpora
    unless there is a collision. The secret is part of the query plan, so treat Spark's logs as equally sensitive.

    Texts are scanned in full regardless of length. Texts without mentions, including null and empty ones, are
    unchanged and get an empty list. No row key is required, and duplicate rows are retained. Other columns are
    preserved, except that an existing `surrogates` column is overwritten.
    """
    content_hash = F.unhex(F.sha2(F.coalesce(cell(text_col), F.lit("")), 256)).alias(
        "content"
    )
    replacements = LookupTable.of(
        _build_replacements(
            docs.select(content_hash, cell(text_col).alias("text")), secret
        )
    )
    joined = replacements.attach(docs.select(content_hash, wrap_row(docs)), ["content"])

    original = F.col("row")[text_col]
    surrogates = F.col("surrogates")
    gaps = F.split(original, _mention_pattern(pii_names.extract_person_names(original)))
    rewritten = F.array_join(
        F.zip_with(gaps, surrogates, lambda gap, x: F.concat_ws("", gap, x["value"])),
        "",
    )
    return unwrap_row(
        joined,
        {
            text_col: F.when(surrogates.isNull(), original).otherwise(rewritten),
            "surrogates": F.coalesce(surrogates, F.array()),
        },
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention in `text`: `place`, `kind`, `lead`, `body`, `tail`, `entity` and source `content`."""
    with_persons = texts.select(
        "content",
        "text",
        pii_names.extract_person_names(F.col("text")).alias("persons"),
    )
    matches = F.regexp_extract_all("text", _mention_pattern(F.col("persons")), 0)
    mention = F.col("mention")
    kind_cases = [
        F.when(matches_whole(mention, kind.pattern), name)
        for name, kind in KINDS.items()
        if kind.pattern
    ]
    name_kind = F.concat(
        pii_names.infer_name_role(mention, F.col("persons")), F.lit("_name")
    )

    def extract_affix(pattern: str | None) -> Column:
        return F.regexp_extract(mention, pattern, 0) if pattern else F.lit("")

    body = F.substr(
        mention,
        F.length("lead") + 1,
        F.length(mention) - F.length("lead") - F.length("tail"),
    )
    return (
        with_persons.select(
            "content", "persons", F.posexplode(matches).alias("place", "mention")
        )
        .withColumn("kind", F.coalesce(*kind_cases, name_kind))
        .withColumn(
            "lead",
            _dispatch_by_kind(
                lambda kind: extract_affix(kind.lead and rf"\A(?:{kind.lead})")
            ),
        )
        .withColumn("tail", _dispatch_by_kind(lambda kind: extract_affix(kind.tail)))
        .withColumn("body", body)
        .withColumn(
            "entity", _dispatch_by_kind(lambda kind: kind.identity(F.col("body")))
        )
        .drop("persons", "mention")
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign each distinct (`kind`, `entity`) a `surrogate` that collides with no entity or other surrogate.

    Each pass generates several candidates for every unassigned entity. An unused value goes to the candidate
    with the lowest attempt number, and each entity keeps its earliest accepted candidate. Names of all roles
    share one value space.
    """
    mapping = materialize(
        entities.select("kind", "entity")
        .distinct()
        .withColumn("surrogate", F.lit(None).cast("string"))
    )
    digest = _hmac(secret, F.concat_ws("\n", "kind", "entity", "attempt"))
    proposal = _dispatch_by_kind(
        lambda kind: kind.propose(F.col("entity"), F.col("digest"), F.col("attempt"))
    )
    overflow_suffix = F.left(
        F.regexp_replace("digest", "[a-f]", ""),
        F.col("attempt") - _SAME_LENGTH_ATTEMPTS + 1,
    )
    value = F.concat(
        proposal, F.when(F.col("kind").endswith("_name"), "").otherwise(overflow_suffix)
    )

    for first_attempt in count(0, _ATTEMPTS_PER_PASS):
        unassigned = mapping.filter(F.col("surrogate").isNull())
        if unassigned.isEmpty():
            return mapping
        attempts = F.explode(
            F.sequence(
                F.lit(first_attempt), F.lit(first_attempt + _ATTEMPTS_PER_PASS - 1)
            )
        )
        candidates = (
            unassigned.withColumn("attempt", attempts)
            .withColumn("digest", digest)
            .withColumn("value", value)
        )
        reserved = mapping.select(
            "kind",
            F.explode(F.array_compact(F.array("entity", "surrogate"))).alias("value"),
        )
        # Reserved values have a null attempt, which sorts first and so blocks any candidate for the same value.
        accepted = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy(F.substring_index("kind", "_", -1), "value")
            .agg(F.min(F.struct("attempt", "kind", "entity")).alias("claim"))
            .select("claim.*", F.col("value").alias("surrogate"))
            .filter(F.col("attempt").isNotNull())
        )
        merged = mapping.withColumn(
            "attempt", F.lit(first_attempt + _ATTEMPTS_PER_PASS)
        ).unionByName(accepted)
        mapping = materialize(
            merged.groupBy("kind", "entity").agg(
                F.min_by("surrogate", "attempt").alias("surrogate")
            )
        )


@self_contained
def _build_replacements(texts: DataFrame, secret: str) -> DataFrame:
    """Return the surrogates for each distinct text. Scratch tables containing raw PII are deleted on return."""
    mentions = materialize(find_mentions(texts).distinct())
    joined = salted_join(
        mentions, assign_surrogates(mentions, secret), ["kind", "entity"], "inner"
    )
    value = F.concat(
        "lead",
        _dispatch_by_kind(lambda kind: kind.restyle(F.col("surrogate"), F.col("body"))),
        "tail",
    )
    sorted_mentions = F.array_sort(F.collect_list(F.struct("place", "kind", "value")))
    surrogates = F.transform(
        sorted_mentions, lambda mention: mention.dropFields("place")
    )
    return (
        joined.withColumn("value", value)
        .groupBy("content")
        .agg(surrogates.alias("surrogates"))
    )


def _mention_pattern(persons: Column) -> Column:
    static_patterns = "|".join(kind.pattern for kind in KINDS.values() if kind.pattern)
    alternatives = F.concat_ws(
        "|", F.lit(static_patterns), pii_names.names_pattern(persons)
    )
    # The lookahead rejects ordinary lowercase words early, before each kind's pattern is tried.
    # The lookbehind ignores uncased letters, since Chinese, Japanese and Thai put no space before a mention.
    return F.concat(
        F.lit(r"(?<![\p{LC}\p{N}])(?![a-z]*+[,.]?\s[^=:])(?:"), alternatives, F.lit(")")
    )


def _dispatch_by_kind(build_expr: Callable[[PiiKind], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == name, build_expr(kind))
            for name, kind in KINDS.items()
        )
    )


def _hmac(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of the message, keyed with the SHA-256 of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(_HMAC_BLOCK, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (_HMAC_INNER, _HMAC_OUTER)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
