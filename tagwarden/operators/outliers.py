"""Frequency-based outlier detection for anomalies that no explicit rule covers.

Each cell is described by a few features (facets), such as its value, character shape and length. The
model is the frequency of each facet value. A value is an outlier if the rows containing it, or any
value at least as rare, are a small share of all rows. For example, a rare name is not an outlier,
because most names are rare, but a name containing a digit is.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tagwarden.functions.text import cell, col_as_string
from tagwarden.operators.joins import LookupTable
from tagwarden.operators.ordering import number_rows
from tagwarden.operators.rows import explode_records
from tagwarden.sources.schemas import TEXT, build_schema
from tagwarden.sources.scratch import materialize

_CHARACTER_CLASSES = {
    "letters": r"\p{L}",
    "digits": r"\p{N}",
    "spaces": r"\p{Z}",
    "punctuation": r"\p{P}",
    "symbols": r"\p{S}",
    "control characters": r"\p{C}",
}


def column_facets(field: StructField) -> dict[str, Column]:
    """Return the facet expressions for a column's data type, keyed by names like 'EMAIL shape'."""
    value, facets = cell(field.name), {}
    if isinstance(field.dataType, StringType):
        shape = value
        for pattern, replacement in (
            (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
            (r"\p{Lu}+", "A"),
            ("[0-9]+", "9"),
        ):
            shape = F.regexp_replace(shape, pattern, replacement)
        length_bucket = F.concat(
            F.lit("under "), F.pow(2, F.ceil(F.log2(F.length(value) + 1))).cast("long")
        )
        char_classes = F.concat_ws(
            ", ",
            *(
                F.when(value.rlike(regex), label)
                for label, regex in _CHARACTER_CLASSES.items()
            ),
        )
        facets = {
            "value": value,
            "shape": shape,
            "length": length_bucket,
            "characters": char_classes,
        }
    elif isinstance(field.dataType, NumericType):
        magnitude = F.signum(value) * F.pow(
            10, F.floor(F.log10(F.abs(value.cast("double"))))
        )
        facets = {"value": value, "magnitude": magnitude}
    elif isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        facets = {"year": F.year(value)}
    facets["missing"] = value.isNull()
    return {f"{field.name.upper()} {kind}": facet for kind, facet in facets.items()}


def pair_facet(first_col: str, second_col: str) -> dict[str, Column]:
    """Return a facet that combines the values of two correlated columns."""
    return {
        f"{first_col.upper()} with {second_col.upper()}": F.concat(
            col_as_string(first_col), F.lit(" / "), col_as_string(second_col)
        )
    }


def extract_facets(df: DataFrame, key: str, facets: Mapping[str, Column]) -> DataFrame:
    """Unpivot non-null facets to (key, `facet`, `value`) rows. Facets are computed once for fitting and ranking."""
    materialized = materialize(
        df.withColumns(dict(facets)).select(cell(key), *map(cell, facets))
    )
    records = [(name, cell(name)) for name in facets]
    return explode_records(
        materialized, build_schema(facet=TEXT, value=TEXT), records, [cell(key)]
    ).filter(F.col("value").isNotNull())


def fit_rare_values(facet_values: DataFrame, max_share: float) -> DataFrame:
    """Return rare facet values with their `share`, the fraction of rows with an equally or less frequent value."""
    counts = materialize(facet_values.groupBy("facet", "value").count())
    # n rows have fewer than sqrt(2n) distinct frequencies, which bounds the window partition size.
    frequencies = counts.groupBy("facet", "count").agg(F.sum("count").alias("rows"))
    facet_window = Window.partitionBy("facet")
    share = F.sum("rows").over(facet_window.orderBy("count")) / F.sum("rows").over(
        facet_window
    )
    rare_frequencies = frequencies.select(
        "facet", "count", share.alias("share")
    ).filter(F.col("share") <= max_share)
    return (
        LookupTable.of(rare_frequencies)
        .attach(counts, ["facet", "count"], "inner")
        .select("facet", "value", "share")
    )


def rank_outliers(
    facet_values: DataFrame, key: str, rare_values: DataFrame
) -> DataFrame:
    """Rank rows containing a rare value by descending outlier score.

    `score` sums the maximum surprisal of each affected column, in bits. `lead` is the facet with the
    highest surprisal, and `findings` lists each affected column's top facet and its value.
    """
    matches = LookupTable.of(rare_values).attach(
        facet_values, ["facet", "value"], "inner"
    )
    source_col = F.regexp_replace("facet", " [a-z]+$", "").alias("source")
    top_findings = matches.groupBy(cell(key), source_col).agg(
        F.min(F.struct("share", "facet", "value")).alias("finding")
    )
    # The collected array is bounded: a row has at most one finding per column.
    row_findings = top_findings.groupBy(cell(key)).agg(
        F.sort_array(F.collect_list("finding")).alias("findings")
    )
    scored = row_findings.select(
        cell(key),
        F.round(
            F.aggregate(
                "findings",
                F.lit(0.0),
                lambda acc, finding: acc - F.log2(finding["share"]),
            ),
            3,
        ).alias("score"),
        F.col("findings")[0]["facet"].alias("lead"),
        F.array_join(
            F.transform(
                "findings",
                lambda finding: F.format_string(
                    "%s '%s'", finding["facet"], finding["value"]
                ),
            ),
            "; ",
        ).alias("findings"),
    )
    ranked = number_rows(materialize(scored), "position", [-F.col("score"), cell(key)])
    return ranked.select("position", cell(key), "score", "lead", "findings")
