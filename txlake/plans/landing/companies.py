"""Company name resolution and payment metrics for the landing feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    sort_array,
    struct,
    when,
)

from txlake.functions.dates import month_start, parse_date
from txlake.functions.money import parse_amount, sum_or_zero
from txlake.functions.text import clean_label, clean_name, clean_text, strip
from txlake.operators.components import describe_components
from txlake.operators.edit_distance import find_fuzzy_matches
from txlake.operators.pairs import enrich_pairs
from txlake.operators.skew import lookup_join
from txlake.operators.spelling_groups import find_spanning_edges
from txlake.workspace import materialize

# Maximum edit distance at which two names are treated as spelling variants.
MAX_EDITS = 2


def _most_frequent_name() -> Column:
    """Return an aggregate that selects the name with the most records, breaking ties by ascending name."""
    return F.min(struct(-col("records"), "name"))["name"]


def _names_per_company(landing_df: DataFrame) -> DataFrame:
    """Count rows per cleaned company ID and name. Pre-aggregating the raw values leaves fewer to clean."""
    raw_counts_df = landing_df.groupBy("company_id", "name").count()
    return (
        raw_counts_df.select(
            clean_text("company_id").alias("company_id"),
            clean_name("name").alias("name"),
            "count",
        )
        .groupBy("company_id", "name")
        .agg(F.sum("count").alias("records"))
        .dropna()
    )


def find_name_conflicts(landing_df: DataFrame) -> DataFrame:
    """Return the company IDs that have more than one cleaned name, along with those names."""
    return (
        _names_per_company(landing_df)
        .groupBy("company_id")
        .agg(
            count("*").alias("name_count"),
            sort_array(collect_list("name")).alias("names"),
            F.sum("records").alias("record_count"),
        )
        .where(col("name_count") > 1)
    )


def with_canonical_names(landing_df: DataFrame) -> DataFrame:
    """Add the most frequent name for each row's company ID, and flag whether it differs from the row's cleaned name."""
    canonical_names_df = (
        _names_per_company(landing_df)
        .groupBy("company_id")
        .agg(_most_frequent_name().alias("_commonest"))
    )
    cleaned_df = landing_df.withColumns(
        {"_company": clean_text("company_id"), "_own": clean_name("name")}
    )
    joined_df = lookup_join(
        cleaned_df,
        canonical_names_df.withColumnRenamed("company_id", "_company"),
        ["_company"],
    )
    canonical_name = coalesce("_commonest", "_own")
    is_changed = ~canonical_name.eqNullSafe(col("_own"))
    return joined_df.select(
        *landing_df.columns,
        canonical_name.alias("canonical_name"),
        is_changed.alias("changed"),
    )


def _count_records_per_name(landing_df: DataFrame) -> DataFrame:
    raw_counts_df = landing_df.groupBy("name").count()
    name_counts_df = (
        raw_counts_df.groupBy(clean_name("name").alias("name"))
        .agg(F.sum("count").alias("records"))
        .dropna()
    )
    return materialize(name_counts_df, "names")


def find_similar_names(landing_df: DataFrame) -> DataFrame:
    """Return all pairs of cleaned names with an edit distance of one or two, with each name's record count."""
    name_counts_df = _count_records_per_name(landing_df)
    pairs_df = find_fuzzy_matches(
        name_counts_df.select(col("name").alias("text")), MAX_EDITS
    )
    pairs_df = pairs_df.withColumnsRenamed({"text_a": "name_a", "text_b": "name_b"})
    return enrich_pairs(pairs_df, name_counts_df).select(
        "name_a", "name_b", "distance", "records_a", "records_b"
    )


def cluster_similar_names(landing_df: DataFrame) -> DataFrame:
    """Cluster names into connected components of ``find_similar_names`` pairs, labeled by the most frequent name."""
    name_counts_df = _count_records_per_name(landing_df)
    edges_df = find_spanning_edges(
        name_counts_df.select(col("name").alias("text")), MAX_EDITS
    )
    components_df = describe_components(
        name_counts_df.withColumn("vertex", col("name")), edges_df
    )
    components_df = materialize(
        components_df.select("name", "records", "component"), "name-groups"
    )
    cluster_stats_df = components_df.groupBy("component").agg(
        _most_frequent_name().alias("standard_name"),
        count("*").alias("group_names"),
        F.sum("records").alias("group_records"),
    )
    return lookup_join(components_df, cluster_stats_df, ["component"], "inner").drop(
        "component"
    )


def compute_payment_metrics(landing_df: DataFrame) -> DataFrame:
    """Compute the amount paid and the mean days to pay per company and creation month."""
    parsed_df = landing_df.select(
        clean_text("company_id").alias("company_id"),
        parse_date(strip("created_at")).alias("created"),
        parse_date(strip("paid_at")).alias("paid_on"),
        (clean_label("status") == "paid").alias("paid"),
        parse_amount("amount").alias("amount"),
    )
    is_paid = col("paid")
    days_to_pay = when(is_paid, datediff("paid_on", "created"))
    return parsed_df.groupBy(
        "company_id", month_start("created").alias("month_start")
    ).agg(
        count("*").alias("records"),
        count_if(is_paid).alias("paid_records"),
        sum_or_zero(when(is_paid, col("amount"))).alias("paid_amount"),
        avg(when(days_to_pay >= 0, days_to_pay)).alias("mean_days_to_pay"),
        count_if(days_to_pay < 0).alias("paid_before_created"),
    )
