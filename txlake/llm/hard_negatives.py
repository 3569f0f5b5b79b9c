"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantised to integers, so scores and ties are exact and reproducible across machines.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from txlake.llm.scratch import ScratchSpace, compute_bucket_count, stored
from txlake.llm.threshold_search import score_window, search_shards
from txlake.operators.skew import lookup_join

# Keeping squared norms below this value also bounds every inner product by it, and prevents thresholds from
# overflowing 64 bits for up to 2,048 dimensions.
MAX_SCORE = 1 << 57


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: ``positives`` per anchor, ``negatives`` per positive, and the score range of a hard negative.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score; higher scores are
    more likely to be mislabelled rows. Each component x is quantised to floor(``scale`` * x). ``shard_rows`` is the
    approximate maximum number of vectors a task holds in memory.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    shard_rows: int = 1 << 16

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.shard_rows) < 1:
            raise ValueError(
                "Positives, negatives and the rows of a shard must be at least 1"
            )
        if not 0 <= self.least_percent <= self.most_percent <= 1000:
            raise ValueError("The percentages must rise, between 0 and 1000")


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one valid row per ``vec_id`` with its ``label``, quantised ``vector`` and ``is_anchor`` flag."""
    scaled = vectors.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        transform("embedding", lambda x: x.cast("double") * scale).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    # The filter below also drops null and NaN components: nulls propagate, and Spark orders NaN above every number.
    squared_norm_bound = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_rows = scaled.dropna(subset=["vec_id", "label"]).where(
        squared_norm_bound < MAX_SCORE
    )
    row = struct(
        "label", transform("vector", lambda x: floor(x)).alias("vector"), "is_anchor"
    )
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*")
    )


def _assign_to_shard(
    rows: DataFrame, shard_group: Column, num_shards: Column
) -> DataFrame:
    shard_index = pmod(xxhash64("vec_id"), num_shards).alias("part")
    return rows.select(
        shard_group.cast("long").alias("family"),
        shard_index,
        "vec_id",
        "label",
        "vector",
    )


def _replicate_to_shards(
    anchors: DataFrame, shard_group: Column, num_shards: Column, score_ranges: Column
) -> DataFrame:
    shard_index = explode(sequence(lit(0).cast("long"), num_shards - 1)).alias("part")
    shard_key = shard_group.cast("long").alias("family"), shard_index
    return anchors.select(
        *shard_key, "vec_id", "label", "vector", score_ranges.alias("windows")
    )


def _find_positives(
    rows: DataFrame, k: int, shard_rows: int, num_partitions: int, scratch: ScratchSpace
) -> DataFrame:
    """Find each anchor's top-k positives. Rows are sharded by label, so an anchor searches only its label's shards."""
    shard_counts = scratch.store(
        rows.groupBy("label").agg(F.ceil(count("*") / shard_rows).alias("parts"))
    )
    joined = lookup_join(rows, shard_counts, ["label"], "inner")
    shard_spec = (col("label"), col("parts"))
    full_score_range = array(score_window(lit(0), lit(-MAX_SCORE), lit(MAX_SCORE)))
    probes = _replicate_to_shards(
        joined.where("is_anchor"), *shard_spec, full_score_range
    )
    matches = search_shards(
        _assign_to_shard(joined, *shard_spec), probes, k, "vec_id", num_partitions
    )
    return matches.select("probe_id", "vec_id", "score").toDF(
        "anchor_id", "positive_id", "positive_score"
    )


def _get_negative_score_ranges(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the allowed negative score range for each positive, grouped by the anchor's ``vec_id``."""
    score = col("positive_score").cast("decimal(20,0)")
    low = F.ceil(score * config.least_percent / 100)
    high = floor(score * config.most_percent / 100)
    per_anchor = positives.where(low <= high).groupBy(col("anchor_id").alias("vec_id"))
    return per_anchor.agg(
        collect_list(score_window(col("positive_id"), low, high)).alias("windows")
    )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label`` columns. An anchor's positives are the other rows with
    the same label and the highest inner product. Each positive is paired with the top-scoring rows of other labels
    within the score range set by ``config``. Ties are broken by the smaller id. The search is exact, and all of an
    anchor's score ranges are evaluated in a single pass over each shard.

    Rows are dropped if the id, label or vector is null, or if a component is null, non-finite or large enough to
    overflow a score. Shorter vectors are treated as zero-padded. Rows are deduplicated by id, keeping the smallest by
    label and then vector. A positive with a score below zero, or with no candidates in its range, produces no rows.
    Empty input returns an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with ScratchSpace(spark, "negatives") as scratch:
        rows = scratch.store(_quantise_vectors(vectors, is_anchor, config.scale))
        num_rows = rows.count()
        num_shards = compute_bucket_count(
            spark, num_rows, least=2_048, most=config.shard_rows
        )
        positives = scratch.store(
            _find_positives(
                rows,
                config.positives,
                max(ceil(num_rows / num_shards), 1),
                num_shards,
                scratch,
            )
        )

        anchors = rows.where("is_anchor").join(
            _get_negative_score_ranges(positives, config), "vec_id"
        )
        shard_spec = (lit(0), lit(num_shards))
        probes = _replicate_to_shards(anchors, *shard_spec, col("windows"))
        matches = search_shards(
            _assign_to_shard(rows, *shard_spec),
            probes,
            config.negatives,
            "label",
            num_shards,
        )
        negatives = matches.toDF(
            "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
        )
        triplets = negatives.join(positives, ["anchor_id", "positive_id"])
        output_columns = (
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        return stored(triplets.select(*output_columns), "negatives")
