"""Queries that run the corpus operators on a directory of tables with their production parameters.

When an operator returns text or tokens, its query reports their digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    when,
    xxhash64,
)

from txlake.llm.decontamination import find_contamination
from txlake.llm.forest import find_nearest_neighbours
from txlake.llm.hard_negatives import mine_hard_negatives
from txlake.llm.html_text import extract_main_text
from txlake.llm.near_duplicates import find_near_duplicate_groups
from txlake.llm.packing import pack_pieces
from txlake.llm.pii import detect_pii, train_detector
from txlake.llm.pii_candidates import PII_KINDS
from txlake.llm.pii_examples import generate_synthetic_examples
from txlake.llm.quality import QualityModel, train_classifier
from txlake.llm.scratch import stored
from txlake.llm.sharding import assign_shards
from txlake.llm.substring_dedup import WHITESPACE, remove_repeated_passages
from txlake.llm.suffix_dedup import remove_repeated_bytes
from txlake.llm.tables import read_table, text_bytes
from txlake.llm.token_alignment import align_tokens, score_links
from txlake.llm.tokens import tokenize_pieces

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
SHARDS = 24

# Per-record storage overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of token ids with a checksum. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(documents, tokenizer_path, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, returning one row per piece."""
    return pack_pieces(
        tokenize_into_pieces(read_table(spark, sf_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a word 10-gram from a benchmark item."""
    report = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word sequences that are duplicated in the corpus, and report what remains of each document."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 200-byte substrings that are duplicated in the corpus, and report what remains of each document."""
    cleaned = remove_repeated_bytes(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def held_out() -> Column:
    """Return true for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, excluding the held-out labels."""
    return train_classifier(
        documents,
        labels.where(~held_out()).select("doc_id", col("quality").alias("label")),
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold to be kept."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_quality_model(documents, read_table(spark, sf_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_neighbour_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest by inner product to each vector whose id is a multiple of 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0))


def splitter_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size. Identical texts are adjacent."""
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes()).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64(text_bytes()).alias("key"),
    )
    assigned = assign_shards(stored(records, "records"), SHARDS)
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def cross_tokenizer_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_paths = (
        os.path.join(base_dir, name) for name in (TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), *tokenizer_paths)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def hard_negative_mining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine three hard negatives for each of five positives of every 50th vector, with every seventh label shifted."""
    vec_id = col("vec_id")
    label = col("label").cast("long")
    noisy_label = when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label)
    return mine_hard_negatives(
        read_table(spark, sf_dir, "embeddings").withColumn("label", noisy_label),
        vec_id % 50 == 0,
    )


def pii_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's email addresses, IP addresses, card numbers and phone numbers, as ``kind:start:end``.

    The counts and the digest cover the standard formats. ``n_added`` counts the extra spans found by the tree model.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    detections = detect_pii(
        documents, train_detector(generate_synthetic_examples(documents))
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["begin"], s["end"])),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(base_spans)).cast("long").alias("n_added"),
    )
