"""Queries that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    crc32,
    length,
    sha2,
    sort_array,
    when,
)

from firegrid.llm import packing, quality, training_order
from firegrid.llm.archive_reader import read_packages, resolve_revisits
from firegrid.llm.archive_writer import PAGE_ID_HEADER, write_packages
from firegrid.llm.decontamination import flag_leaks
from firegrid.llm.embedding_dedup import cosine_components
from firegrid.llm.jaccard_join import jaccard_clusters
from firegrid.llm.license_scan import scan_licenses, create_template_df
from firegrid.llm.license_templates import BASE_PHRASES, COMMON_LICENSES
from firegrid.llm.tables import COLUMNS, read_repartitioned, read_table
from firegrid.llm.token_counts import count_tokens_by_section
from firegrid.llm.tokenizer import Tokenizer
from firegrid.llm.url_filter import Rule, classify_urls, create_rules_df
from firegrid.operators.frames import last_per_key
from firegrid.sources.storage import create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 2
SHUFFLE_KEY = "epoch-0"
INSTRUCTION_LIMITS = packing.Limits(tokens=2048, segments=8, loss_tokens=1792)
PASS_SCORE = 0.3
FOLDS = 5

# Site-level rules take precedence over the generic patterns.
SITE_PRIORITY = 1
SITE_RULES = (
    Rule("||com/", "allow", SITE_PRIORITY),
    Rule("||example.com/en/", "block", SITE_PRIORITY),
    Rule("||www.example.com/en/", "allow", SITE_PRIORITY),
    Rule("||net/es/", "block", SITE_PRIORITY),
    Rule("||net/fr/", "block", SITE_PRIORITY),
)
# URL patterns for gambling, pharma spam and adult sites, ads, and pages without prose.
JUNK_PATTERNS = (
    "||casino^",
    "^casino-",
    "-bets.",
    "-pills.",
    "||xxx^",
    "||adult-",
    "||ads.",
    "/banner/*/click^",
    "/wp-login.php^",
    "/cart/*checkout^",
    "^sessionid=",
)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_clusters(read_repartitioned(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its site ``rule``, or else ``block`` it if a junk pattern matches."""
    rules = [*SITE_RULES, *(Rule(pattern, "block") for pattern in JUNK_PATTERNS)]
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, rules)
    )
    rule_expr = f"if(priority = {SITE_PRIORITY}, substr(pattern, 3), NULL) AS rule"
    return classified.selectExpr(
        "page_id", "host", "path", rule_expr, "verdict", "pattern"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.9."""
    return cosine_components(read_repartitioned(spark, data_dir, "embeddings"))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph of each document."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return count_tokens_by_section(docs, Tokenizer(spark, BYTE_VOCABULARY))


def train_model_from_labels(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a quality model on the labels, excluding the held-out fold."""
    return quality.train_quality_model(
        docs, quality.pairs_from_labels(labels.filter(~_is_held_out()))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_repartitioned(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = train_model_from_labels(docs, labels).scores(PASS_SCORE)
    predicted = col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "strength"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards, then read back each sequence with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = create_scratch_dir(spark, "shards")
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    end_id = tokenizer.token_id(END_OF_TEXT)
    part = training_order.file_order(docs)
    training_order.write_shards(
        docs, output_dir, tokenizer, end_id, SHUFFLE_KEY, part=part
    )
    sequences = training_order.read_shards(spark, output_dir)
    return sequences.withColumn("ids_crc32", crc32("ids")).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    docs = read_repartitioned(spark, data_dir, "documents")
    return flag_leaks(docs, read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, then read back each page's record metadata."""
    output_dir = create_scratch_dir(spark, "archives")
    write_packages(
        read_repartitioned(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    metadata_cols = {
        "page_id": col("headers")[PAGE_ID_HEADER.lower()].cast("bigint"),
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    return resolve_revisits(read_packages(spark, output_dir), metadata_cols).selectExpr(
        "own.page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, best similarity and base license mention positions."""
    docs = read_repartitioned(spark, data_dir, "documents")
    scan = scan_licenses(docs, create_template_df(spark, COMMON_LICENSES))
    is_base = col("template").isin([phrase.text for phrase in BASE_PHRASES])
    base_start = when(is_base, col("first_word"))

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    match_stats = scan.spans.groupBy("row_key").agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct(when(is_base, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    mentions = scan.documents.join(match_stats, "row_key", "left").drop("row_key")
    return mentions.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each chunk's placement and token id checksum."""
    tokenizer = Tokenizer(docs.sparkSession, PACKING_VOCABULARY, plain_specials=False)
    chunks = packing.chunk_examples(docs, tokenizer, PACKING_END_ID)
    packed = packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
    placement_cols = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return packed.select(*placement_cols, "loss_tokens")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return pack_documents(read_repartitioned(spark, data_dir, "documents"))


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack assistant turns into padded training sequences, using the previous turn as the prompt.

    Only responses contribute to the loss. Duplicate rows for a turn are resolved by keeping the
    last one, ordered by role and text.
    """
    turns = read_table(spark, data_dir, "conversations").select(
        *COLUMNS["conversations"]
    )
    turns = last_per_key(turns, ["conv_id", "turn"], ["role", "text"])
    prompts = turns.selectExpr("conv_id", "turn + 1 AS turn", "text AS prompt")
    examples = turns.filter("role = 'assistant'").join(
        prompts, ["conv_id", "turn"], "left"
    )
    tokenizer = Tokenizer(spark, BYTE_VOCABULARY)
    limits = INSTRUCTION_LIMITS
    end_id = tokenizer.token_id(END_OF_TEXT)
    chunks = packing.chunk_examples(
        examples, tokenizer, end_id, limits, "conv_id", "text", "prompt"
    )
    return packing.assemble_sequences(
        packing.pack_pieces(chunks, limits), limits, end_id
    )
