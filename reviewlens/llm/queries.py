"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import quality
from reviewlens.llm.context_tree import ContextTree
from reviewlens.llm.decontamination import split_question_answer, with_leaks
from reviewlens.llm.frames import text_column
from reviewlens.llm.jaccard import JaccardJoin
from reviewlens.llm.licenses import distinct_labels, with_licenses
from reviewlens.llm.mixing import mix_sources, repetition_rates
from reviewlens.llm.pii import pseudonymize
from reviewlens.llm.scoring import Unigrams, score_documents
from reviewlens.llm.sharding import ShardAssigner
from reviewlens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    with_model_verdicts,
    with_rule_verdicts,
)
from reviewlens.llm.warc import read_captures, resolve_revisits, write_archives
from reviewlens.sources.scratch import new_scratch_path
from reviewlens.sources.tables import read_parquet

BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
N_SHARDS = 24
RECORD_OVERHEAD_BYTES = 8
SURROGATE_SECRET_CONF = "spark.reviewlens.llm.surrogateSecret"

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS newest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', newest, NULL) AS refers_to
FROM payloads
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``benchmark`` table, treating the last quarter of each text as the answer."""
    return split_question_answer(read_corpus_table(spark, data_dir, "benchmark"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and report match positions for three baseline phrases."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(*BASE_LICENSE_PHRASES)
    )
    return with_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        F.array_join(distinct_labels(base_detections), ",").alias("base_labels"),
        F.array_join(
            F.sort_array(F.array_union("labels", distinct_labels(base_detections))), ","
        ).alias("labels"),
        "score",
        F.array_join("labels", ",").alias("resolved_labels"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-labeled pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labeled_df = with_rule_verdicts(pages, URL_RULES)
    return with_model_verdicts(labeled_df, UrlModel(labeled_df)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(docs, repetition_rates(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count (4-word shingles, Jaccard threshold 0.85)."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    ).groups()


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and report which kinds were replaced.

    Set the Spark config named by ``SURROGATE_SECRET_CONF`` for real data. The default key is
    public and only makes trial runs reproducible.
    """
    key = spark.conf.get(SURROGATE_SECRET_CONF, "public trial key")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, key).select(
        "doc_id",
        "text",
        F.size("spans").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("spans.kind")), ",").alias("kinds"),
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot after a deterministic shuffle."""
    return (
        ShardAssigner(read_corpus_table(spark, data_dir), N_SHARDS)
        .assigned()
        .select(
            "doc_id",
            (F.octet_length(text_column()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
                "size"
            ),
            F.crc32(text_column()).alias("text_crc32"),
            F.lit("rows").alias("law"),
            "shard",
            "slot",
            F.lit(None).cast("int").alias("grown_shard"),
            "row_number",
        )
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read back each record's metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    headers = read_captures(spark, folder).drop("url", "http_head", "payload")
    return resolve_revisits(headers).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with context tree and unigram models trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    train_df = docs.where(~is_held_out)
    baseline = Unigrams.fit(train_df)
    return score_documents(docs, ContextTree.fit(train_df), baseline).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(baseline.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics per document and flag outliers by language and source."""
    stats_df = quality.materialize_statistics(read_corpus_table(spark, data_dir))
    return quality.with_verdicts(stats_df, quality.fit_norms(stats_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and maximum overlap."""
    return with_leaks(
        read_corpus_table(spark, data_dir), read_test_items(spark, data_dir)
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_max("leaks.score").alias("bm25_share"),
        F.array_max("leaks.question_overlap").alias("question_overlap"),
        F.array_max("leaks.answer_overlap").alias("answer_overlap"),
    )
