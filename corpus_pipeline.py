"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its result
is materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.decontamination import drop_contaminated
from reviewlens.llm.frames import restore_input_columns, stash_input_columns
from reviewlens.llm.jaccard import JaccardJoin
from reviewlens.llm.mixing import mix_sources, repetition_rates
from reviewlens.llm.quality import drop_outliers
from reviewlens.llm.queries import N_SHARDS, read_corpus_table, read_test_items
from reviewlens.llm.sharding import ShardAssigner
from reviewlens.sources.scratch import materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_outliers(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with blank text are all kept."""
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_test_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null counts as a source. Upsampled rows keep their ``doc_id``.
    """
    stashed_df = stash_input_columns(
        docs, doc_id="doc_id", text="text", source="source"
    )
    return restore_input_columns(mix_sources(stashed_df, repetition_rates(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``row_number``, ``shard`` and ``slot`` to every row, including duplicates."""
    return ShardAssigner(docs, N_SHARDS).in_order()


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Extra columns pass through. Empty input produces an empty result.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
