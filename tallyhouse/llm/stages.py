"""Pipeline stages that turn raw documents into a sharded training mix, with their production settings.

Each stage takes ``(spark, docs, data_dir)``. All except ``assign_shards`` return rows of ``docs`` with every
column preserved, regardless of its name. Results are keyed by both id and content, so rows with null or
duplicate ids are still evaluated individually. Empty input produces empty output.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.decontamination import compute_contamination
from tallyhouse.llm.frames import get_column_type, extract_words
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.positional_index import build_index
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.sharding import pack_shards
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.storage import files
from tallyhouse.storage.scratch import materialize, scoped_scratch_folder

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Assigned round-robin to the sources in sorted order.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
NUM_SHARDS = 24
RECORD_HEADER_BYTES = 8


def _add_join_key(docs: DataFrame) -> DataFrame:
    """Select a non-null join ``key``, the operators' input columns, and the original ``row`` as a struct."""
    key = F.struct(
        "doc_id",
        F.xxhash64("text", F.lit(0), "lang", F.lit(0), "source").alias("content"),
    )
    # Match the key's type after a Parquet round trip, so joins need no cast and therefore no extra shuffle.
    key = key.cast(f"struct<doc_id {get_column_type(docs, 'doc_id')}, content bigint>")
    return docs.select(
        key.alias("key"), "text", "lang", "source", F.struct("*").alias("row")
    )


def _drop_flagged(
    keyed_docs: DataFrame, results: DataFrame, drop_condition: Column
) -> DataFrame:
    """Drop rows whose result matches ``drop_condition``. If few match, the anti join does not shuffle the texts."""
    flagged_keys = materialize(
        results.filter(drop_condition).select(F.col("doc_id").alias("key")).distinct(),
        "dropped-documents",
    )
    return keyed_docs.join(flagged_keys, "key", "left_anti").select("row.*")


def find_benchmark_hits(
    docs: DataFrame, data_dir: str, work_dir: str, id_column: str = "doc_id"
) -> DataFrame:
    """Index the documents in ``work_dir`` and run ``compute_contamination`` against the benchmark in ``data_dir``."""
    index = build_index(
        docs, files.join_path(work_dir, "segments"), id_column=id_column
    )
    return compute_contamination(
        index, read_corpus_table(docs.sparkSession, data_dir, "benchmark")
    )


def build_mix_plan(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Run ``mix_sources`` with a budget equal to the total word count of the documents."""
    return mix_sources(
        docs,
        F.size(extract_words(F.col("text"))),
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        most_repeats=MAX_REPEATS,
        id_column=id_column,
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and outlier texts. Duplicate rows are kept or dropped together."""
    # Passing the whole row as the id avoids joining the results back to the documents and shuffling the texts.
    return (
        evaluate_quality(_add_join_key(docs), id_column="row")
        .filter("kept")
        .select("doc_id.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each cluster of near duplicates.

    Null and empty texts belong to the same cluster, and a duplicated row is kept at most once.
    """
    keyed_docs = _add_join_key(docs)
    clusters = find_near_duplicates(
        keyed_docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE, id_column="key"
    )
    return _drop_flagged(
        keyed_docs.dropDuplicates(["key"]),
        clusters,
        F.col("doc_id") != F.col("component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Null and empty texts are kept."""
    keyed_docs = _add_join_key(docs)
    with scoped_scratch_folder(spark, "index") as work_dir:
        return _drop_flagged(
            keyed_docs,
            find_benchmark_hits(keyed_docs, data_dir, work_dir, "key"),
            F.col("contaminated"),
        )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample according to the mix plan, emitting zero to three copies of each document with its original id.

    Null and empty texts are dropped. For duplicate rows, the planned copy counts are summed.
    """
    keyed_docs = _add_join_key(docs)
    copy_counts = (
        build_mix_plan(keyed_docs, "key")
        .filter("copies > 0")
        .select(F.col("doc_id").alias("key"), "copies")
    )
    sampled_docs = copy_counts.join(keyed_docs.dropDuplicates(["key"]), "key")
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.

    Identical texts share a shard, and duplicate rows each get their own slot. A null text counts as zero bytes.
    ``law`` records the sharding strategy, here balancing by bytes, which leaves ``grown_shard`` null.
    """
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    size = F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES
    keep_columns = ["doc_id", F.crc32(text_bytes).alias("text_crc32")]
    assignments = pack_shards(
        docs, size, text_bytes, shards=NUM_SHARDS, keep=keep_columns
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
