"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Each result covers
every input row and includes counts and checksums for auditing a run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import stages
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.encoders import get_tokenizer_path
from tallyhouse.llm.extraction import extract_main_text
from tallyhouse.llm.language_model import score_documents
from tallyhouse.llm.quality import evaluate_quality
from tallyhouse.llm.simhash import find_near_duplicates
from tallyhouse.llm.token_attribution import attribute_tokens, split_prose_sections
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.storage.scratch import create_scratch_folder

END_ID = 1
# Hold out one in every N documents from language model training.
HOLD_OUT_EVERY = 10

# Reference SQL for validating ``benchmark_overlap`` against DuckDB.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, array_to_string(words[place:place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS place FROM texts WHERE is_item)
    WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, width, unnest(places) AS place,
        unnest(list_transform(places, lambda first: array_to_string(words[first:first + width - 1], ' '))) AS phrase
    FROM (SELECT *, generate_series(1, len(words) - width + 1) AS places
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM texts WHERE NOT is_item))
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files and read back each document's offset, length and checksum.

    ``output_dir`` must be a new folder. If omitted, the files are written to scratch space.
    """
    folder = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, tokenizer_path, END_ID
    )
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's lead, opening, body and closing, assigning tokens by majority overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return attribute_tokens(
        docs, split_prose_sections(F.col("text")), tokenizer_path, "majority"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model trained on 90% of the documents."""
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT_EVERY == 0
    )
    return score_documents(read_corpus_table(spark, data_dir, "documents"), is_held_out)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching items."""
    hits = stages.find_benchmark_hits(
        read_corpus_table(spark, data_dir, "documents"),
        data_dir,
        create_scratch_folder(spark, "index"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size. Identical texts go to the same shard."""
    return stages.assign_shards(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier check."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = find_near_duplicates(
        docs, stages.SHINGLE_WORDS, stages.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    mix_plan = stages.build_mix_plan(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
