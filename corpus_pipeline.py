"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

    python corpus_pipeline.py DATA SHARDS

Reads ``documents.parquet`` and ``benchmark.parquet`` from DATA and writes to the new directory SHARDS.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import stages
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.sharding import write_shards
from tallyhouse.session import create_session
from tallyhouse.storage.scratch import materialize

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_to_weights),
    ("sharding", stages.assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard and slot of every document in the mix, materializing each stage to shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the selected documents to their shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder to read from")
    parser.add_argument("shards_dir", help="a new folder for the shards")
    args = parser.parse_args()
    with create_session() as spark:
        docs = read_corpus_table(spark, args.data_dir, "documents")
        write_shards(docs, run(spark, args.data_dir), args.shards_dir)


if __name__ == "__main__":
    main()
