"""Document scoring with a GRU language model trained on the corpus itself.

P(word | context) = P(class | context) * P(symbol | class, context) * P(word | symbol). The network in ``gru`` gives
the first two factors and the word counts in ``lexicon`` give the third, so the vocabulary covers the whole corpus.

Training runs for one epoch, using local gradient descent with model averaging: in each phase, every task
trains its own model replica on its partition of the documents, and Spark averages the replicas.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import split_batches, pack_array, unpacked
from tallyhouse.llm.frames import select_id_and_text, get_column_type
from tallyhouse.llm.gru import END, Network, Trainer
from tallyhouse.llm.lexicon import (
    PSEUDO_COUNT,
    TEXT_BATCH_BYTES,
    Lexicon,
    build_lexicon,
    count_words,
    tokenize,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize

_SYMBOL_DTYPE = "<u2"
_MAX_WORD_SYMBOLS = 60_000
_MIN_REPLICAS = 4
# Weights are quantized to integer multiples of this, so that their sum does not depend on aggregation order.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters."""

    hidden: int = 16
    classes: int = 32
    # Number of most frequent words that get a dedicated symbol.
    own_symbols: int = 1024
    # Number of word counts broadcast to tasks; the rest are looked up with a join. Does not affect scores.
    listed_words: int = 1 << 18
    window_steps: int = 16
    learning_rate: float = 0.02
    phases: int = 4
    # Approximate number of tokens each replica trains on before model averaging.
    replica_tokens: int = 1 << 22
    seed: int = 0


def _encode(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each document as symbols and sum the score terms that depend only on the lexicon."""
    lexicon = Lexicon(*shared.value)
    for batch in split_batches(batches, "text", TEXT_BATCH_BYTES):
        words, offsets = tokenize(batch["text"])
        dict_encoded = words.dictionary_encode()
        symbols, counts = lexicon.look_up(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)
        log_symbols = np.log10(lexicon.frequencies)[symbols]
        log_end = math.log10(lexicon.frequencies[END])

        sequence_offsets = offsets + np.arange(len(offsets))
        unlisted_positions = np.flatnonzero((counts == 0)[word_indices])
        sequences = np.insert(symbols[word_indices], offsets[1:], END).astype(
            _SYMBOL_DTYPE
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(sequence_offsets),
                "log_counts": np.bincount(
                    doc_indices, log_counts[word_indices], len(batch)
                )
                + log_end,
                "log_symbols": np.bincount(
                    doc_indices, log_symbols[word_indices], len(batch)
                )
                + log_end,
                "symbols": pack_array(
                    sequences, sequence_offsets * sequences.itemsize, pa.binary()
                ),
                "unlisted": pa.ListArray.from_arrays(
                    np.searchsorted(unlisted_positions, offsets),
                    words.take(unlisted_positions),
                ),
            }
        )


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    model: tuple,
    learning_rate: float,
    window_steps: int,
) -> Iterator[pa.RecordBatch]:
    network, has_trained = Network(*model), False
    trainer = Trainer(network, learning_rate, window_steps)
    for batch in split_batches(batches, "symbols"):
        trainer.learn(unpacked(batch["symbols"], _SYMBOL_DTYPE)[0])
        has_trained = True
    if has_trained:
        quantized_weights = np.rint(network.vector / _WEIGHT_UNIT).astype(np.int64)
        yield pa.record_batch(
            {"place": np.arange(len(quantized_weights)), "units": quantized_weights}
        )


def _train(train_df: DataFrame, lexicon: Lexicon, settings: ModelSettings) -> tuple:
    """Train the model and return the constructor arguments for the trained ``Network``."""
    network = Network(lexicon.class_bounds(settings.classes), settings.hidden)
    network.start_from(lexicon.frequencies, settings.seed)
    model = network.class_bounds, network.hidden, network.vector
    num_replicas = max(
        _MIN_REPLICAS,
        math.ceil(lexicon.n_tokens / (settings.phases * settings.replica_tokens)),
    )
    hashed_df = train_df.select(
        "symbols", F.xxhash64(F.lit(settings.seed), "doc_id", "symbols").alias("lot")
    )
    for phase in range(settings.phases):
        phase_df = hashed_df.filter(F.pmod("lot", F.lit(settings.phases)) == phase)
        partitioned_df = (
            phase_df.repartitionById(num_replicas, F.hash("lot"))
            .sortWithinPartitions("lot")
            .select("symbols")
        )
        learning_rate = settings.learning_rate * (1 - phase / settings.phases)
        train_partition = partial(
            _train_replica,
            model=model,
            learning_rate=learning_rate,
            window_steps=settings.window_steps,
        )
        weights_df = partitioned_df.mapInArrow(
            train_partition, "place long, units long"
        )
        mean_weights = (
            weights_df.groupBy("place")
            .agg((F.sum("units") / F.count("*") * _WEIGHT_UNIT).alias("weight"))
            .toArrow()
        )
        network.vector[mean_weights["place"].to_numpy()] = mean_weights[
            "weight"
        ].to_numpy()
    return model


def _score(batches: Iterator[pa.RecordBatch], model: tuple) -> Iterator[pa.RecordBatch]:
    network = Network(*model)
    for batch in split_batches(batches, "symbols", 8 << 20):
        log_likelihoods = network.log_likelihoods(
            *unpacked(batch["symbols"], _SYMBOL_DTYPE)
        )
        yield batch.drop_columns("symbols").append_column(
            "log_network", pa.array(log_likelihoods / math.log(10))
        )


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    The result has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the log10 probability under a smoothed unigram baseline) and
    ``score``, the model's log10 probability of the whole text. Text is tokenized on ASCII whitespace,
    with A-Z lowercased and an end token appended. The hidden state spans the document, regardless of length.

    Null or empty text produces only the end token, and a null ``held_out`` is treated as true. Duplicate rows
    are each trained on and scored. With no training data, every token is unknown and scores are still
    finite. Results are deterministic. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= settings.own_symbols <= _MAX_WORD_SYMBOLS:
        raise ValueError(
            f"At most {_MAX_WORD_SYMBOLS} words can be symbols of their own"
        )
    texts_df = select_id_and_text(
        docs_df,
        id_column,
        text_column,
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    counts_df = materialize(
        count_words(texts_df.filter(~F.col("held_out"))), "word-counts"
    )
    lexicon = build_lexicon(counts_df, settings.own_symbols, settings.listed_words)

    encoded_df = texts_df.mapInArrow(
        partial(
            _encode, shared=docs_df.sparkSession.sparkContext.broadcast(tuple(lexicon))
        ),
        f"""doc_id {get_column_type(texts_df, 'doc_id')}, held_out boolean, n_tokens long, log_counts double, log_symbols double,
        symbols binary, unlisted array<string>""",
    )
    extra_columns = {
        "row": F.monotonically_increasing_id(),
        "n_unlisted": F.size("unlisted"),
    }
    encoded_df = materialize(encoded_df.withColumns(extra_columns), "symbols")
    model = _train(encoded_df.filter(~F.col("held_out")), lexicon, settings)

    schema = (
        encoded_df.drop("unlisted", "symbols")
        .withColumn("log_network", F.lit(0.0))
        .schema
    )
    scored_df = encoded_df.drop("unlisted").mapInArrow(
        partial(_score, model=model), schema
    )
    rare_words_df = lookup(
        encoded_df.select("row", F.explode("unlisted").alias("word")),
        counts_df,
        "word",
        "inner",
    )
    agg_exprs = F.count("*").alias("n_rare"), F.sum(
        F.log10(F.col("count") + PSEUDO_COUNT)
    ).alias("log_rare")
    joined_df = scored_df.join(
        rare_words_df.groupBy("row").agg(*agg_exprs), "row", "left"
    ).fillna(0, ["n_rare", "log_rare"])

    num_unseen = F.col("n_unlisted") - F.col("n_rare")
    log_counts = (
        F.col("log_counts") + F.col("log_rare") + num_unseen * math.log10(PSEUDO_COUNT)
    )
    log_total = math.log10(lexicon.n_tokens + PSEUDO_COUNT * (lexicon.n_distinct + 1))
    return joined_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - num_unseen - int(lexicon.n_texts == 0)).alias("n_known"),
        F.lit(lexicon.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_network") + log_counts - F.col("log_symbols")).alias("score"),
    )
