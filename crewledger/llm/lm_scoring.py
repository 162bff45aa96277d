"""Document scoring with a GRU language model trained on the whole corpus.

Each text is tokenized into lowercase words followed by an end-of-sequence (EOS) token. The most
frequent words get dedicated symbols, and every other word maps to a suffix bucket based on its last
two bytes. The network in ``gru`` predicts symbols, and each symbol's probability is distributed
over its words by exact corpus counts, with add-one smoothing and one count reserved for unseen
words. This gives the model an open vocabulary.

Training runs one epoch, split into a few rounds. In each round, every task trains a model replica
on its partition, and Spark averages the parameters (McDonald, Hall and Mann, 2010). Token counts
stay in a DataFrame: the most frequent are broadcast and the rest are joined, and scores do not
depend on the cutoff. Words are identified by 64-bit hashes, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from crewledger.llm.batches import (
    hash_strings,
    lookup_sorted,
    lengths_to_offsets,
    split_words,
    chunk_text_batches,
)
from crewledger.llm.frames import select_id_and_text, collect_most_frequent
from crewledger.llm.gru import EOS_ID, Weights, init_weights, log_likelihoods, train
from crewledger.operators.joins import join_aggregate
from crewledger.session import materialize


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. The vocabulary has ``classes * class_size`` symbols."""

    hidden: int = 16
    classes: int = 16
    class_size: int = 16
    endings: int = 127
    window: int = 16
    instalments: int = 3
    learning_rate: float = 0.01
    broadcast_words: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.endings < self.classes * self.class_size <= 1 << 15:
            raise ValueError("need 0 < endings < classes * class_size <= 32768")


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index the token ``hashes`` and suffix IDs (``endings``)."""

    hashes: np.ndarray
    endings: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def _tokenize(texts: pa.Array, n_suffixes: int) -> _TokenizedTexts:
    """Tokenize texts. EOS is the first dictionary entry, with ``EOS_ID`` as its hash and suffix ID."""
    words = split_words(texts)
    suffixes = pc.binary_slice(words.distinct.cast(pa.binary()), -2).dictionary_encode()
    suffix_ids = (hash_strings(suffixes.dictionary) % np.uint64(n_suffixes)).astype(
        np.int32
    ) + 1
    return _TokenizedTexts(
        np.insert(hash_strings(words.distinct).view(np.int64), 0, EOS_ID),
        np.insert(suffix_ids[suffixes.indices.to_numpy()], 0, EOS_ID),
        np.insert(words.codes + 1, words.offsets[1:], 0),
        words.offsets + np.arange(len(words.offsets)),
    )


class _Vocabulary(NamedTuple):
    """A lookup from word hash to dedicated symbol, plus the smoothed count of every symbol."""

    own_words: np.ndarray
    own_symbols: np.ndarray
    masses: np.ndarray

    def of(self, tokens: _TokenizedTexts) -> np.ndarray:
        word_symbols = lookup_sorted(tokens.hashes, self.own_words, self.own_symbols)
        return np.where(word_symbols > 0, word_symbols, tokens.endings).astype(
            np.int16
        )[tokens.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` has one row per distinct token in the training data."""

    settings: ModelSettings
    weights: Weights
    symbols: _Vocabulary
    counts: DataFrame
    frequent_counts: Broadcast
    train_tokens: int
    distinct_tokens: int


def _count_tokens(texts: DataFrame, n_suffixes: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            hashes, suffix_ids, codes, _ = _tokenize(chunk["text"], n_suffixes)
            yield pa.record_batch(
                {"word": hashes, "ending": suffix_ids, "count": np.bincount(codes)}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word bigint, ending int, count bigint"
    )
    return materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(
    counts: DataFrame, suffix_counts: dict, settings: ModelSettings
) -> _Vocabulary:
    first_word_symbol = settings.endings + 1
    n_symbols = settings.classes * settings.class_size
    words = counts.filter(col("ending") != EOS_ID).orderBy(desc("count"), "word")
    symbol_counts = np.ones(n_symbols)
    word_to_symbol = {}
    for suffix_id, count in suffix_counts.items():
        symbol_counts[suffix_id] = count + (suffix_id != EOS_ID)
    for symbol, row in enumerate(
        words.limit(n_symbols - first_word_symbol).collect(), first_word_symbol
    ):
        word_to_symbol[row["word"]], symbol_counts[symbol] = symbol, row["count"] + 1
        symbol_counts[row["ending"]] -= symbol_counts[symbol]
    hashes = np.array(sorted(word_to_symbol), np.int64)
    return _Vocabulary(
        hashes,
        np.array([word_to_symbol[word] for word in hashes], np.int32),
        symbol_counts,
    )


def _train_and_average(
    texts: DataFrame,
    weights: Weights,
    vocab: _Vocabulary,
    settings: ModelSettings,
    learning_rate: float,
) -> Weights:
    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            vocab.of(_tokenize(c["text"], settings.endings))
            for c in chunk_text_batches(batches)
        )
        params, n_seen = train(weights, sequences, settings.window, learning_rate)
        if n_seen:
            columns = [np.arange(len(params)), params, np.full(len(params), n_seen)]
            yield pa.record_batch(columns, ["index", "value", "seen"])

    replicas = texts.mapInArrow(
        train_partition, "index bigint, value float, seen bigint"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("seen")) / F.sum("seen")
    means = (
        replicas.groupBy("index")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("index")
    )
    return (
        weights.with_values(means["value"].to_numpy().astype(np.float32))
        if len(means)
        else weights
    )


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train a language model on the full ``text`` of every row in ``docs``.

    Null text is treated as empty and yields only the EOS token. Duplicate rows are all counted. IDs
    may be null and are used only to assign rows to training rounds. Empty input returns an
    untrained model. The weights depend on the input partitioning; the counts do not.
    """
    docs = select_id_and_text(docs)
    counts = _count_tokens(docs.select("text"), settings.endings)
    suffix_stats = counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    suffix_counts = {
        suffix_id: n_tokens + n_distinct
        for suffix_id, n_tokens, n_distinct in suffix_stats
    }
    vocab = _build_vocabulary(counts, suffix_counts, settings)

    weights = init_weights(
        vocab.masses, settings.hidden, settings.class_size, settings.seed
    )
    assigned_round = pmod(xxhash64("doc_id"), lit(settings.instalments))
    for round_idx in range(settings.instalments):
        texts = docs.filter(assigned_round == round_idx)
        learning_rate = settings.learning_rate / (round_idx + 1)
        weights = _train_and_average(
            texts.select("text"), weights, vocab, settings, learning_rate
        )

    frequent_counts = collect_most_frequent(
        counts.select("word", "count"), settings.broadcast_words
    )
    columns = [column.to_numpy() for column in frequent_counts.sort_by("word").columns]
    return LanguageModel(
        settings,
        weights,
        vocab,
        counts,
        docs.sparkSession.sparkContext.broadcast(columns),
        train_tokens=sum(n_tokens for _, n_tokens, _ in suffix_stats),
        distinct_tokens=sum(n_distinct for *_, n_distinct in suffix_stats),
    )


def _score_with_frequent_counts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores from the broadcast counts, listing lookup misses in ``rare``."""
    settings = model.settings
    weights = model.weights
    vocab = model.symbols
    frequent_counts = model.frequent_counts

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            tokens = _tokenize(chunk["text"], settings.endings)
            codes = tokens.codes
            starts = tokens.offsets[:-1]
            sequence = vocab.of(tokens)
            counts = lookup_sorted(tokens.hashes, *frequent_counts.value)
            is_rare = (counts == 0)[codes]
            log_probs = log_likelihoods(
                weights, sequence, tokens.offsets, settings.window
            )
            log_symbol_counts = np.add.reduceat(
                np.log10(vocab.masses)[sequence], starts
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(tokens.offsets),
                    "log_counts": np.add.reduceat(np.log10(counts + 1)[codes], starts),
                    "log_shares": log_probs / math.log(10) - log_symbol_counts,
                    "rare": pa.ListArray.from_arrays(
                        lengths_to_offsets(is_rare)[tokens.offsets],
                        tokens.hashes[codes[is_rare]],
                    ),
                }
            )

    sums_schema = "doc_id bigint, n_tokens bigint, log_counts double, log_shares double"
    return select_id_and_text(docs).mapInArrow(
        score_partition, f"{sums_schema}, rare array<bigint>"
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the model's log10 probability of the untruncated text, including the EOS token.
    ``base_score`` is a baseline from an add-one-smoothed unigram model with the same counts.
    ``n_known`` is the number of tokens that occur in the training data.

    Null text is scored as empty. Rows are scored independently, so null IDs and duplicate rows are
    preserved. Empty input returns an empty result. Other columns are ignored.
    """
    partial_sums = _score_with_frequent_counts(docs, model)
    scored = materialize(partial_sums.withColumn("row", monotonically_increasing_id()))
    rare_sums = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("log_rare"),
        )
    )
    frequent_sums = scored.withColumn(
        "n_frequent", col("n_tokens") - size("rare")
    ).drop("rare")
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return join_aggregate(frequent_sums, rare_sums, ["row"], "left").select(
        "doc_id",
        "n_tokens",
        (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )
