"""Naive Bayes classifier for absence reasons, trained on manually labelled calendar events."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from crewledger.functions.dates import timestamp_ntz_literal
from crewledger.functions.labels import DEFAULT_REASON, REASONS, classify_reason
from crewledger.functions.text import fill_text
from crewledger.session import checkpoint
from crewledger.sinks.store import Store

MODEL_NAME = "absence_reason_model"

_NUM_HASH_FEATURES = 1 << 15
_SMOOTHING = 0.01


def _add_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: tokens, prefix stems (robust to most typos) and the rule-based reason."""
    text = lower(fill_text(col("summary")))
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+|\p{So}"), 0)
    stems = regexp_extract_all(text, lit(r"(?<!\p{L})\p{L}{4}"), 0)
    return df.withColumn("terms", concat(tokens, stems, array(classify_reason(text))))


def assign_split(cut_off: datetime) -> Column:
    """Return ``train`` for labelled events before the cut-off, else ``test`` or ``unlabelled``."""
    is_labelled = col("reason_label").isin(*REASONS)
    is_before_cut_off = col("exported_at") < timestamp_ntz_literal(cut_off)
    return (
        when(is_labelled & is_before_cut_off, "train")
        .when(is_labelled, "test")
        .otherwise("unlabelled")
    )


def _fit(train_df: DataFrame) -> PipelineModel | None:
    label = array_position(lit(list(REASONS)), col("reason_label")) - 1
    examples = checkpoint(
        train_df.groupBy(
            lower("summary").alias("summary"), label.alias("label")
        ).count()
    )
    seen_labels = sorted(
        row.label for row in examples.select("label").distinct().collect()
    )
    if not seen_labels:
        return None
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    classifier = NaiveBayes(weightCol="count", smoothing=_SMOOTHING)
    # Prediction indices cover only the classes present in the training data.
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_reason",
        labels=[REASONS[n] for n in seen_labels],
    )
    return PipelineModel(
        [
            hashing_tf,
            classifier.fit(hashing_tf.transform(_add_terms(examples))),
            label_decoder,
        ]
    )


def train_reason_model(store: Store, train_df: DataFrame) -> None:
    """Train a model on ``summary`` and ``reason_label`` and save it, replacing the previous one.

    Training only aggregates counts, so it takes a single pass and is deterministic.
    """
    model, model_paths = _fit(train_df), {}
    with store.commit() as commit:
        if model is not None:
            version, path = commit.new_folder(MODEL_NAME)
            model.save(path)
            model_paths[version] = path
        commit.register(MODEL_NAME, StructType(), model_paths, lambda _: False, "model")


def predict_reasons(store: Store, events: DataFrame) -> DataFrame:
    """Add ``predicted_reason`` using the saved model, or the default reason if none is saved."""
    model_paths = store.snapshot().folders(MODEL_NAME)
    if not model_paths:
        return events.withColumn("predicted_reason", lit(DEFAULT_REASON))
    model = PipelineModel.load(*model_paths.values())
    return model.transform(_add_terms(events)).select(
        *events.columns, "predicted_reason"
    )
