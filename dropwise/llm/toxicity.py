"""Toxicity scores from a classifier that learns from toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.llm.store import expect_texts, keep
from dropwise.llm.words import LOWER, blocks, find_words, hash_spans

STEMS = (4, 5, 6)  # bytes of a word's beginning that count as features, to meet inflected forms
LEVELS = np.array([1, 2, 4])  # each has a weight of its own: the feature occurs at least so often
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)  # lower case, marks as blanks
FEATURES = 4096
MIN_EXAMPLES = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the hashed words and word beginnings in ``features``, which are sorted; a column per level."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row per word: the hash of the word and those of its beginnings."""
    return np.column_stack([hash_spans(data, starts, ends), *(
        hash_spans(data, starts, np.minimum(ends, starts + n), seed=n) for n in STEMS)])


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, offsets in blocks(batch.column(1)):
            data = data.translate(PLAIN)
            starts, ends, before = find_words(data, offsets)
            features = word_features(data, starts, ends).view(np.int64)
            each = [np.unique(features[a:b], return_counts=True) for a, b in zip(before[:-1], before[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(each)), pa.array([f for f, _ in each], pa.list_(pa.int64())),
                pa.array([np.minimum(n, LEVELS[-1]) for _, n in each], pa.list_(pa.int8())),
            ], names=["toxic", "features", "counts"])


def telling_features(examples: DataFrame) -> np.ndarray:
    """The features whose shares among toxic and other texts differ most, sorted.

    They are counted on the cluster: all features of thousands of long texts
    would take much of the driver's memory, those that tell something take little.
    """
    sizes = examples.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    n_toxic, n_rest = (F.lit(float(max(1, n))) for n in sizes)
    a, b = F.col("hits") / n_toxic, F.col("others") / n_rest
    lift = F.abs((a - b) / F.sqrt((a + b) / 2 * (1 / n_toxic + 1 / n_rest) + 1e-12))  # standard deviations
    counts = examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("hits"), F.count_if(~F.col("toxic")).alias("others"))
    chosen = counts.where(F.col("hits") >= MIN_EXAMPLES).select("feature", lift.alias("lift")).where("lift > 4")
    return np.sort(chosen.orderBy(F.desc("lift"), "feature").limit(FEATURES).select("feature").toArrow()["feature"].to_numpy())


def _only(chosen: np.ndarray):
    """The examples with their chosen features alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts = batch.column(1), batch.column(2)
            among = np.isin(features.flatten().to_numpy(), chosen)
            ends = np.append(0, np.cumsum(features.value_lengths().to_numpy()))
            offsets = pa.array(np.append(0, np.cumsum(among))[ends], pa.int32())
            mask = pa.array(among)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.ListArray.from_arrays(offsets, c.flatten().filter(mask)) for c in (features, counts))], names=batch.schema.names)

    return run


def fit(names: np.ndarray, features: list[np.ndarray], counts: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk for positive and unlabelled examples by gradient descent.

    ``names`` holds the features to weigh, sorted; the examples hold no others.
    Unlabelled text holds toxic text too, in the share ``prior``. Its risk as
    harmless text is therefore lowered by that of the toxic examples; where the
    difference turns negative, the model has begun to learn single documents by
    heart, and the step goes the other way.
    """
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    n_toxic, n_rest = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    code = np.searchsorted(names, np.concatenate(features)) if features else np.zeros(0, np.int64)
    times = np.concatenate(counts) if counts else np.zeros(0, np.int8)
    at, level = np.nonzero(times[:, None] >= LEVELS)
    code, rows, size = code[at] * len(LEVELS) + level, rows[at], len(names) * len(LEVELS)

    weights, bias = np.zeros(size), np.log(prior / (1 - prior))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = 1 / (1 + np.exp(-(np.bincount(rows, weights[code], len(features)) + bias)))
        loss = -np.log(np.clip(1 - score, 1e-12, 1))  # of calling a text harmless wrongly
        harmless = loss[~toxic].mean() - prior * loss[toxic].mean()
        as_toxic = np.where(toxic, prior * (score - 1) / n_toxic, 0)
        as_harmless = np.where(toxic, -prior * score / n_toxic, score / n_rest)
        slope = as_toxic + as_harmless if harmless >= 0 else -as_harmless
        gradient = np.append(np.bincount(code, slope[rows], size) + decay * weights, slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(names, weights.reshape(-1, len(LEVELS)), float(bias))


def train(
    docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_unlabelled: int = 4000, max_share: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel | None:
    """Learn from at most ``max_toxic`` toxic and ``max_unlabelled`` other texts, drawn by hash of the id.

    The share of toxic text is taken to be that among the given labels, but at
    most ``max_share``, since labels are often sought among suspicious texts.
    Unlabelled text is drawn from all of ``docs``. Without a toxic example there
    is no model.
    """
    expect_texts(docs.sparkSession)
    marked = labels.where("toxic is not null").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    prior = marked.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null")
    drawn = lambda df, n: df.orderBy(F.xxhash64("id"), "id").limit(n)
    some = drawn(marked.where("toxic = 1").select("id"), max_toxic).withColumn("toxic", F.lit(True)).union(
        drawn(ids, max_unlabelled).withColumn("toxic", F.lit(False)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(some), "id")  # bounded by both limits
    columns = "toxic boolean, features array<long>, counts array<byte>"
    examples = keep(texts.select("toxic", "text").mapInArrow(_distinct_features, columns), "toxicity-examples")
    names = telling_features(examples)
    sample = examples.mapInArrow(_only(names), columns).toArrow()
    features, counts = ([np.asarray(x.values) for x in sample[c]] for c in ("features", "counts"))
    return fit(names, features, counts, sample["toxic"].to_numpy().astype(bool), min(float(prior), max_share))


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, to every row; a column of that name is replaced.

    Whole texts are read. Null and empty texts get the score of a text without
    any telling word. Without a model every score is 0.
    """
    docs = docs.drop("score")
    expect_texts(docs.sparkSession)
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, data, offsets in blocks(batch.column(place)):
                data = data.translate(PLAIN)
                starts, ends, before = find_words(data, offsets)
                features = word_features(data, starts, ends).view(np.int64)
                at = np.minimum(np.searchsorted(model.features, features), max(len(model.features) - 1, 0))
                word, kind = np.nonzero(model.features[at] == features) if len(model.features) else (np.zeros(0, int),) * 2
                row = np.searchsorted(before, word, side="right") - 1
                found, times = np.unique(row * len(model.features) + at[word, kind], return_counts=True)
                row, feature = np.divmod(found, max(len(model.features), 1))
                total = np.bincount(row, (model.weights[feature] * (times[:, None] >= LEVELS)).sum(axis=1), len(offsets) - 1)
                scores.append(1 / (1 + np.exp(-(total + model.bias))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))
