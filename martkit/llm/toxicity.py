"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

One model is learned from toxic texts and one from ordinary texts. Both discount their counts and
hand the freed mass to lower orders, with backoff weights and continuation counts that the
classes share: an expression seen rarely, or never, therefore says nothing for either class. A
passage is judged by the difference of the two log-likelihoods per word, and a text by its most
toxic passage and its mean, so a long text does not dilute an insult. A logistic curve, fitted on
labelled texts that the models have not seen, turns both into a score from 0 to 1.

The models are fitted on a bounded sample of labelled rows; every text is scored whole, in one
pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import pinned
from martkit.llm.words import PUNCTUATION, Splitter, Words, blocks
from martkit.sources.tables import read_table

#: Most labelled rows that the models are fitted on.
MAX_TRAINING_ROWS = 16_000
#: Taken off every count; what it frees goes to the lower order. Expressions in no more texts than that are rare.
DISCOUNT = 4.0
#: Lengths in words of the passages that are compared.
PASSAGES = (1, 4)
#: Bytes of text that a task measures at a time; its working memory is many times that.
MEASURED_BYTES = 1 << 18


_LARGEST = np.iinfo(np.uint64).max


def _looked_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Position of each code in a sorted table, or the table's length where it is missing."""
    if not len(table):
        return np.zeros(len(codes), np.int64)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return np.where(table[at] == codes, at, len(table))


@dataclass
class KneserNeyPair:
    """Two bigram models over one vocabulary; column 0 of each table is ordinary, column 1 toxic.

    ``context`` has how often each word is followed in either class, and the backoff weight after it.
    """

    words: np.ndarray
    unigram: np.ndarray
    context: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def differences(self, words: Words) -> np.ndarray:
        """For each word, its log-likelihood in toxic texts less that in ordinary ones."""
        place = _looked_up(self.words, words.code)
        probability = self.unigram[place]
        pairs, full = words.ngrams(2)
        has_context = np.concatenate(([False], full[:-1]))
        at = np.flatnonzero(has_context & (np.concatenate(([len(self.words)], place[:-1])) < len(self.words)))
        context = self.context[place[at - 1]]
        count = np.vstack([self.pair_counts, np.zeros((1, 2))])[_looked_up(self.pairs, pairs[at - 1])]
        probability[at] = np.maximum(count - DISCOUNT, 0.0) / np.maximum(context[:, :2], 1.0) + context[:, 2:] * probability[at]
        # A word outside the vocabulary is rare in both classes and favours neither.
        return np.where(place < len(self.words), np.log(probability[:, 1] / probability[:, 0]), 0.0)


def fit_models(examples: DataFrame, split: Splitter) -> KneserNeyPair:
    """Counts are numbers of texts that hold an expression, so repeated lines weigh once.

    All counts are taken on the executors. Nothing is left of a count up to the discount, so
    only the few expressions above it, and totals, come to the driver.
    """

    def expressions(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for i, _, data, offsets in blocks(batch.column(0), 1):
                words = split(data, offsets)
                pairs, full = words.ngrams(2)
                _, first = np.unique(pairs[full], return_index=True)
                at, single = np.flatnonzero(full)[first], np.unique(words.code)
                none = np.zeros(len(single), np.uint64)
                columns = [np.concatenate(x).view(np.int64) for x in ((pairs[at], none), (words.code[at], none), (words.code[at + 1], single))]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array(np.full(len(columns[0]), labels[i], np.int64))], ["pair", "before", "after", "toxic"]
                )

    found = examples.select("text", "toxic").mapInArrow(expressions, "pair bigint, before bigint, after bigint, toxic bigint")
    counted = pinned(found.groupBy("pair", "before", "after").agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1")))
    pairs, singles, zero = counted.where("pair <> 0"), counted.where("pair = 0"), F.lit(0)
    freed = F.least("n0", F.lit(DISCOUNT)) + F.least("n1", F.lit(DISCOUNT))
    parts = singles.select(F.col("after").alias("word"), "n0", "n1", zero.alias("contexts"), zero.alias("f0"), zero.alias("f1"), F.lit(0.0).alias("freed"))
    parts = parts.union(pairs.select("after", zero, zero, F.lit(1), zero, zero, F.lit(0.0)))
    parts = parts.union(pairs.select("before", zero, zero, zero, "n0", "n1", freed))
    words = pinned(parts.groupBy("word").agg(*(F.sum(c).cast("double").alias(c) for c in parts.columns[1:])))
    total = words.agg(F.sum("n0"), F.sum("n1"), F.sum("contexts"), F.sum(freed), F.count("*")).first()
    n0, n1, contexts, taken, distinct = (float(x or 0) for x in total)
    common = words.where((F.greatest("n0", "n1") > DISCOUNT) | (F.col("f0") + F.col("f1") > DISCOUNT)).toPandas()
    frequent = pairs.where(F.greatest("n0", "n1") > DISCOUNT).select("pair", "n0", "n1").toPandas()
    codes = common["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    common = common.iloc[order]
    # Shared backoff: in how many different contexts a word follows, in either class.
    shared = np.append(common["contexts"].to_numpy() + 1.0, 1.0) / (contexts + distinct + 1.0)
    above = np.maximum(np.vstack([common[["n0", "n1"]].to_numpy(), np.zeros((1, 2))]) - DISCOUNT, 0.0)
    unigram = above / np.maximum([n0, n1], 1.0) + max(taken, 1.0) / max(n0 + n1, 1.0) * shared[:, None]
    followed = (common["f0"] + common["f1"]).to_numpy()
    weight = np.where(followed > 0, common["freed"].to_numpy() / np.maximum(followed, 1.0), 1.0)
    context = np.vstack([np.column_stack([common[["f0", "f1"]].to_numpy(), weight]), [[0.0, 0.0, 1.0]]])
    keys = frequent["pair"].to_numpy(np.int64).view(np.uint64)
    by_key = np.argsort(keys)
    return KneserNeyPair(codes[order], unigram, context, keys[by_key], frequent[["n0", "n1"]].to_numpy(float)[by_key])


def _features(difference: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts: 1, its mean difference per word, and that of its most toxic passage of each length."""
    out = np.zeros((n, 2 + len(PASSAGES)))
    out[:, 0] = 1.0
    opening = np.searchsorted(text, np.arange(n + 1))
    total = np.concatenate(([0.0], np.cumsum(difference)))
    size = np.diff(opening)
    filled = size > 0
    out[filled, 1] = (total[opening[1:]] - total[opening[:-1]])[filled] / size[filled]
    for k, length in enumerate(PASSAGES if len(text) else (), 2):
        end = np.minimum(np.arange(len(text)) + length, opening[text + 1])
        start = np.maximum(end - length, opening[text])
        out[filled, k] = np.maximum.reduceat((total[end] - total[start]) / length, opening[:-1][filled])
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights by Newton's method with a light ridge, which keeps separable samples finite."""
    weights, ridge = np.zeros(features.shape[1]), np.diag([1e-6, *[0.05] * (features.shape[1] - 1)])
    for _ in range(30):
        p = _logistic(features @ weights)
        slope = features.T @ (p - labels) + ridge @ weights
        weights -= np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    return weights


def toxicity_score(examples: DataFrame, text: Column) -> Column:
    """A score from 0 to 1 for each text; from 0.5 on it is more likely toxic than not.

    ``examples`` has ``text``, ``toxic`` (0 or 1) and ``calibrates`` (boolean): the models learn
    from the rows without that mark, the logistic curve from the others. Rows with a NULL, and
    exact or near copies, are left out. A NULL text or one without words scores like one that says
    nothing for either class. Unless the calibrating rows hold both classes, every text scores 0.
    """
    split = Splitter(PUNCTUATION, fold_case=True)

    @F.arrow_udf("bigint")
    def smallest_run(values: pa.Array) -> pa.Array:
        runs = [split(data, offsets).ngrams(5)[0].min(initial=_LARGEST) for *_, data, offsets in blocks(values, 1)]
        return pa.array(np.array(runs, np.uint64).view(np.int64))

    # Near copies mostly share the smallest code of their five-word runs; one of each set is enough.
    rows = examples.where("text IS NOT NULL AND toxic IS NOT NULL AND calibrates IS NOT NULL")
    rows = rows.select("text", F.col("toxic").cast("bigint").alias("toxic"), "calibrates", smallest_run("text").alias("run"))
    chosen = F.min_by(F.struct("text", "toxic", "calibrates"), F.struct("calibrates", F.xxhash64("text"), "toxic"))
    sample = pinned(rows.groupBy("run").agg(chosen.alias("row")).select("row.*"))
    model = fit_models(sample.where("NOT calibrates"), split)

    def features(values: pa.Array) -> np.ndarray:
        found = [np.zeros((0, 2 + len(PASSAGES)))]
        for i, j, data, offsets in blocks(values, MEASURED_BYTES):
            words = split(data, offsets)
            found.append(_features(model.differences(words), words.text, j - i))
        return np.concatenate(found)

    @F.arrow_udf("array<double>")
    def measured(values: pa.Array) -> pa.Array:
        return pa.array(list(features(values)), pa.list_(pa.float64()))

    marks = sample.where("calibrates").select(measured("text").alias("features"), "toxic").toPandas()
    if marks["toxic"].nunique() < 2:
        return F.lit(0.0)
    weights = _fit_logistic(np.array([*marks["features"]]).reshape(-1, 2 + len(PASSAGES)), marks["toxic"].to_numpy(float))

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        return pa.array(_logistic(features(values) @ weights))

    return score(text)


def _fold(key: Column) -> Column:
    return F.crc32(F.encode(key.cast("string"), "UTF-8")) % 5


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int = MAX_TRAINING_ROWS) -> DataFrame:
    """At most ``limit`` labelled rows of ``docs`` in the form that ``toxicity_score`` learns from.

    Every fifth document by checksum of its id is held out for measuring and never appears. The
    others are taken in a fixed random order, so the sample does not follow the ids.
    """
    usable = labels.where(F.col("toxic").isNotNull() & (_fold(F.col("doc_id")) != 0)).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", (_fold(F.col("doc_id")) == 4).alias("calibrates"))


def remove_toxic(docs: DataFrame, examples: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all columns stay as they are."""
    return docs.where(toxicity_score(examples, F.col(text)) < 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, the decision, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    examples = labelled_examples(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", toxicity_score(examples, F.col("text")).alias("score"))
    return scored.select(
        "doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
