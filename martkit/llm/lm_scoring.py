"""Cross-entropy difference of a target and a background language model, for choosing training data.

Both are bigram models over one vocabulary: the target model counts the target texts, the
background model all texts. A text's score is how much better, per word, the target model
predicts it. Each text is left out of the counts it is judged by.

All pairs of words are counted, however rare, so the models grow with the corpus and never meet
in one place. Each task sends the pairs of a block of texts, packed by hash, to buckets of bounded
size. A bucket holds every occurrence of its first words, scores them, and sends one partial sum a
text back to the block. Words and pairs too common for a bucket are counted beforehand over all
texts: pairs of a common first word are spread over all buckets, and common pairs are scored in
their block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import pinned
from martkit.llm.words import PUNCTUATION, Splitter, blocks, mixed
from martkit.sources.tables import read_table

#: Pairs of words in a bucket, on average.
BUCKET_PAIRS = 1_500_000
#: A word or pair is common if it would fill this share of a bucket. That only evens out the buckets.
COMMON_SHARE = 0.25
#: Most words, and most pairs, that can be common, as the tasks get a list of them (24 bytes each).
MAX_COMMON = 2_000_000
#: Weight of the uniform distribution over the vocabulary, in words.
PRIOR_WORDS = 100.0
#: Bytes of text in a block.
BLOCK_BYTES = 1 << 22


def _places(sorted_: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code is in ``sorted_``, and whether it is there."""
    if not len(sorted_):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    place = np.minimum(np.searchsorted(sorted_, codes), len(sorted_) - 1)
    return place, sorted_[place] == codes


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first ^ mixed(second))


def _counts(docs: DataFrame, split: Splitter, common: np.ndarray | None = None) -> DataFrame:
    """``(code, n, n_target)``: how often each word is followed by another, in all and in target texts.

    With ``common``, pairs that start with one of them are counted instead.
    """

    def count(batches):
        for batch in batches:
            target = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for i, j, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                words = split(data, offsets)
                followed = np.zeros(len(words.code), np.int64)
                followed[:-1] = words.text[1:] == words.text[:-1]
                code = words.code
                if common is not None:
                    at = np.flatnonzero(followed)
                    at = at[_places(common, code[at])[1]]
                    code, followed, text = _pair(code[at], code[at + 1]), followed[at], words.text[at]
                else:
                    text = words.text
                distinct, at = np.unique(code, return_inverse=True)
                n, wanted = (np.bincount(at, x, len(distinct)).astype(np.int64) for x in (followed, followed * target[i:j][text]))
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n), pa.array(wanted)], ["code", "n", "n_target"])

    found = docs.mapInArrow(count, "code bigint, n bigint, n_target bigint")
    return found.groupBy("code").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target"))


def _frequent(counted: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Codes that occur ``least`` times, in ascending order, and their counts."""
    found = counted.where(F.col("n") >= least).toArrow()
    codes, n, n_target = (found[column].to_numpy() for column in ("code", "n", "n_target"))
    codes = codes.view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.column_stack([n, n_target]).astype(float)[order]


def cross_entropy_difference(docs: DataFrame, key: str = "doc_id", text: str = "text", target: str = "target") -> DataFrame:
    """``(key, n_words, score)`` for every row of ``docs``.

    ``target`` marks the texts that the target model is made of; NULL counts as false. ``score`` is
    the background model's cross-entropy less the target model's, in nats a word: the higher, the
    more the text resembles the target. It is 0 for a text of fewer than two words.
    """
    split = Splitter(PUNCTUATION, fold_case=True)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(target, F.lit(False)).alias("target"))
    counted = pinned(_counts(rows, split))
    size_ = counted.agg(F.count("*").alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("pairs")).first()
    base = PRIOR_WORDS / max(1, size_["words"])
    buckets = max(12, -(-int(size_["pairs"]) // BUCKET_PAIRS))
    # All counts add up to the number of pairs, so no more than MAX_COMMON of them can reach its share.
    least = max(2.0, COMMON_SHARE * size_["pairs"] / buckets, size_["pairs"] / MAX_COMMON)
    common, after = _frequent(counted, least)
    # The first word of a common pair is common, too.
    pairs, together = _frequent(_counts(rows, split, common), least) if len(common) else (common, after)
    kind = docs.select(key).schema[0].dataType.simpleString()

    def deal(batches):
        """The packed pairs of each block by bucket, and one row with the texts themselves."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            target_ = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for i, j, data, offsets in blocks(batch.column(1), BLOCK_BYTES):
                number += 1
                words = split(data, offsets)
                at = np.flatnonzero(words.text[1:] == words.text[:-1])
                first, second, text_ = words.code[at], words.code[at + 1], words.text[at]
                place, spread = _places(common, first)
                where, known = _places(pairs, _pair(first, second))
                # What the common words and pairs add to each text is known here.
                wanted, sums = target_[i:j][text_].astype(float), np.zeros(j - i)
                for taken, number_, total, prior, sign in ((spread, place, after, PRIOR_WORDS, -1), (known, where, together, base, 1)):
                    n, n_target = total[number_[taken]].T
                    _, same, often = np.unique(text_[taken] << 32 | number_[taken], return_inverse=True, return_counts=True)
                    gain = np.log((n_target - wanted[taken] * often[same] + prior) / (n - often[same] + prior))
                    sums += sign * np.bincount(text_[taken], gain, j - i)
                at, first, second, place, spread = (x[~known] for x in (at, first, second, place, spread))
                bucket = (np.where(spread, _pair(first, second), mixed(first)) % np.uint64(buckets)).astype(np.int64)
                entry = np.empty(len(at), [("text", "<u4"), ("first", "<u4"), ("second", "<u4")])
                # A common word is named by its number, any other by the upper half of its code.
                entry["text"] = words.text[at] * 4 + target_[i:j][words.text[at]] * 2 + spread
                entry["first"] = np.where(spread, place.astype(np.uint64), first >> np.uint64(32))
                entry["second"] = second >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                filled = np.flatnonzero(np.diff(edges))
                entry = entry[order]
                packed = [entry[edges[b] : edges[b + 1]].tobytes() for b in filled]
                size = np.concatenate((np.bincount(words.text, minlength=j - i), sums)).astype("<f8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*filled.tolist(), number % buckets], pa.int64()),
                        pa.array([number] * (len(filled) + 1), pa.int64()),
                        pa.array([j - i] * (len(filled) + 1), pa.int64()),
                        pa.array([*packed, size], pa.binary()),
                        pa.array([*[[]] * len(filled), batch.column(0)[i:j].to_pylist()], pa.list_(batch.schema.field(0).type)),
                    ],
                    ["bucket", "block", "n", "packed", "ids"],
                )

    def score(table: pa.Table) -> pa.Table:
        """The partial sums of a bucket's pairs for each block; rows with the texts pass through."""
        rows_ = table.drop_columns(["ids"]).to_pandas()
        header = pd.Series([len(ids) > 0 for ids in table["ids"]], dtype=bool)
        parts = [np.frombuffer(x, [("text", "<u4"), ("first", "<u4"), ("second", "<u4")]) for x in rows_["packed"][~header]]
        if parts:
            entry = np.concatenate(parts)
            spread, wanted = (entry["text"] & 1).astype(bool), (entry["text"] >> 1 & 1).astype(float)
            first = entry["first"].astype(np.uint64) << np.uint64(1) | spread
            own = np.repeat(np.arange(len(parts), dtype=np.int64), [len(p) for p in parts]) << 32 | (entry["text"] >> 2)
            _, text_ = np.unique(own, return_inverse=True)

            def totals(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                """For each entry: how often its key occurs, in target texts, and in its own text."""
                _, at = np.unique(keys, return_inverse=True)
                _, within = np.unique(at << 32 | text_, return_inverse=True)
                return np.bincount(at)[at].astype(float), np.bincount(at, wanted)[at], np.bincount(within)[within].astype(float)

            n, n_target, n_own = totals(first)
            pair, pair_target, pair_own = totals(mixed(first) ^ entry["second"])
            gain = np.log((pair_target - wanted * pair_own + base) / (pair - pair_own + base))
            # The counts of common first words are already in the block's own sums.
            gain -= np.where(spread, 0, np.log((n_target - wanted * n_own + PRIOR_WORDS) / (n - n_own + PRIOR_WORDS)))
            edges = np.cumsum([0, *map(len, parts)])
            sums = [np.bincount(entry["text"][a:b] >> 2, gain[a:b], m).tobytes() for a, b, m in zip(edges, edges[1:], rows_["n"][~header])]
            rows_.loc[~header, "packed"] = pd.Series(sums, index=rows_.index[~header], dtype=object)
        return pa.table({"block": table["block"], "packed": pa.array(rows_["packed"], pa.binary()), "ids": table["ids"]})

    def gather(table: pa.Table) -> pa.Table:
        sums, size, ids = 0.0, None, None
        for packed, names in zip(table["packed"], table["ids"]):
            if len(names):
                (size, own), ids = np.frombuffer(packed.as_py(), "<f8").reshape(2, -1), names.values
                sums = sums + own
            else:
                sums = sums + np.frombuffer(packed.as_py(), "<f8")
        return pa.table({key: ids, "n_words": size.astype(np.int64), "score": sums / np.maximum(size - 1, 1) + np.zeros(len(size))})

    dealt = rows.mapInArrow(deal, f"bucket bigint, block bigint, n bigint, packed binary, ids array<{kind}>")
    scored = dealt.groupBy("bucket").applyInArrow(score, f"block bigint, packed binary, ids array<{kind}>")
    return scored.groupBy("block").applyInArrow(gather, f"`{key}` {kind}, n_words bigint, score double")


def document_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to the documents labelled as good ones."""
    good = pinned(read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(docs.join(F.broadcast(good) if good.count() <= 2_000_000 else good, "doc_id", "left"))
