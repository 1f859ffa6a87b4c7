"""Phrases whose words occur together far more often than their parts suggest.

Phrases are counted in the suffix tree of a language's texts, cut off at the depth of the longest
phrase. The tree is never built whole. Word prefixes are grouped so that the subtrees of a group
fit into a task's memory, and each group sorts its suffixes, which puts every subtree's leaves side
by side, and reads the counts of its phrases from the leaves' totals.

A word that opens too many suffixes for one group is extended by the next word, and where that one is
as common, by the third. So no group outgrows its memory, however common a word, pair or passage is.

Words are told apart by 64-bit codes; two different words share one with a probability of 2**-60.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martkit.llm.graph import pinned
from martkit.llm.words import Splitter, blocks, mixed
from martkit.sources.tables import read_table

#: Where a text is cut into pieces, and what separates the words of a piece.
PIECE_ENDS, BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Language of texts without one.
UNKNOWN_LANGUAGE = "und"
#: Suffixes that a task sorts at a time (about 100 bytes each).
GROUP_SUFFIXES = 1 << 20
#: Bytes of text whose suffixes are counted together before they are sent.
TEXT_BYTES = 1 << 22
#: Tasks that rank the phrases of one language before the best are compared.
RANKING_TASKS = 64

_SPLIT = Splitter(PIECE_ENDS + BLANKS, fold_case=True)
_ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _worded(batch: pa.RecordBatch):
    """For some texts at a time: the languages, and of every word its language, piece, place and code."""
    for i, j, data, offsets in blocks(batch.column(1), TEXT_BYTES):
        words = _SPLIT(data, offsets)
        if len(words.code):
            langs = batch.column(0).slice(i, j - i).dictionary_encode()
            piece = np.cumsum(_ENDS[data])[words.start] + words.text
            yield langs.dictionary, langs.indices.to_numpy()[words.text].astype(np.int64), piece, data, words


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by ``keys`` (the first one first), and where in it runs of equal keys begin."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new)


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that hold the numbers between neighbouring ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, code, n)`` for every word of ``texts`` (``lang``, ``text``), A-Z in lower case."""

    def count(batches):
        for batch in batches:
            for names, lang, _, data, words in _worded(batch):
                order, first = _runs(lang, words.code)
                n, first = np.diff(np.append(first, len(order))), order[first]
                start, size = words.start[first], (words.end - words.start)[first]
                edges = np.concatenate(([0], np.cumsum(size)))
                letters = _LOWER[data[np.arange(edges[-1]) + np.repeat(start - edges[:-1], size)]]
                columns = [names.take(pa.array(lang[first])), _packed(letters, edges).cast(pa.string()), pa.array(words.code[first].view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "code", "n"])

    counted = texts.mapInArrow(count, "lang string, word string, code bigint, n bigint")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _suffixes(texts: DataFrame, groups: dict[str, int], common: np.ndarray) -> DataFrame:
    """Suffixes of two or three words with their counts, packed by the group that their prefix belongs to.

    ``groups`` has the number of groups of each language that needs several. Groups have even numbers.
    Where a prefix of two common words is dealt by its third, the pair is sent once more by itself, and
    the longer suffixes go to groups of odd numbers, which count nothing but whole suffixes.
    """

    def deal(batches):
        for batch in batches:
            for names, lang, piece, _, words in _worded(batch):
                code = words.code
                second, third = np.zeros_like(code), np.zeros_like(code)
                second[:-1] = np.where(piece[1:] == piece[:-1], code[1:], np.uint64(0))
                third[:-2] = np.where(piece[2:] == piece[:-2], code[2:], np.uint64(0))
                taken = second != 0
                lang, code, second, third = (x[taken] for x in (lang, code, second, third))
                extended = np.isin(code, common)
                again = extended & np.isin(second, common)
                prefix = mixed(code + np.where(extended, mixed(second), np.uint64(0)))
                longer = np.flatnonzero(again & (third != 0))
                size = np.array([groups.get(name, 1) for name in names.to_pylist()], np.uint64)
                group = np.append(prefix % size[lang] * np.uint64(2), mixed(prefix[longer] + third[longer]) % size[lang[longer]] * np.uint64(2) + np.uint64(1))
                third_ = np.append(np.where(again, np.uint64(0), third), third[longer])
                lang, code, second = (np.append(x, x[longer]) for x in (lang, code, second))

                order, first = _runs(lang, group, code, second, third_)
                n, first = np.diff(np.append(first, len(order))).astype(np.int32), order[first]
                of, at = lang[first], group[first]
                edges = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (at[1:] != at[:-1]), [True]))) if len(first) else np.zeros(1, int)
                heads = edges[:-1]
                columns = [names.take(pa.array(of[heads])), pa.array(at[heads].view(np.int64)), *(_packed(x, edges) for x in (code[first], second[first], third_[first], n))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "part", "first", "second", "third", "n"])

    return texts.mapInArrow(deal, "lang string, part bigint, first binary, second binary, third binary, n binary")


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(lang, first, second, third, n)``: phrases of two words (``third`` is 0) and three that occur ``least`` times.

    Phrases are given by the codes of their words. ``words`` are the ``word_counts`` of ``texts``, pinned.
    """
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") > group_suffixes)
    groups = {row["lang"]: -(-row["n"] // group_suffixes) for row in sizes.collect()}
    # No more than eight words for each group can be as common as this.
    common = words.where(F.col("n") > group_suffixes // 8).select("code").distinct().toArrow()["code"].to_numpy().view(np.uint64)

    def read(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([data.view(kind) for *_, data, _ in blocks(table[name], 1 << 30)])

        path, n = [column(name, np.uint64) for name in ("first", "second", "third")], column("n", np.int32).astype(np.int64)
        order, leaf = _runs(*path)
        total = np.add.reduceat(n[order], leaf)
        path = [x[order][leaf] for x in path]
        whole = path[2] != 0
        found = [(*(x[whole] for x in path), total[whole])]
        if key[1].as_py() % 2 == 0:
            node = np.flatnonzero(np.concatenate(([True], (path[0][1:] != path[0][:-1]) | (path[1][1:] != path[1][:-1]))))
            found.append((path[0][node], path[1][node], np.zeros(len(node), np.uint64), np.add.reduceat(total, node)))
        *path, total = (np.concatenate(x) for x in zip(*found))
        kept = total >= least
        columns = [pa.array([key[0].as_py()] * int(kept.sum()), pa.string()), *(pa.array(x[kept].view(np.int64)) for x in (*path, total))]
        return pa.Table.from_arrays(columns, ["lang", "first", "second", "third", "n"])

    dealt = _suffixes(texts, groups, np.sort(common))
    return dealt.groupBy("lang", "part").applyInArrow(read, "lang string, first bigint, second bigint, third bigint, n bigint")


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))``, computed in whole numbers of up to 38 digits."""
    wide = "cast({} as decimal(16, 0))".format
    return F.expr(f"cast(1000000 as decimal(7, 0)) * ({wide(a)} * {wide(a)}) div ({wide(left)} * {wide(right)})")


def collocations(
    docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 10, held_percent: int = 50, best: int = 2000, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``best`` phrases of two or three words in each language.

    Words are split at blanks and tabs; phrases never cross punctuation or a line's end. ``a`` counts the
    phrase, which must occur ``least`` times, ``l`` and ``r`` its two parts, and ``n`` all words of the
    language. The score is 1000000 a² / (l r), rounded down, at the cut that gives the lowest (the first such).
    A pair is left out where a frequent phrase of three words holds it, and at least ``held_percent`` of its
    occurrences. Equal scores are ranked by ``a``, then by phrase. A NULL text has no words, repeated
    rows count each time, and texts without a language are taken as one language, ``und``.
    """
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    words = pinned(word_counts(texts))
    phrases = pinned(phrase_counts(texts, words, least, group_suffixes))

    known = words.where(F.col("n") >= least).select("lang", "code", "word", "n")
    pairs = phrases.where("third = 0").select("lang", "first", "second", F.col("n").alias("a"))
    pairs = pairs.join(known.toDF("lang", "first", "first_word", "l"), ["lang", "first"]).join(known.toDF("lang", "second", "second_word", "r"), ["lang", "second"])
    pairs = pinned(pairs.select("lang", "first", "second", "first_word", "second_word", "a", "l", "r"))

    opening = pairs.select("lang", "first", "second", "first_word", F.col("a").alias("l2"), F.col("l").alias("l1"))
    closing = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.concat_ws(" ", "first_word", "second_word").alias("rest"), F.col("a").alias("r1"), F.col("r").alias("r2"))
    triples = phrases.where("third <> 0").withColumnRenamed("n", "a").join(opening, ["lang", "first", "second"]).join(closing, ["lang", "second", "third"])
    triples = triples.withColumns({"cut_1": _score("a", "l1", "r1"), "cut_2": _score("a", "l2", "r2")})
    at_first = F.col("cut_1") <= F.col("cut_2")
    triples = pinned(
        triples.select(
            "lang", "first", "second", "third", F.concat_ws(" ", "first_word", "rest").alias("phrase"), "a",
            F.when(at_first, F.col("l1")).otherwise(F.col("l2")).alias("l"), F.when(at_first, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("cut_1", "cut_2").alias("score"),
        )
    )

    inside = F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair")
    held = triples.select("lang", "a", inside).groupBy("lang", "pair.first", "pair.second").agg(F.max("a").alias("held"))
    free = pairs.join(held, ["lang", "first", "second"], "left").where(100 * F.coalesce("held", F.lit(0)) < held_percent * F.col("a"))
    columns = ["lang", "phrase", "a", "l", "r", "score"]
    scored = free.select("*", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), _score("a", "l", "r").alias("score")).select(*columns).union(triples.select(*columns))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    task = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_TASKS)).alias("task")
    ahead = scored.select("*", task).withColumn("place", F.row_number().over(W.partitionBy("lang", "task").orderBy(*order))).where(F.col("place") <= best)
    ranked = ahead.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= best)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
