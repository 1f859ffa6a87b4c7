"""Near-duplicate detection with ProbMinHash signatures, banding and exact verification.

Each text is a set of five-word shingles, weighted by how often they occur. A shingle sends
exponentially distributed arrivals to random registers at a rate equal to its weight; a register
keeps the shingle that arrives first, so two texts agree in a register with their probability
Jaccard similarity. A shingle stops as soon as it is later than every register of its text.

Texts that agree in a whole band of registers are candidates. Within a band's bucket each text is
first compared with the bucket's smallest id, never with all others; components of confirmed
links then show which buckets still hold unconnected texts. Those are joined on their rarest
shingles, which misses no similar pair among them, however large a bucket is. A link is confirmed by
the exact Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from martkit.llm.graph import components, pinned, selected, unused_name
from martkit.llm.words import PUNCTUATION, Splitter, Words, blocks, mixed
from martkit.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands and registers in each: texts of similarity 0.8 share a band with a probability of 0.9996.
BANDS, ROWS = 20, 5
#: Counters for the frequency of shingles, which share them by hash.
SLOTS = 1 << 20
#: Texts with one shingle that a task compares with the smaller ones among them.
SLICE = 2000

_SPLIT = Splitter(PUNCTUATION, fold_case=True)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and code of every shingle; a text of fewer than five words is one shingle."""
    code, full = words.ngrams(SHINGLE_WORDS)
    opens = np.ones(len(code), bool)
    opens[1:] = words.text[1:] != words.text[:-1]
    taken = full | opens
    return words.text[taken], code[taken]


def prob_minhash(text: np.ndarray, code: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """Signatures of ``n`` texts given by distinct weighted elements; texts without any keep zeros."""
    earliest, kept = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    arrival, stream = np.zeros(len(code)), code.copy()
    # A text with a single element has it in every register, and would need the most arrivals.
    alone = np.flatnonzero(np.bincount(text, minlength=n) == 1)
    lone = np.isin(text, alone)
    kept.reshape(n, registers)[text[lone]] = code[lone, None]
    text, code, weight, arrival, stream = (x[~lone] for x in (text, code, weight, arrival, stream))
    while len(code):
        stream = stream + _GOLDEN
        drawn = mixed(stream)
        arrival = arrival - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        cell = text * registers + ((drawn & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(earliest, cell, arrival)
        won = earliest[cell] == arrival
        kept[cell[won]] = code[won]
        going = arrival < earliest.reshape(n, registers).max(axis=1)[text]
        text, code, weight, arrival, stream = (x[going] for x in (text, code, weight, arrival, stream))
    return kept.reshape(n, registers)


def _band_keys(texts: pa.Array) -> pa.Array:
    keys, filled = [np.empty((0, BANDS), np.uint64)], [np.empty(0, bool)]
    for i, j, data, offsets in blocks(texts, 1 << 21):
        n = j - i
        text, code = _shingles(_SPLIT(data, offsets))
        # One number holds the text and 44 bits of the shingle, so one plain sort finds the counts.
        narrow = np.uint64(1 << 44)
        packed = np.concatenate([_counted(text[a:b], code[a:b], narrow) for a, b in _spans(text, 1 << 19)] or [np.empty((3, 0))], axis=1)
        signature = prob_minhash(packed[0].astype(np.int64), mixed(packed[1].astype(np.uint64)), packed[2], n, BANDS * ROWS)
        banded = signature.reshape(n, BANDS, ROWS)
        key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
        for row in range(ROWS):
            key = mixed(key * _GOLDEN + banded[:, :, row])
        keys.append(key)
        filled.append(np.bincount(text, minlength=n) > 0)
    flat, has = np.concatenate(keys), np.concatenate(filled)
    ends = np.concatenate(([0], np.cumsum(np.where(has, BANDS, 0)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat[has].reshape(-1).view(np.int64)))


def _spans(text: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cuts of a sorted array into runs that span fewer than ``most`` texts."""
    if not len(text):
        return []
    edges = np.searchsorted(text, np.arange(text[0], text[-1] + most, most))
    return list(zip(edges, np.append(edges[1:], len(text))))


def _counted(text: np.ndarray, code: np.ndarray, narrow: np.uint64) -> np.ndarray:
    """Text, code and damped count of each text's distinct shingles."""
    if not len(text):
        return np.empty((3, 0))
    packed = np.sort((text - text[0]).astype(np.uint64) * narrow + code % narrow)
    first = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1])))
    count = np.diff(np.append(first, len(packed)))
    return np.stack([(packed[first] // narrow).astype(float) + text[0], (packed[first] % narrow).astype(float), 1.0 + np.log(count)])


@F.arrow_udf(ArrayType(LongType()))
def band_keys(texts: pa.Array) -> pa.Array:
    """The text's key in each band; none for a text without words."""
    return _band_keys(texts)


@F.arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The text's distinct shingle codes in ascending order, as packed 64-bit numbers."""
    found = []
    for i, j, data, offsets in blocks(texts):
        text, code = _shingles(_SPLIT(data, offsets))
        edges = np.searchsorted(text, np.arange(j - i + 1))
        found += [np.unique(code[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])]
    return pa.array(found, pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two packed sets."""
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = np.sort(np.concatenate((x, y)))
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(1, len(both) - common))
    return pa.array(out, pa.float64())


def _sets(texts: DataFrame, originals: DataFrame, ids: DataFrame) -> DataFrame:
    """``(id, shingles)`` for the texts numbered ``ids``."""
    named = pinned(originals.select("id", "row").join(ids, "id"))
    sets = pinned(selected(texts, named, "row", "inner").select("id", shingle_set("text").alias("shingles")))
    return pinned(sets.dropDuplicates(["id"])) if sets.count() > named.count() else sets


def _confirmed(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose texts are similar enough."""
    both = pairs.join(sets.toDF("b", "right"), "b").join(sets.toDF("a", "left"), "a")
    return both.where(jaccard("left", "right") >= SIMILARITY).select("a", "b")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()


def _classed(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``members`` with the ``class`` of each ``id``; an unconnected text is its own."""
    return members.join(classes.toDF("id", "class"), "id", "left").withColumn("class", F.coalesce("class", "id"))


def _unconnected(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``members`` whose ``key`` still holds several classes, with ``class`` and the key's ``size``."""
    known = _classed(members, classes)
    sizes = known.groupBy("key").agg(F.count("*").alias("size"), F.min("class").alias("low"), F.max("class").alias("high"))
    return known.join(sizes.where("low <> high").drop("low", "high"), "key")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """``(key, id, n, place, opens)``: the rarest shingles of each text, which similar texts must share.

    A text's ``n`` shingles are put in one order for all texts, rarest first. Of two similar texts,
    the first shingle that both have is among these rows, and has ``opens`` in the smaller one.
    """

    def count(batches):
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for *_, data, _ in blocks(batch.column(0), 1 << 23):
                total += np.bincount((data.view(np.uint64) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    counted = sets.select("shingles").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches):
        for batch in batches:
            for i, j, data, offsets in blocks(batch.column(1), 1 << 23):
                code, size = data.view(np.uint64), np.diff(offsets) // 8
                text = np.repeat(np.arange(j - i), size)
                seen = frequency[(code % np.uint64(SLOTS)).astype(np.int64)]
                order = np.lexsort((code, seen, text))
                place, n = np.arange(len(code)) - (offsets[:-1] // 8)[text], size[text]
                # A shingle that occurs once has its place in the order, but leads to no other text.
                taken = (place <= n - np.ceil(SIMILARITY * n - 1e-6)) & (seen[order] > 1)
                opens = place <= n - np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * n - 1e-6)
                ids = batch.column(0).take(pa.array(i + text[taken]))
                columns = [code[order][taken].view(np.int64), n[taken], place[taken], opens[taken]]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "key", "n", "place", "opens"])

    return pinned(sets.select("id", "shingles").mapInArrow(rarest, "id bigint, key bigint, n bigint, place bigint, opens boolean"))


def _may_be_similar(x: str, y: str) -> Column:
    """Whether two texts can be similar enough if the shingle of these rows is the first that both have."""
    left = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    return left >= total * (SIMILARITY / (1 + SIMILARITY)) - 1e-6


def _joined(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and what else is needed to connect all similar texts of ``sets``, whatever their number."""
    rare = _rare_shingles(sets)
    # Most texts of a large group are connected through the smallest one with the same shingle.
    entry = F.struct("n", "id", "place")
    pivots = rare.where("opens").groupBy("key").agg(F.min(entry).alias("y"))
    near = rare.select("key", entry.alias("x")).join(pivots, "key").where((F.col("x.id") != F.col("y.id")) & _may_be_similar("x", "y"))
    stars = pinned(near.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = pinned(links.union(_confirmed(sets, stars)))

    # The others are compared wherever they share a shingle. The larger texts of a common one are dealt into slices.
    left = pinned(_unconnected(rare, components(links))).withColumn("slices", F.ceil(F.col("size") / SLICE))
    entry = F.struct("n", "id", "place", "class")
    larger = left.select("key", F.pmod(F.xxhash64("id"), "slices").alias("slice"), entry.alias("x"))
    smaller = left.where("opens").select("key", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"), entry.alias("y"))
    ordered = F.struct("y.n", "y.id") < F.struct("x.n", "x.id")
    near = larger.join(smaller, ["key", "slice"]).where(ordered & (F.col("x.class") != F.col("y.class")) & _may_be_similar("x", "y"))
    pairs = near.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
    return pinned(links.union(_confirmed(sets, pinned(pairs.join(stars, ["a", "b"], "left_anti")))))


def _row_code(key: str, text: str) -> Column:
    """Tells rows apart by key and text, so neither has to be unique or present."""
    return F.xxhash64(F.col(key), F.col(text))


def _classes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(name, row, first)`` for every row: its key, its code, and key and code of its class's first row.

    ``first`` is NULL for a text without words.
    """
    rows = docs.select(F.col(key).alias("name"), _row_code(key, text).alias("row"), F.col(text).alias("text"))
    marked = pinned(rows.select("name", "row", F.unhex(F.md5("text")).alias("digest"), band_keys("text").alias("bands")))
    worded = marked.where(F.size("bands") > 0)
    first = F.min(F.struct(F.isnull("name").alias("unnamed"), "name", "row")).alias("first")
    distinct = pinned(worded.groupBy("digest").agg(F.min_by("bands", "row").alias("bands"), first))
    # Texts get numbers, as keys may be missing or shared by different texts. The order of the keys
    # is kept: a text is mostly older than its copies, and so stays the one they are compared with.
    originals = pinned(distinct.orderBy("first").select("digest", "bands", "first", "first.row", F.monotonically_increasing_id().alias("id")))

    placed = originals.select("id", F.posexplode("bands").alias("band", "key"))
    shared = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1").drop("size")
    members = pinned(placed.join(shared, "key"))
    stars = pinned(members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    texts = rows.where("text IS NOT NULL").select("row", "text")
    links = pinned(_confirmed(_sets(texts, originals, _ends(stars)), stars))
    classes = components(links)
    rest = pinned(_unconnected(members.select("key", "id"), classes).select("id").distinct())
    if not rest.isEmpty():
        classes = components(_joined(_sets(texts, originals, rest), links))

    linked = pinned(originals.select("id", "digest", "first").join(classes.toDF("id", "class"), "id"))
    firsts = linked.groupBy("class").agg(F.min("first").alias("class_first"))
    moved = linked.join(firsts, "class").select("digest", "class_first")
    named = originals.select("digest", "first").join(moved, "digest", "left").select("digest", F.coalesce("class_first", "first").alias("first"))
    copies = worded.select("name", "row", "digest").join(named, "digest").select("name", "row", "first")
    return copies.union(marked.where(F.coalesce(F.size("bands"), F.lit(0)) <= 0).select("name", "row", F.lit(None)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, class_id)``: the smallest ``key`` among the texts that each row is a near copy of.

    Texts are linked from a Jaccard similarity of 0.8 on, directly or through others. Words are
    runs of letters and digits, with A-Z read as a-z. Equal texts are always one class; a NULL
    text, and one without words, is a class of its own. Every row counts by its own text, also
    where several share a ``key``; ``class_id`` is NULL only where no row of the class has a ``key``.
    """
    found = _classes(docs, key, text)
    return found.select("name", F.when(F.isnull("first"), F.col("name")).otherwise(F.col("first.name"))).toDF(key, "class_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first row (by ``key``) of each class of near copies; columns stay as they are.

    Of rows that repeat both key and text, any one stays. Texts without words all stay.
    """
    code = unused_name(docs, "_row")
    found = pinned(_classes(docs, key, text).where("first IS NOT NULL").select(F.col("row").alias(code), (F.col("row") != F.col("first.row")).alias("copy")))
    repeated = pinned(found.where("NOT copy").groupBy(code).count().where("count > 1").select(code))
    coded = docs.withColumn(code, _row_code(key, text))
    kept = selected(coded, pinned(found.where("copy").select(code).union(repeated).distinct()), code, "left_anti")
    if not repeated.isEmpty():
        kept = kept.union(selected(coded, repeated, code).dropDuplicates([code]))
    return kept.select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
