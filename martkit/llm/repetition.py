"""Quality rules for repetitive texts, from a suffix array of each text's words.

Suffixes are sorted by prefix doubling: after step k, suffixes with equal first 2**k words share
a rank. Only suffixes still tied go on to the next step, so ordinary prose is done after two or
three steps and a text that repeats itself costs a logarithmic number. Neighbours in the sorted
order give the longest common prefixes, which delimit the maximal repeated substrings. The union
of their spans and the longest one decide whether a text is kept.

Each text is judged alone and whole, so the job has no shuffle.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.words import WHITE_SPACE, Splitter, blocks, counts_per
from martkit.sources.tables import read_table

#: Shortest repeated run of words that counts as repetition rather than as ordinary phrasing.
MIN_REPEAT_WORDS = 8
#: Largest share of a text's words that such runs may cover.
MAX_COVERED = 0.3
#: Longest run of words that may occur twice.
MAX_REPEAT_WORDS = 200

SYMBOLS = b"#*$%&|<>"

PROFILE = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
    "n_covered: bigint, longest_repeat: bigint, repeats: array<struct<first_word: bigint, n_words: bigint>>>"
)


def _heads(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by two keys; the order, whether each entry opens a group of equals, and the group's position."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    opens = np.ones(len(order), bool)
    opens[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order, opens, np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))


def _tied(opens: np.ndarray) -> np.ndarray:
    """Which entries of a sorted sequence share their group with another one."""
    ends = np.append(opens[1:], True)
    return ~(opens & ends)


def repeats(text: np.ndarray, code: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated runs of words inside single texts.

    Returns whether each word lies in a three-word window that its text holds twice, and, for
    every word at which a repeated run of at least ``shortest`` words starts, its position and the
    length of the longest such run.
    """
    n = len(code)
    in_window = np.zeros(n, bool)
    none = np.empty(0, np.int64)
    if n == 0:
        return in_window, none, none
    order, opens, head = _heads(text, code)
    rank = np.empty(n, np.int64)
    rank[order] = head
    active = order[_tied(opens)]
    levels, step = [rank], 1

    def following(at: np.ndarray, by: int, ranks: np.ndarray) -> np.ndarray:
        """Ranks of the suffixes ``by`` words further on, -1 beyond the end of the text."""
        to = np.minimum(at + by, n - 1)
        return np.where((at + by < n) & (text[to] == text[at]), ranks[to], -1)

    while len(active):
        second = following(active, step, rank)
        order, opens, head = _heads(rank[active], second)
        active, first, second = active[order], rank[active][order], second[order]
        group = np.ones(len(active), bool)
        group[1:] = first[1:] != first[:-1]
        base = np.maximum.accumulate(np.where(group, np.arange(len(active)), 0))
        rank = rank.copy()
        rank[active] = first + head - base
        levels.append(rank)
        step *= 2
        tied = _tied(opens) & (second >= 0)
        if step == 2:
            pairs = active[tied]
            third = following(pairs, 2, levels[0])
            pairs, third = pairs[third >= 0], third[third >= 0]
            order, opens, _ = _heads(rank[pairs], third)
            twice = pairs[order][_tied(opens)]
            for k in range(3):
                in_window[twice + k] = True
        if step <= shortest:
            long_enough = active[tied]
        active = active[tied]
    if shortest == 1 or not len(levels) > 1 or not len(long_enough):
        return in_window, none, none

    suffixes = long_enough[np.argsort(rank[long_enough], kind="stable")]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common, open_ = np.zeros(len(left), np.int64), text[left] == text[right]
    for k in range(len(levels) - 1, -1, -1):
        span = 1 << k
        inside = open_ & (left < n) & (right < n)
        a, b = np.minimum(left, n - 1), np.minimum(right, n - 1)
        # Both suffixes must still be in the text; a rank is shared only by equal runs that fit in it.
        same = inside & (text[a] == text[suffixes[:-1]]) & (text[b] == text[suffixes[1:]]) & (levels[k][a] == levels[k][b])
        common[same] += span
        left[same] += span
        right[same] += span
    longest = np.zeros(len(suffixes), np.int64)
    longest[:-1] = common
    longest[1:] = np.maximum(longest[1:], common)
    found = longest >= shortest
    at, length = suffixes[found], longest[found]
    order = np.argsort(at)
    return in_window, at[order], length[order]


def _united(at: np.ndarray, length: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans sorted by start, as first words and lengths; spans of two texts stay apart."""
    if not len(at):
        return at, length
    ends = np.maximum.accumulate(at + length)
    opens = np.ones(len(at), bool)
    opens[1:] = (at[1:] > ends[:-1]) | (text[at[1:]] != text[at[:-1]])
    firsts = np.flatnonzero(opens)
    return at[firsts], ends[np.append(firsts[1:], len(at)) - 1] - at[firsts]


def _repeated_lines(raw: bytes) -> int:
    seen: set[bytes] = set()
    n = 0
    for line in raw.split(b"\n"):
        if line and not line.isspace():
            n += line in seen
            seen.add(line)
    return n


def _profile(texts: pa.Array, split: Splitter, shortest: int) -> pa.Array:
    columns: list[list[np.ndarray]] = [[] for _ in range(7)]
    sizes, firsts, lengths = [], [], []
    symbol, continued = np.zeros(256, bool), np.zeros(256, bool)
    symbol[np.frombuffer(SYMBOLS, np.uint8)] = True
    continued[128:192] = True
    continued[np.frombuffer(WHITE_SPACE, np.uint8)] = True
    for i, j, data, offsets in blocks(texts):
        n, words = j - i, split(data, offsets)

        def held(marks: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])

        windows, at, length = repeats(words.text, words.code, shortest)
        first, span = _united(at, length, words.text)
        opening = np.searchsorted(words.text, np.arange(n))
        longest = np.zeros(n, np.int64)
        np.maximum.at(longest, words.text[at], length)
        raw = data.tobytes()
        for column, values in zip(
            columns,
            (
                counts_per(words.text, n),
                held(~continued[data]),
                held(symbol[data]),
                np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64),
                counts_per(words.text[windows], n),
                counts_per(words.text[first], n, span),
                longest,
            ),
        ):
            column.append(values)
        sizes.append(counts_per(words.text[first], n))
        firsts.append(first - opening[words.text[first]])
        lengths.append(span)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(parts) if parts else np.empty(0, np.int64)

    spans = pa.StructArray.from_arrays([pa.array(joined(firsts)), pa.array(joined(lengths))], ["first_word", "n_words"])
    ends = np.concatenate(([0], np.cumsum(joined(sizes)))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [*(pa.array(joined(c)) for c in columns), pa.ListArray.from_arrays(pa.array(ends), spans)],
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat", "repeats"],
    )


def repetition_profile(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = MIN_REPEAT_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``key``, plain counts over its text, and its repeated substrings.

    ``n_covered`` is the number of words in repeated runs of at least ``shortest`` words,
    ``longest_repeat`` the longest run that occurs twice (occurrences may overlap), and
    ``repeats`` the united spans, counted in words from the start of the text. A NULL or empty
    text has zeros and no spans. Other columns of ``docs`` are not read.
    """
    split = Splitter(WHITE_SPACE)

    def profile(batches):
        for batch in batches:
            found = _profile(batch.column(1), split, shortest)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.flatten()], [key, *(f.name for f in found.type)])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(profile, f"`{key}` {kind}, {PROFILE[7:-1]}")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repetition counts and whether the quality rules keep it."""
    found = repetition_profile(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = (F.col("n_covered") > MAX_COVERED * F.col("n_words")) | (F.col("longest_repeat") > MAX_REPEAT_WORDS)
    return found.drop("repeats").withColumns({"base_failed": failed, "kept": ~failed & ~repetitive})
