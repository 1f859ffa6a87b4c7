"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' words form one automaton that recognises every run of words occurring in any item.
Each document is streamed through it once; the automaton's state gives the longest run that ends
at each word. Runs of at least ``window`` words, and whole items shorter than that, are hits.

The automaton travels to the tasks with the code, so documents are never shuffled. Of a benchmark
with more than ``BLOCK_WORDS`` words, the tasks get a sorted index of its windows instead. It names
the few items that share a window with a block of texts, and only those form an automaton. More
than ``PART_WORDS`` words are searched in several passes over the documents, each adding its hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.graph import pinned, unused_name
from martkit.llm.words import PUNCTUATION, Splitter, Words, blocks
from martkit.sources.tables import read_table

#: Consecutive words of an item that count as a leak.
WINDOW = 10
#: Words of test items in one automaton.
BLOCK_WORDS = 200_000
#: Words of test items that are sent to the tasks at a time (20 bytes each).
PART_WORDS = 10_000_000
#: Largest share of a document that leaked passages may cover before the whole document goes.
MAX_COVERAGE = 0.5

HITS = (
    "struct<n_words: bigint, spans: array<struct<first_word: bigint, n_words: bigint>>, "
    "item_ids: array<string>, cleaned: string>"
)


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int) -> None:
        self.window = window
        self.vocabulary = np.unique(np.concatenate([codes for _, codes in items]))
        self.width = len(self.vocabulary)
        self.longest, self.link, self.moves = [0], [-1], [{}]
        sequences = [(name, np.searchsorted(self.vocabulary, codes).tolist()) for name, codes in items]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        # One flat table of moves is smaller and faster to read than a table for each state.
        self.go = {state * self.width + word: to for state, moves in enumerate(self.moves) for word, to in moves.items()}
        del self.moves
        self.holder = self._window_states()
        self.items: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, str]]] = defaultdict(list)
        self.nearest = [0] * len(self.link)
        for name, sequence in sequences:
            state = 0
            for n, word in enumerate(sequence, 1):
                state = self.go[state * self.width + word]
                if n >= window:
                    self.items[self.holder[state]].add(name)
            if len(sequence) < window:
                self.short[state].append((len(sequence), name))
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]
        self.shortest = min(window, *(len(sequence) for _, sequence in sequences))

    def _state(self, longest: int, link: int, moves: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.link) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """Give the runs of ``to`` that are reached from ``state`` a state of their own."""
        copy = self._state(self.longest[state] + 1, self.link[to], dict(self.moves[to]))
        self.link[to] = copy
        while state >= 0 and self.moves[state].get(word) == to:
            self.moves[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.moves[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.longest[last] + 1, 0, {}), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.link[state]
        if state >= 0:
            to = self.moves[state][word]
            self.link[new] = to if self.longest[to] == self.longest[state] + 1 else self._split(state, word, to)
        return new

    def _window_states(self) -> list[int]:
        """For each state, the state of the last ``window`` words of its runs (0: they are shorter)."""
        holder = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            if self.longest[state] >= self.window:
                above = self.link[state]
                holder[state] = state if self.longest[above] < self.window else holder[above]
        return holder

    def search(self, words: list[int], spans: list[tuple[int, int]], names: set[str], first: int) -> None:
        """Add the hits among ``words`` (numbers of the vocabulary), the first of which is word ``first``."""
        go, link, longest, width, window, nearest = self.go, self.link, self.longest, self.width, self.window, self.nearest
        state = length = 0
        found = set()
        for i, word in enumerate(words, first):
            to = go.get(state * width + word)
            while to is None:
                state = link[state]
                length = longest[state]
                to = go.get(state * width + word)
            state = to
            length += 1
            if length >= window:
                found.add(self.holder[state])
                spans.append((i - length + 1, i + 1))
            near = nearest[state]
            while near:
                for size, name in self.short[near]:
                    if size <= length:
                        names.add(name)
                        spans.append((i - size + 1, i + 1))
                near = nearest[link[near]]
        for holder in found:
            names |= self.items[holder]


class BenchmarkPart:
    """Test items, cut into runs of words, and the automata that find them in texts."""

    def __init__(self, runs: list[tuple[str, np.ndarray]], window: int) -> None:
        self.window, self.limit = window, BLOCK_WORDS
        self.names = [name for name, _ in runs]
        self.edges = np.cumsum([0, *(len(codes) for _, codes in runs)])
        self.codes = np.concatenate([np.empty(0, np.uint64), *(codes for _, codes in runs)])
        self.whole = ItemAutomaton(runs, window) if 0 < len(self.codes) <= self.limit else None
        self.index = {} if self.whole else self._windows()

    def _windows(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By length in words: the codes of all windows in ascending order, and the runs that hold them."""
        size = np.diff(self.edges)
        words = Words(np.repeat(np.arange(len(size), dtype=np.int32), size), self.codes, self.codes, self.codes)
        length, index = np.minimum(size, self.window), {}
        for n in np.unique(length).tolist():
            codes, full = words.ngrams(n)
            at = np.flatnonzero(full & (length[words.text] == n))
            at = at[np.argsort(codes[at])]
            index[n] = codes[at], words.text[at]
        return index

    def automata(self, words: Words) -> Iterator[ItemAutomaton]:
        """Automata that hold at least every run with a window among ``words``."""
        if self.whole:
            yield self.whole
            return
        shared = np.zeros(len(self.names), bool)
        for n, (codes, run) in self.index.items():
            grams, full = words.ngrams(n)
            grams = np.unique(grams[full])
            first = np.searchsorted(codes, grams)
            often = np.searchsorted(codes, grams, "right") - first
            shared[run[np.repeat(first - np.cumsum(often) + often, often) + np.arange(often.sum())]] = True
        held: list[tuple[str, np.ndarray]] = []
        total = 0
        for k in np.flatnonzero(shared).tolist():
            codes = self.codes[self.edges[k] : self.edges[k + 1]]
            if held and total + len(codes) > self.limit:
                yield ItemAutomaton(held, self.window)
                held, total = [], 0
            held.append((self.names[k], codes))
            total += len(codes)
        if held:
            yield ItemAutomaton(held, self.window)


def _benchmark_parts(items: DataFrame, split: Splitter, window: int) -> Iterator[BenchmarkPart]:
    """The items (name and text) in parts of about ``PART_WORDS`` words; a single empty part if there are none.

    Long items are cut into runs that overlap by less than a window, so no window is lost or made up.
    """
    runs: list[tuple[str, np.ndarray]] = []
    total = parts = 0
    for name, text in items.toLocalIterator():
        codes = np.concatenate([split(data, offsets).code for *_, data, offsets in blocks(pa.array([text], pa.string()))])
        for at in range(0, max(len(codes) - window, 0) + 1 if len(codes) else 0, BLOCK_WORDS):
            run = codes[at : at + BLOCK_WORDS + window - 1]
            if runs and total + len(run) > PART_WORDS:
                yield BenchmarkPart(runs, window)
                runs, total, parts = [], 0, parts + 1
            runs.append((name, run))
            total += len(run)
    if runs or not parts:
        yield BenchmarkPart(runs, window)


def _search_words(automaton: ItemAutomaton, words: Words, opening: np.ndarray, spans: list[list[tuple[int, int]]], names: list[set[str]]) -> None:
    """Add the automaton's hits to the spans and names of each text; ``opening`` has the texts' first words."""
    number = np.minimum(np.searchsorted(automaton.vocabulary, words.code), automaton.width - 1)
    known = automaton.vocabulary[number] == words.code
    # Only unbroken stretches of the items' own words can hold a hit.
    breaks = np.concatenate(([True], ~known[1:] | ~known[:-1] | (words.text[1:] != words.text[:-1]), [True]))
    edges = np.flatnonzero(breaks) if len(known) else np.empty(0, np.int64)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a >= automaton.shortest and known[a]:
            text = int(words.text[a])
            automaton.search(number[a:b].tolist(), spans[text], names[text], int(a - opening[text]))


def _united(spans: list[tuple[int, int]]) -> list[list[int]]:
    united: list[list[int]] = []
    for first, end in sorted(spans):
        if united and first <= united[-1][1]:
            united[-1][1] = max(united[-1][1], end)
        else:
            united.append([first, end])
    return united


def _search_texts(part: BenchmarkPart, split: Splitter, texts: pa.Array, earlier: list[dict] | None) -> pa.Array:
    """The ``HITS`` of each text in this part and, where given, in the parts searched earlier."""
    rows = []
    for i, j, data, offsets in blocks(texts):
        words = split(data, offsets)
        opening = np.searchsorted(words.text, np.arange(j - i + 1))
        before = earlier[i:j] if earlier else [{"spans": [], "item_ids": []}] * (j - i)
        spans = [[(s["first_word"], s["first_word"] + s["n_words"]) for s in row["spans"]] for row in before]
        names = [set(row["item_ids"]) for row in before]
        for automaton in part.automata(words):
            _search_words(automaton, words, opening, spans, names)
        for k in range(j - i):
            hits, cleaned = _united(spans[k]), None
            if hits:
                at, kept = offsets[k], []
                for first, end in hits:
                    kept.append(data[at : words.start[opening[k] + first]].tobytes())
                    at = words.end[opening[k] + end - 1]
                cleaned = b"".join([*kept, data[at : offsets[k + 1]].tobytes()]).decode()
            found = [{"first_word": a, "n_words": b - a} for a, b in hits]
            rows.append({"n_words": int(opening[k + 1] - opening[k]), "spans": found, "item_ids": sorted(names[k]), "cleaned": cleaned})
    span = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
    kind = [("n_words", pa.int64()), ("spans", pa.list_(span)), ("item_ids", pa.list_(pa.string())), ("cleaned", pa.string())]
    return pa.array(rows, pa.struct(kind))


def _searched(part: BenchmarkPart, split: Splitter):
    """A function of a text column and, after the first part, of the hits found so far."""

    @F.arrow_udf(HITS)
    def hits(texts: pa.Array, *earlier: pa.Array) -> pa.Array:
        return _search_texts(part, split, texts, earlier[0].to_pylist() if earlier else None)

    # Spark repeats a deterministic function in each filter on its result. Every text is to be searched
    # once, by one Python worker for each task.
    return hits.asNondeterministic()


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, column: str, text: str = "text", window: int = WINDOW, item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``docs`` with a struct ``column``: what each text shares with the test items.

    Words are runs of letters and digits, with A-Z read as a-z. ``spans`` are the united runs of
    words that lie in a window of an item, ``item_ids`` the items (sorted as strings) and
    ``cleaned`` the text without those spans, or NULL where there are none. Items without a word
    are ignored; a missing item id reads as an empty name. A NULL text has no words.
    """
    split = Splitter(PUNCTUATION, fold_case=True)
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(item_text))
    for n, part in enumerate(_benchmark_parts(items, split, window)):
        # Each pass is written before the next, so a task holds one part at a time.
        docs, given = (pinned(docs), [text, column]) if n else (docs, [text])
        docs = docs.withColumn(column, _searched(part, split)(*given))
    return docs


def hit_words(hits: Column) -> Column:
    """Number of words in the spans of ``with_benchmark_hits``."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda total, span: total + span["n_words"])


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without the passages of test items: they are cut from the texts.

    A document of which they cover more than ``max_coverage`` goes as a whole. All other rows and
    all columns stay as they are.
    """
    found = unused_name(docs, "_benchmark_hits")
    searched = with_benchmark_hits(docs, benchmark, found, text)
    kept = searched.where(hit_words(F.col(found)) <= max_coverage * F.col(found)["n_words"])
    return kept.withColumn(text, F.coalesce(F.col(found)["cleaned"], F.col(text))).select(*docs.columns)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, those it shares with test items, and a digest of the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"), "hits")
    return found.select(
        "doc_id",
        F.col("hits")["n_words"].alias("n_words"),
        hit_words(F.col("hits")).alias("n_hit"),
        F.size(F.col("hits")["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.col("hits")["item_ids"], ","), 256).alias("items_sha256"),
        (F.size(F.col("hits")["spans"]) > 0).alias("contaminated"),
    )
