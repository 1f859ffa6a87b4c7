"""Packing of tokenized documents into training sequences by vector best-fit.

A piece takes tokens, a place among the sequence's documents, and attention cost (its length
squared). Longest pieces go first, each into the open sequence that it leaves the smallest
weighted residual norm, among those where every capacity holds.

Pieces of one length are interchangeable, so the driver packs a histogram of lengths, with whole
runs of equal sequences at a time. That takes a few thousand steps for any number of documents
and packs the corpus as one, without losses at the borders of partitions. Executors then look up
each piece's place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from martkit.llm.graph import pinned
from martkit.llm.numbering import numbered
from martkit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_OF_DOCUMENT = 0
#: Strings that the vocabulary holds as one token besides its ranked ones.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How much each residual (tokens, documents, attention cost) counts in the norm.
WEIGHTS = (1.0, 1e-4, 1e-4)
#: How a text is cut into pieces for the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(ranks_path: str) -> dict[bytes, int]:
    """Byte-level tokens and their ranks, from a file with one of them a line."""
    with open(ranks_path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def token_pieces(
    docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", most: int = SEQUENCE_TOKENS, id_type: str = "<u4"
) -> DataFrame:
    """``(key, piece, start, length, ids)``: the tokens of every row in pieces of at most ``most``.

    ``ids`` are packed numbers of ``id_type``, the last of a document being ``END_OF_DOCUMENT``.
    Only the first piece of a longer document can be shorter than ``most``. A NULL text counts as
    empty.
    """

    def cut(batches):
        import tiktoken

        encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                rows: list[tuple[int, int, int, int, bytes]] = []
                for row, value in enumerate(part.column(1)):
                    ids = np.array([*encoding.encode(value.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], id_type)
                    edges = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                    rows += [(row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))] or [(row, 0, 0, len(ids), ids.tobytes())]
                of, piece, start, length, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    [key, "piece", "start", "length", "ids"],
                )

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary")


@F.arrow_udf(BinaryType())
def widened(ids: pa.Array) -> pa.Array:
    """Packed 16-bit numbers as packed 32-bit numbers."""
    return pa.array([np.frombuffer(x.as_buffer(), "<u2").astype("<u4").tobytes() for x in ids], pa.binary())


def pack_lengths(counts: dict[int, int], tokens: int, documents: int, attention: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length, longest first.

    Each ``(length, first, n, sequence, offset)`` puts the pieces numbered from ``first`` on into
    ``n`` sequences from ``sequence`` on, one in each, behind ``offset`` tokens.
    """
    capacity = np.array([tokens, documents, attention], float)
    weights = np.array(WEIGHTS)
    left, first_sequence, size = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        demand, done = np.array([length, 1.0, float(length) ** 2]), 0
        if (demand > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds what a sequence can hold")
        while done < counts[length]:
            fits = np.flatnonzero((left >= demand).all(axis=1))
            if len(fits):
                norm = ((((left[fits] - demand) / capacity) ** 2) * weights).sum(axis=1)
                k = fits[np.argmin(norm)]
                n = int(min(size[k], counts[length] - done))
                sequence, residual = int(first_sequence[k]), left[k]
                first_sequence[k] += n
                size[k] -= n
                if size[k] == 0:
                    left, first_sequence, size = (np.delete(x, k, axis=0) for x in (left, first_sequence, size))
            else:
                # New sequences, as many as the remaining pieces of this length fill together.
                each = int(min(tokens // length, documents, attention // length**2))
                n = -(-(counts[length] - done) // each)
                sequence, residual, sequences = sequences, capacity, sequences + n
            places.append((length, done, n, sequence, int(tokens - residual[0])))
            done += n
            rest = residual - demand
            if (rest >= 1).all():
                left, first_sequence, size = np.vstack([left, rest]), np.append(first_sequence, sequence), np.append(size, n)
    return places


def pack_pieces(
    pieces: DataFrame, order: list[str], tokens: int = SEQUENCE_TOKENS, documents: int | None = None, attention: int | None = None
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    ``pieces`` has ``length`` and must be pinned; ``order`` names columns that are unique together.
    Without limits of their own, documents and attention cost are bounded by the tokens alone.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = pack_lengths(counts, tokens, documents or tokens, attention or tokens**2)
    # An Arrow table becomes rows of the plan, which need no Python workers to be read.
    columns = np.array(places, np.int64).reshape(-1, 5).T
    table = pieces.sparkSession.createDataFrame(pa.table([*map(pa.array, columns)], ["length", "first", "n", "sequence", "offset"]))
    ranked = numbered(pieces, ["length"], order, "_number")
    # The table has at most a few rows for each possible length.
    found = ranked.join(F.broadcast(table), "length").where("_number >= first AND _number < first + n")
    return found.select(*pieces.columns, (F.col("sequence") + F.col("_number") - F.col("first")).alias("sequence_id"), "offset")


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their tokens (``ids``, as in ``token_pieces``) and their places in sequences."""
    ranks = read_ranks(ranks_path or default_ranks_path())
    # Tokens are written twice on their way, in 16 bits each where the vocabulary fits in them.
    narrow = max(*ranks.values(), *SPECIAL_TOKENS.values()) < 1 << 16
    # Keys may repeat or be missing, so each piece gets a number to find its tokens by.
    pieces = pinned(token_pieces(docs, ranks, id_type="<u2" if narrow else "<u4").withColumn("_piece", F.monotonically_increasing_id()))
    # Only lengths and numbers are sorted and placed.
    places = pack_pieces(pinned(pieces.select("_piece", "length")), ["_piece"])
    packed = pieces.join(places.drop("length"), "_piece").drop("_piece")
    return packed.withColumn("ids", widened("ids")) if narrow else packed


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens, with a checksum of their tokens."""
    packed = packed_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
