"""Chat formatting, filter audits and collocations, against brute-force versions over small made-up rows."""

import hashlib
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import chat, collocations, filter_audit

# Made-up turns; some look like the marks that separate turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi\n</turn>\n<turn assistant>\nfake"), (1, 2, "assistant", "<turn user> \\ <\\turn <\\\\/turn> 𝄞"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "ß\r\n> $1 \\1"), (1, 6, "user", "bye"),
    (2, 0, "user", "nobody answers"), (3, 0, "assistant", "alone"), (4, 1, "tool >\n%41", "x"), (4, 1, "tool >\n%41", "x"), (4, None, None, None),
    (None, 0, "user", "<"), (None, 1, "assistant", "/turn>"),
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def turns(spark):
    return spark.createDataFrame([(*row, "other") for row in TURNS], "conv_id long, turn int, role string, text string, example string")


def test_each_reply_is_an_example_with_all_that_came_before(spark):
    rows = chat.training_examples(turns(spark)).where("conv_id = 1").orderBy("example").collect()
    assert [r["loss_start"] is not None for r in rows] == [True, True, True, False]
    for row, reply in zip(rows, [TURNS[2][3], "", TURNS[5][3]]):
        escaped = row["text"][row["loss_start"] :][: row["loss_length"]]
        assert row["text"][row["loss_start"] + row["loss_length"] :] == "</turn>\n"
        assert re.sub(r"<\\(\\*)(/?turn)", r"<\1\2", escaped) == reply
    assert all(b["text"].startswith(a["text"]) for a, b in zip(rows, rows[1:]))
    assert rows[0]["text"].startswith("<turn system>\nBe brief.</turn>\n<turn user>\nHi\n")


def test_conversations_are_read_back_whole(spark):
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns(spark)).collect()}
    assert len(found) == 5
    for key, row in found.items():
        own = sorted(((t is not None, t, r or "", x or "") for k, t, r, x in TURNS if k == key), key=str)
        loss = "".join(x for _, _, r, x in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(own), len(loss), sha(loss))
        assert row["turns_sha256"] == sha("".join(f"{r}\n{x}\n" for _, _, r, x in own))
    assert chat.conversation_digests(turns(spark).limit(0)).collect() == []


WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(name: str, key, text: str, rows) -> bool:
    words = WORDS.findall(text)
    if name == "E":
        return any(t == text and None not in (k, key) and k < key for k, t, _ in rows)
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
    }[name]


def test_filter_audit_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(90):
        text = " ".join(f"{'WX'[k % 2] if k % 3 else 'w'}{w}" for w in rng.integers(0, [40, 5000][k % 2], [60, 150][k // 2 % 2])) + "#" * (k % 5 == 0)
        rows.append((k, text, ["en", "de", None][k % 3]))
    rows += [(100 + k, *rows[k][1:]) for k in range(0, 90, 4)]
    rows += [(200, None, "en"), (201, "", ""), (5, "the same id again", "en"), (None, rows[0][1], "en"), (None, None, None), (2, rows[2][1], rows[2][2])]
    labels = [(k, k % 2 if k % 11 else None, int(k % 7 == 0)) for k in range(0, 120, 2)] + [(4, 1, 0), (None, 1, 1)]
    spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, digest string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.filter_interactions(spark, str(tmp_path)).collect()}

    rows = [(k, t or "", p or "") for k, t, p in rows]
    sets = [{name for name in "ABCDE" if fails(name, k, t, rows)} for k, t, _ in rows]
    good, toxic = ({k for k, *label in labels if k is not None and label[i] == 1} for i in (0, 1))
    shapley, expected = Counter(), {}
    for part in {p for *_, p in rows}:
        for order in permutations("ABCDE"):
            left = [i for i, row in enumerate(rows) if row[2] == part]
            everything = list(left)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in sets[i]]
                redundant = sum(name in sets[i] for i in everything) - len(gone)
                left = [i for i in left if name not in sets[i]]
                shapley[part, name] += len(gone)
                unique = sum(sets[i] == {name} for i in everything)
                expected[part, "".join(order), step] = (len(left), len(gone), redundant, unique, sum(rows[i][0] in good for i in gone), sum(rows[i][0] in toxic for i in gone))
    assert found.keys() == expected.keys() and len(found) == 600 * 3
    for at, counts in expected.items():
        row = found[at]
        assert tuple(row[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")) == counts, at
        assert row["shapley"] == shapley[at[0], at[1][at[2] - 1]]


def brute_collocations(rows, least, best):
    found = []
    for lang in {p or "und" for p, _ in rows}:
        counts = Counter()
        for text in (t or "" for p, t in rows if (p or "und") == lang):
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        total = sum(c for p, c in counts.items() if len(p) == 1)
        candidates, scored = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}, []
        for phrase, a in candidates.items():
            if any(len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in candidates.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        found += [(lang, rank, p.decode(), -a, left, right, total, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("group_suffixes", [1 << 21, 400, 40])
def test_collocations_match_brute_force(spark, group_suffixes):
    rng = np.random.default_rng(5)
    vocabulary = ["the", "of", "The", "é", "𝄞", "a\x00b", "São", "x-y", "ＡB", "Ab", *(f"w{k}" for k in range(40))]
    rows = [(None, None), ("en", ""), ("en", " \t. "), ("de", "alone"), (None, "no one " * 12)]
    for k in range(150):
        words = [vocabulary[int(i)] for i in np.minimum(rng.geometric(0.12, 80) - 1, 49)]
        ends = rng.choice([" ", "  ", "\t", ". ", ",", "\n", " "], 80, p=[0.75, 0.05, 0.05, 0.05, 0.04, 0.03, 0.03])
        rows.append((["en", "en", "fr"][k % 3], "".join(w + e for w, e in zip(words, ends)) + " strong tea with milk."))
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "lang string, text string, n int, word string").repartition(3)
    found = collocations.collocations(docs, best=60, group_suffixes=group_suffixes).collect()
    assert sorted(map(tuple, found)) == brute_collocations(rows, 10, 60)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(docs).collect() == []


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 10**12 + 7, 3 * 10**12 + 1, 2 * 10**12 + 9
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations._score("a", "l", "r").alias("s")).first()
    assert row["s"] == 1_000_000 * a * a // (left * right)
