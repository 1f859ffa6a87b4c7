"""Every text operator and pipeline stage on tables with missing values, repeated rows and keys, and clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import decontamination, licenses, lm_scoring, minhash, packing, repetition, sharding, surrogates, toxicity, url_filter

BIG = 2**60 + 1
LONG = " ".join(f"w{k * k % 9973}" for k in range(400))
# The phone number is made up for the test.
PHONE = "Call +1 (702) 555-0742 now"
DOCS = [
    (1, LONG), (1, LONG), (1, "another text under the same id"), (2, LONG), (2, "clean words of its own"), (None, LONG), (None, None),
    (None, "no id"), (BIG, None), (BIG, ""), (BIG + 2, PHONE), (BIG + 2, PHONE), (9, "x " * 100_000),
]
#: Names that the operators use for columns of their own.
CLASHING = "id row _row name first found _surrogates bands digest entity shard slot toxic target n_words".split()

OPERATORS = {
    "near copies": minhash.near_duplicate_classes, "benchmark": decontamination.benchmark_contamination, "shards": sharding.document_shards,
    "repetition": repetition.repetition_quality, "target": lm_scoring.document_target_scores, "toxicity": toxicity.toxicity_scores,
    "personal data": surrogates.documents_without_personal_data,
}
OTHERS = {"licenses": licenses.document_licenses, "sequences": packing.document_sequences, "pages": url_filter.page_verdicts}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    rows = [(key, text, None, None, None, *[f"{c} {k}" for c in CLASHING]) for k, (key, text) in enumerate(DOCS)]
    more = ", ".join(f"`{c}` string" for c in CLASHING)
    tables = {
        "documents": spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {more}"),
        "benchmark": spark.createDataFrame([(None, "a b c"), (1, None), (1, "clean words of"), (1, "clean words of")], "item_id int, text string"),
        "labels": spark.createDataFrame([(1, None, 1), (1, 1, 0), (None, 1, 1), (2, 0, None)], "doc_id long, quality int, toxic int"),
        "pages": spark.createDataFrame([(None, None, None), (1, "http://a.org/x", None), (1, "http://a.org/x", None)], "page_id long, url string, html string"),
    }
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, table in tables.items():
        table.write.parquet(f"{full}/{name}.parquet")
        table.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_has_a_result_under_its_own_key(spark, folders, name):
    found = [r["doc_id"] for r in OPERATORS[name](spark, folders[0]).collect()]
    assert sorted(found, key=str) == sorted((key for key, _ in DOCS), key=str)


@pytest.mark.parametrize("name", OPERATORS | OTHERS)
def test_empty_tables_give_empty_results(spark, folders, name):
    assert (OPERATORS | OTHERS)[name](spark, folders[1]).collect() == []


def test_stages_take_empty_tables(spark, folders):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{folders[1]}/documents.parquet"), folders[1]).collect() == []


def test_stages_keep_clean_rows_and_every_column(spark, folders):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    kept = {name: stage(spark, docs, folders[0]) for name, stage in corpus_pipeline.STAGES[:4]}
    assert all(frame.columns == docs.columns for frame in kept.values())
    assert kept["toxicity"].count() == kept["personal_data"].count() == len(DOCS)
    # Of the copies one stays, also where rows repeat; other texts under the id of a copy are no copies.
    texts = sorted((r["text"] for r in kept["near_duplicates"].select("text").collect()), key=str)
    assert texts == sorted([LONG, DOCS[2][1], DOCS[4][1], None, None, "no id", "", PHONE, DOCS[-1][1]], key=str)
    assert kept["decontamination"].where(F.col("text").contains("clean words of")).count() == 0
    changed = kept["personal_data"].where(F.col("text").startswith("Call")).select("text", "_row", "_surrogates").collect()
    assert len({r["text"] for r in changed}) == 1 and changed[0]["text"] != PHONE
    assert {(r["_row"], r["_surrogates"]) for r in changed} == {(f"_row {k}", f"_surrogates {k}") for k in (10, 11)}


def test_sequences_and_pages_with_repeated_keys(spark, folders):
    pieces = packing.document_sequences(spark, folders[0]).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    verdicts = [(r["page_id"], r["host"], r["verdict"]) for r in url_filter.page_verdicts(spark, folders[0]).collect()]
    assert sorted(verdicts, key=str) == [(1, "a.org", "allow"), (1, "a.org", "allow"), (None, "", "allow")]
