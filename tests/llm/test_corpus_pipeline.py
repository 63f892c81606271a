"""Every stage of the corpus pipeline on documents with odd rows among them."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logscope.tables import read_table

# Made up for the test; not a real key.
KEY = "AKIA" + "Q7" * 8


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """The table's documents, and added ones: a null, an empty and a null-keyed text, a repeated row and a secret."""
    table = read_table(spark, sf001, "documents")
    one = table.filter("text is not null").orderBy("doc_id").limit(1)
    added = [
        one.withColumn("doc_id", F.lit(key).cast(table.schema["doc_id"].dataType)).withColumn("text", text.cast("string"))
        for key, text in [
            (900_001, F.lit(None)), (900_002, F.lit("")), (None, F.lit("a text without a key")),
            (900_003, F.lit("one row that comes twice")), (900_003, F.lit("one row that comes twice")),
            (900_004, F.lit(f"the key is {KEY} and no other")),
        ]
    ]
    for rows in added:
        table = table.unionByName(rows)
    return table.cache()


def kept(frame):
    return [r.doc_id for r in frame.select("doc_id").collect()]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_odd_rows_stay_and_no_rows_give_no_rows(spark, sf001, docs, name, stage):
    out = stage(spark, docs, sf001)
    ids = kept(out)
    assert {900_001, 900_002, 900_003, 900_004, None} <= set(ids) and ids.count(900_003) == 2
    if name != corpus_pipeline.STAGES[-1][0]:
        assert out.columns == docs.columns
    assert stage(spark, docs.limit(0), sf001).collect() == []


def test_toxic_documents_go_and_others_stay(spark, tmp_path):
    # Made-up words and insults.
    pick, insults = random.Random(5), ["grobian", "nitwit", "twerp", "oaf"]
    prose = lambda: " ".join(f"word{pick.randrange(300)}" for _ in range(50))
    rows = [(i, f"{prose()} {' '.join(insults)}" if i % 4 == 0 else prose()) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(500)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    held_out = [i for i in kept(corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))) if i >= 500]
    assert held_out and sorted(held_out) == [i for i in range(500, 800) if i % 4]


def test_one_of_each_group_of_copies_stays(spark, sf001, docs):
    copy = docs.filter("length(text) > 300").orderBy("doc_id").limit(1)
    first = copy.first().doc_id
    more = docs.unionByName(copy.withColumn("doc_id", F.lit(900_010).cast(docs.schema["doc_id"].dataType)))
    ids = set(kept(corpus_pipeline.drop_similar(spark, more, sf001)))
    assert first in ids and 900_010 not in ids


def test_documents_with_benchmark_items_go(spark, sf001, docs):
    item = read_table(spark, sf001, "benchmark").orderBy("item_id").first().text
    leak = docs.filter("doc_id = 900004").withColumn("text", F.concat(F.lit("some words before "), F.lit(item), F.lit(" and after")))
    more = docs.filter("doc_id != 900004").unionByName(leak)
    assert 900_004 not in kept(corpus_pipeline.drop_benchmark_leaks(spark, more, sf001))


def test_secrets_are_masked_and_characters_counted(spark, sf001, docs):
    rows = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, sf001).filter("doc_id > 900000").collect()}
    assert KEY not in rows[900_004].text and rows[900_004].text.startswith("the key is ")
    assert rows[900_004].n_chars == len(rows[900_004].text)
    assert rows[900_001].text is None or rows[900_001].text == ""


def test_token_ids_are_counted(spark, sf001, docs):
    rows = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, sf001).filter("doc_id > 900000").collect()}
    assert rows[900_001].n_tokens == rows[900_002].n_tokens == 0
    assert len(rows[900_004].ids) == 4 * rows[900_004].n_tokens > 0
