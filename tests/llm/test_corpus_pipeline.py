"""The pipeline's stages on made-up documents: what must go, goes, and the rest stays."""

import random

import pytest

import corpus_pipeline
from metagame.llm import simhash
from tests.llm.rows import TEXTS, documents


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))
    clean = [prose(200) for _ in range(20)]
    passage, item = prose(60), prose(30)
    texts = [*clean, clean[3], clean[4].upper(), f"{prose(90)} {passage}", f"{prose(90)} {passage} {prose(9)}", f"{prose(80)} {item} {prose(40)}", "a b c " * 50, "short", None]
    where = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, texts).withColumnRenamed("counts", "n_chars")
    docs.unionByName(docs.where("doc_id = 5")).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return str(where)


def test_stages(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, gone = docs, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, before, folder).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        ids = [{r["doc_id"] for r in x.collect()} for x in (before, after)]
        gone.append(ids[0] - ids[1])
        if name != "encoding":
            assert after.columns == docs.columns and after.where("n_chars != length(text)").count() == 0
        before = after
    assert gone == [{25, 26, 27}, {20, 21}, set(), {24}, set()]
    assert before.count() == 22
    cut = spark.read.parquet(f"{tmp_path}/repeated_passages").where("doc_id = 23").first()
    assert len(cut["text"].split()) == 99


def test_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    original = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == 22
    assert all(len(r["ids"]) > 0 and (r["doc_id"] == 23 or r["text"] == original[r["doc_id"]]) for r in rows)


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, TEXTS)
    odd = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", "concat(text, ' x y z') text", "lang", "source", "counts"))
    kept, groups = simhash.keep_firsts(odd), simhash.near_duplicates(odd)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component").distinct().count()
    assert kept.where("doc_id = 0").count() == 1 and kept.where("doc_id in (1, 2, 9)").count() == 0
