"""The stages of the corpus pipeline, each on its own over made-up documents."""

import corpus_pipeline as P
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import rentscope
from rentscope.llm import grouping, store, token_counts

# The page readers make Spark ship the library with its tasks; the operators must work that way too.
cloudpickle.register_pickle_by_value(rentscope)

ITEM = " ".join(f"question{i}" for i in range(20))
PASSAGE = " ".join(f"p{i}" for i in range(60))
OWN = [" ".join(f"d{k}w{i}" for i in range(80)) for k in range(8)]
# Extra columns bear the names that the operators give their own results.
COLUMNS = "doc_id bigint, text string, fingerprint string, component_id int, n_words int, n_removed int, toxicity string, n_chars bigint"
ROWS = [
    (1, OWN[0]),
    (2, OWN[0]),  # copy of 1
    (3, f"{OWN[1]} {PASSAGE}"),
    (4, f"{PASSAGE} {OWN[2]}"),
    (5, PASSAGE),  # nothing of its own
    (6, f"{OWN[3]} {ITEM} {OWN[4]}"),
    (7, None),
    (8, ""),
    (None, OWN[5]),
]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t, "own", 1, 2, 3, "own", len(t or "")) for i, t in ROWS], COLUMNS)


@pytest.fixture()
def tables(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, "d0w1")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 0, 0) for i in range(1, 9)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def kept(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r.fingerprint == r.toxicity == "own" and (r.component_id, r.n_words, r.n_removed) == (1, 2, 3) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_near_copies(spark, docs, tables):
    # Texts without words are copies of each other too.
    assert set(kept(P.drop_near_copies(spark, docs, tables), docs)) == {1, 3, 4, 5, 6, 7, None}


def test_repeated_passages(spark, docs, tables):
    texts = kept(P.drop_repeated_passages(spark, docs, tables), docs)
    assert set(texts) == {1, 3, 4, 6, 7, 8, None}
    assert texts[4] == OWN[2] and texts[3] == f"{OWN[1]} {PASSAGE}" and texts[7] is None


def test_benchmark_leaks(spark, docs, tables):
    assert set(kept(P.drop_benchmark_leaks(spark, docs, tables), docs)) == {1, 2, 3, 4, 5, 7, 8, None}


def test_toxicity_without_toxic_examples(spark, docs, tables):
    assert len(kept(P.drop_toxic(spark, docs, tables), docs)) == len(ROWS)


def test_every_stage_takes_an_empty_table(spark, docs, tables):
    for _, stage in P.STAGES:
        assert stage(spark, docs.limit(0), tables).collect() == []


def test_packing_takes_everything_that_is_left(spark, docs, tables):
    pieces = P.pack(spark, docs, tables).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert len(pieces) == len(ROWS) and all(r.n == r["all"] for r in pieces)


def test_a_hot_key_is_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "PARTS", 20)
    rows = spark.range(1000).select(F.when(F.col("id") < 600, 7).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    known = spark.range(990).select(F.col("id").alias("k"), (-F.col("id")).alias("w"))
    counts = store.kept(rows.groupBy("k").agg(F.count("*").alias("n")), "counts")
    joined = grouping.join_hot(rows, known, "k", counts)
    assert sorted((r.v, r.w) for r in joined.collect()) == sorted((v, -7 if v < 600 else -v) for v in range(990))
    assert grouping.join_hot(rows.limit(0), known, "k", counts.limit(0)).count() == 0


def test_flat_files_name_their_documents(spark, docs, tokenizer, tmp_path):
    names = token_counts.write(docs.repartition(3), str(tmp_path / "flat"), tokenizer, 49407)
    found = {r.doc_id: r.n_tokens for r in token_counts.per_document(names, str(tmp_path / "flat"), 49407).collect()}
    assert len(found) == len(ROWS) and found[7] == found[8] == 1 and found[1] == found[2] > 80
