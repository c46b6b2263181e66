"""Every stage of the corpus pipeline on odd rows.  Insults, credentials and texts are made up."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _rejected string, _toxicity string, _live string, _id string"
LEAK = "the quick river turns below seven green hills before winter comes and every mill stands still until spring"
TOKEN = "Xq7Lm2Zp9Rt4Vb8Nc3Ws"
TEXTS = {1: None, 2: "", 3: "you are a stupid idiot and a worthless moron", 4: "a calm text about gardens and trees in the sun",
         5: "a calm text about gardens and trees in the sun", 6: f"before {LEAK} after", 7: f"the key is {TOKEN} and stays private here",
         8: "long " * 30_000, 9: "password = hunter22 opens it"}


@pytest.fixture()
def root(spark, scratch_dir):
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", 1, "a", "b", "c", "d") for i, t in TEXTS.items()], SCHEMA)
    docs.unionByName(docs.filter("doc_id = 4")).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(3, 1), (4, 0), (5, None)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_on_odd_and_empty_tables(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    gone = {"toxicity": {3}, "near_duplicates": {2, 5}, "benchmark_decontamination": {6}, "secrets": set(), "packing": set()}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, root)
        rows = out.collect()
        assert set(TEXTS) - {r["doc_id"] for r in rows} == gone[name], name
        if name != "packing":
            assert out.columns == docs.columns and sum(r["doc_id"] == 4 for r in rows) == 2
            assert all(r["_toxicity"] == "b" and r["_live"] == "c" for r in rows)
        if name == "secrets":
            texts = {r["doc_id"]: r["text"] for r in rows}
            assert texts[7] == "the key is [SECRET] and stays private here" and texts[9] == "password = [SECRET] opens it"
            assert all(texts[i] == TEXTS[i] for i in TEXTS if i not in (7, 9))
        assert stage(spark, docs.filter("doc_id < 0"), root).count() == 0


def test_run_chains_all_stages(spark, root):
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").distinct().collect()} == {1, 4, 7, 8, 9}


def test_rejected_ids_are_not_broadcast(spark, root, capsys):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_leaked_benchmarks):
        stage(spark, docs, root).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_without_an_id_stay(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    nameless = docs.filter("doc_id = 6").selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    kept = corpus_pipeline.drop_leaked_benchmarks(spark, docs.unionByName(nameless), root)
    assert {r["doc_id"] for r in kept.select("doc_id").collect()} == {None, *TEXTS} - {6}
