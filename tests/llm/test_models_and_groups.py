"""Near duplicates, shards, URL rules, token ids, models and the pipeline."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from lodestar.llm import queries
from lodestar.llm.piece_codec import PieceTable, code_rows, model_path
from lodestar.llm.quality_model import FactorMachine
from lodestar.llm.sharding import packed, read_map, rebalance, rebalanced, sharded
from lodestar.llm.toxicity import TOXIC, fit_severity, with_severity
from lodestar.llm.url_rules import judged_urls
from lodestar.operators.sinks import latest_version
from lodestar.session import fresh_path
from pyspark.sql import functions as F


def test_growing_moves_slots_to_the_new_shard_only(spark):
    loads = spark.range(500).select(F.col("id").cast("int").alias("virtual_slot"), F.lit(1).alias("n_rows"),
                                    (100 + F.col("id") % 13).alias("bytes"))
    before = packed(loads, 5)
    after = rebalanced(before, loads, 6)
    moved = before.withColumnRenamed("shard", "old").join(after, "virtual_slot").filter("old != shard").toPandas()
    assert after.count() == 500 and (moved["shard"] == 5).mean() > 0.9 and len(moved) < 130
    spread = after.join(loads, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("b")).toPandas()["b"]
    assert len(spread) == 6 and spread.max() < 1.05 * spread.mean()


def test_later_batches_join_the_shards_of_the_stored_map(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    path = fresh_path(spark, "stored-map")

    def place(part, shards=5):
        return {r.virtual_slot: r.shard for r in sharded(part, shards, slots=512, map_path=path).collect()}
    first = place(docs.filter("doc_id < 300"))
    second = place(docs.filter("doc_id >= 300"))
    assert len(second) > len(first) and all(second.get(slot, shard) == shard for slot, shard in first.items())
    assert place(docs.filter("doc_id < 300")) == first and latest_version(spark, path) == 2
    edited = {r.virtual_slot: r.shard for r in rebalance(docs, path, 6, slots=512).collect()}
    assert place(docs, 6) == edited and set(edited.values()) == set(range(6))
    assert {r.virtual_slot: r.shard for r in read_map(spark, path, 1).collect()} == first


def test_long_urls_and_shared_words_are_mined(spark):
    """Twelve unwanted pages share 40 path parts, each of which fine pages have too; the
    pair a and b is unwanted, while each of them alone is mostly fine."""
    parts = [f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    bad = ["http://h.x/" + "/".join(parts)] * 12 + ["http://h.x/a/b"] * 15
    fine = [f"http://h.x/{p}" for p in parts * 15] + ["http://h.x/a/c", "http://h.x/b/c"] * 20 + ["http://h.x/a/b"] * 5
    urls = bad + fine + ["http://h.x/b/z/a", "http://h.x/b/z", "http://h.x/new/" + "/".join(reversed(parts))]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= len(bad)), 0) for i in range(len(bad) + len(fine))], "doc_id long, quality int, toxic int")
    found = judged_urls(pages, labels, {}).filter("verdict = 'block'").collect()
    n = len(urls)
    assert {r.page_id for r in found} == {*range(27), *range(n - 8, n - 3), n - 3, n - 1}
    assert {round(r.confidence, 6) for r in found} == {1.0, 0.75}


def test_url_rules_need_no_more_pages_in_a_large_table(spark):
    pages = spark.range(12000).selectExpr("id page_id", "if(id < 15, 'http://spam.host/', 'http://fine.host/') || id url")
    labels = spark.range(12000).selectExpr("id doc_id", "int(id >= 15) quality", "0 toxic")
    blocked = judged_urls(pages, labels, {}).filter("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.collect()) == list(range(15))


@pytest.fixture(scope="module")
def pieces():
    return PieceTable.load(model_path(None))


def test_viterbi_finds_the_best_split():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.5, "ba": -3.0, "aba": -6.1, "bb": -3.25, "abab": -6.6}
    table = PieceTable([(p, s, k) for k, (p, s) in enumerate(scores.items())], 100, [], merges=False)

    def best(word):
        return max((best(word[:-n])[0] + scores[word[-n:]], best(word[:-n])[1] + [word[-n:]])
                   for n in range(1, len(word) + 1) if word[-n:] in scores) if word else (0.0, [])
    words = ["".join("ab"[k >> i & 1] for i in range(7)) for k in range(128)]
    for word, ends in zip(words, table.viterbi(code_rows(words, 7))):
        cuts = [0, *(np.flatnonzero(ends) + 1).tolist()]
        assert np.isclose(sum(scores[word[a:b]] for a, b in zip(cuts, cuts[1:])), best(word)[0])


def test_factor_machine_equals_all_pairs():
    dice = np.random.default_rng(1)
    machine = FactorMachine(0.3, dice.normal(size=9), dice.normal(size=(9, 8)) / 3)
    at, x = np.array([1, 4, 5, 8]), np.array([0.5, 1.0, -0.2, 0.7])
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * x[i] * x[j] for i in range(4) for j in range(i))
    total = 0.3 + machine.weights[at] @ x + pairs
    assert np.isclose(machine.score(at, x), 1 / (1 + np.exp(-total)))


def test_models_on_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    quality = queries.quality_scores(spark, data_dir).join(labels, "doc_id").filter("held_out").toPandas()
    assert (quality["predicted"] == quality["quality"]).mean() > 0.95
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_severity(docs, labels.filter(~part))
    rest = with_severity(docs, model).join(labels.filter(part), "doc_id").toPandas()
    assert ((rest["severity"] >= TOXIC) == (rest["toxic"] == 1)).mean() > 0.97


def test_toxic_documents_are_caught(spark):
    """Most toxic documents are found, and few others, once there are labels to learn from."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rest = with_severity(docs, fit_severity(docs, labels.filter(~part))).join(labels.filter(part), "doc_id").toPandas()
    caught = rest["severity"] >= TOXIC
    assert caught[rest["toxic"] == 1].mean() > 0.9 and caught[rest["toxic"] == 0].mean() < 0.01


def test_pipeline_keeps_clean_documents(spark):
    import corpus_pipeline
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns, name
    done = corpus_pipeline.run(spark, data_dir)
    assert 120 < done.count() <= 200 and done.filter("size(token_ids) = 0").count() == 0
