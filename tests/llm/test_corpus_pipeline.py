"""The pipeline from documents to packed sequences: what each stage keeps of the rows it was given."""

import os
from collections import Counter

import pytest
from plain_links import classes
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import quality
from staylens.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """The rows that entered each stage by its name, and the packed pieces."""
    given = {}

    def watched(name, stage):
        def apply(spark, docs, root):
            given[name] = docs
            return stage(spark, docs, root)
        return name, apply

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
        packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    return {name: {r.doc_id: r for r in docs.collect()} for name, docs in given.items()}, packed


def test_stages_only_remove_documents(spark, data_dir, stages):
    tables = list(stages[0].values())
    assert list(tables[0].values()) == read_table(spark, os.path.join(data_dir, "sf0.001"), "documents").collect()
    for before, after in zip(tables, tables[1:]):
        assert after and after.items() <= before.items()


def test_good_documents_are_told_from_bad_ones_by_other_labels(spark, data_dir):
    """Learns from every second label and judges the documents of the others."""
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    labelled = docs.join(labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")), "doc_id")
    judged = quality.judge(docs, labelled.filter("doc_id % 2 = 0")).join(labelled.filter("doc_id % 2 = 1").select("doc_id", "good"), "doc_id")
    kept = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept[True] >= 0.9 and kept[False] <= 0.1, kept


def test_documents_in_known_languages_stay(stages):
    removed = stages[0]["language"].keys() - stages[0]["near duplicates"].keys()
    assert all(not any(c.isalpha() for c in stages[0]["language"][k].text or "") for k in removed)


def test_one_document_stays_of_each_class(stages):
    before, after = stages[0]["near duplicates"], stages[0]["decontamination"]
    links = classes([(k, r.text) for k, r in before.items()])
    assert after.keys() == {least for _, least in links.values()}


def test_documents_with_benchmark_text_go(spark, data_dir, stages):
    def plain(text):
        return " ".join("".join(c if c.isalnum() else " " for c in (text or "").lower()).split())

    items = [plain(r.text) for r in read_table(spark, os.path.join(data_dir, "sf0.001"), "benchmark").collect()]
    before, after = stages[0]["decontamination"], stages[0]["packing"]
    leaks = {k for k, r in before.items() if any(item and item in plain(r.text) for item in items)}
    assert leaks and not leaks & after.keys()


def test_every_remaining_document_is_packed_whole(stages):
    packed = stages[1].select("doc_id", "length", "doc_tokens", F.size("ids").alias("ids")).collect()
    tokens = Counter()
    for r in packed:
        assert r.ids == r.length
        tokens[r.doc_id] += r.length
    assert tokens == {r.doc_id: r.doc_tokens for r in packed} and tokens.keys() == stages[0]["packing"].keys()
