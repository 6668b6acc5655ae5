"""Document quality from the text, its site and the section of the site.

A logistic classifier on the words and word endings of a text gives the evidence of the document alone.  Sites and
their sections get posterior rates of good documents by empirical Bayes: the mean of the classifier over their
documents, drawn towards the mean of the level above the more strongly the fewer documents there are and the less
sites differ from each other.  A document's own evidence is then moved by the posterior of its section without it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.words import hash_words_and_endings, row_ranges, text_buffer
from staylens.session import materialize
from staylens.sources.tables import read_table

#: Hashed features: words, word endings, share of distinct words (tenths), words (powers of two).
WORD_FEATURES = 1 << 18
ENDING_FEATURES = 1 << 14
FEATURES = WORD_FEATURES + ENDING_FEATURES + 64
#: Labelled texts that the classifier is fitted on, at most, and steps of the fit.
TRAINING_TEXTS = 20_000
STEPS = 300
#: Training texts that must have a feature, and standard deviations by which its share of good texts must differ
#: from the usual share, for it to count.
LEAST_TEXTS = 10
LEAST_LEAN = 4
#: Probability of being good from which a document is kept.
LEAST_GOOD = 0.5


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of consecutive rows, and how many each row has."""
    words, counts, endings = hash_words_and_endings(data, offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    kinds = np.concatenate((words % np.uint64(WORD_FEATURES), endings % np.uint64(ENDING_FEATURES) + np.uint64(WORD_FEATURES)))
    found = np.unique(np.concatenate((row, row)) * FEATURES + kinds.astype(np.int64))
    distinct = np.bincount(found[found % FEATURES < WORD_FEATURES] // FEATURES, minlength=len(counts))
    shape = FEATURES - 64 + np.arange(len(counts)) * FEATURES
    length = 16 + np.minimum(47, np.ceil(np.log2(counts + 1)).astype(np.int64))
    found = np.sort(np.concatenate((found, shape + 10 * distinct // np.maximum(counts, 1), shape + length)))
    return (found % FEATURES).astype(np.int32), np.bincount(found // FEATURES, minlength=len(counts))


def fit(labelled: DataFrame) -> np.ndarray:
    """Weights of a logistic classifier (the last is the bias) from columns ``text`` and ``good`` (boolean).

    Fitted on at most TRAINING_TEXTS rows, chosen by a hash of their text; only their features reach the driver.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(0))
            for first, last in row_ranges(offsets):
                features, counts = _features(data, offsets[first:last + 1])
                ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(features)), batch.column(1).slice(first, last - first)], ["x", "good"])

    some = labelled.filter("text is not null and good is not null").select("text", "good")
    total = some.count()
    if total > TRAINING_TEXTS:
        some = some.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(TRAINING_TEXTS / total * (1 << 20)))
    rows = some.mapInArrow(read, "x array<int>, good boolean").toArrow().combine_chunks()
    weights = np.zeros(FEATURES + 1)
    if not rows.num_rows:
        return weights
    lists = rows["x"].combine_chunks()
    x, count = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    y = rows["good"].to_numpy().astype(float)
    row = np.repeat(np.arange(len(y)), count)
    texts, share = np.bincount(x, minlength=FEATURES), y.mean()
    lean = np.abs(np.bincount(x, y[row], FEATURES) - share * texts) / np.sqrt(texts * share * (1 - share) + 1e-9)
    used = (texts >= LEAST_TEXTS) & (lean >= LEAST_LEAN)
    row = row[used[x]]
    x = x[used[x]]
    slope, speed = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for step in range(1, STEPS + 1):
        error = 1 / (1 + np.exp(-np.bincount(row, weights[x], len(y)) - weights[-1])) - y
        gradient = np.append(np.bincount(x, error[row], FEATURES), error.sum()) / len(y) + 1e-5 * np.append(weights[:-1], 0)
        slope, speed = 0.9 * slope + 0.1 * gradient, 0.99 * speed + 0.01 * gradient ** 2
        weights -= 0.1 * slope / (1 - 0.9 ** step) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-6)
    return weights


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(mean: float | None, variance: float | None, noise: float | None) -> float:
    """Documents that the level above counts for, from the variance between groups that is no sampling noise."""
    if not mean or mean >= 1 or variance is None:
        return 1000.0
    return float(min(1000.0, max(1.0, mean * (1 - mean) / max(variance - (noise or 0), 1e-6) - 1)))


def judge(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
          section_col: str = "lang") -> DataFrame:
    """Quality of every document: ``id_col``, ``text_score``, ``site_rate``, ``section_rate``, ``quality``, ``keep``.

    ``labelled`` has columns ``text`` and ``good``.  ``text_score`` and ``quality`` are probabilities of being good,
    before and after the site counts.  A null text counts as empty; null sites and sections are sites and sections of
    their own.  Repeated rows are judged each.  Without labels every document has quality 0.5 and is kept.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        for batch in batches:
            data, offsets = text_buffer(batch.column(3))
            for first, last in row_ranges(offsets):
                features, counts = _features(data, offsets[first:last + 1])
                evidence = np.bincount(np.repeat(np.arange(len(counts)), counts), weights[features], len(counts)) + weights[-1]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, last - first) for c in batch.columns[:3]), pa.array(evidence)],
                                                 ["id", "site", "section", "evidence"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"), F.col(section_col).cast("string").alias("section"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(score, f"id {kind}, site string, section string, evidence double")
                         .withColumn("p", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("evidence")))))))
    sections = scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    rate = F.col("site_good") / F.col("site_n")
    mean, between, noise = sites.agg(F.sum("site_good") / F.sum("site_n"), F.var_samp(rate), F.avg(rate * (1 - rate) / F.col("site_n"))).first()
    site_strength = _strength(mean, between, noise)
    sites = sites.withColumn("site_rate", (F.col("site_good") + site_strength * (mean or 0.5)) / (F.col("site_n") + site_strength))
    sections = materialize(sections.join(sites, sections["site"].eqNullSafe(sites["site"])).drop(sites["site"]))
    rate = F.col("good") / F.col("n")
    within, noise = sections.agg(F.avg((rate - F.col("site_rate")) ** 2), F.avg(rate * (1 - rate) / F.col("n"))).first()
    strength = _strength(mean, within, noise)
    sections = sections.select(F.col("site").alias("s"), F.col("section").alias("t"), "n", "good", "site_rate")
    joined = scored.join(sections, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
    others = (F.col("good") - F.col("p") + strength * F.col("site_rate")) / (F.col("n") - 1 + strength)
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _logit(others) - _logit(F.lit(mean or 0.5)))))
    return joined.withColumn("section_rate", others).withColumn("quality", quality).select(
        F.col("id").alias(id_col), F.col("p").alias("text_score"), "site_rate", "section_rate", "quality", (F.col("quality") >= LEAST_GOOD).alias("keep"))


def _labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with labels; good means of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return docs.select("doc_id", "text").join(labels.select("doc_id", good.alias("good")), "doc_id")


def run_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    return judge(docs, _labelled(docs, read_table(spark, root, "labels")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without those of low quality or with toxic text."""
    judged = judge(docs, _labelled(docs, read_table(spark, root, "labels")))
    return docs.join(judged.filter("not keep").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
