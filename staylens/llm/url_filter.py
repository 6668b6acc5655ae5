"""URL filter: character language models of accepted and of rejected URLs, compared per character.

URLs are folded to 32 symbols.  For each class, the chance of a symbol after the two before it is estimated from
contexts of every length: each longer context is smoothed by the next shorter one, so a rare context leans on short
ones and a frequent one speaks for itself.  The logarithms of the two models' ratio fill one table of 32**3 numbers,
which does not grow with the data, and a URL's score is the mean over its symbols.  The boundary between the classes
is set on known URLs that the models have not seen.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import materialize
from staylens.sources.tables import read_table

#: Symbols: one for before the URL, letters, one for all digits, and marks; anything else is ``~``.
ALPHABET = "^abcdefghijklmnopqrstuvwxyz0./-~"
ORDER = 2
#: Weight of the next shorter context, in occurrences.
SMOOTHING = 4.0
#: Of this many known URLs one is left to set the boundary.
HELD_OUT = 5
#: (host, path, accepted): a rule holds for the host and its subdomains where the path begins alike.
RULES = [("net", "/", False), ("example.net", "/en/", True), ("example.com", "/de/", False), ("org", "/fr/", True)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty without ``://``."""
    begin = F.locate("://", url)
    rest = F.when(begin > 0, F.substring(url, begin + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    lower = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, bool]]) -> tuple[Column, Column]:
    """The longest fitting rule as text, and whether it accepts; both null if none fits."""
    fits = [((host == name) | host.endswith("." + name)) & path.startswith(start) for name, start, _ in rules]
    order = sorted(range(len(rules)), key=lambda k: -len(rules[k][0] + rules[k][1]))
    name = F.coalesce(*(F.when(fits[k], F.lit(rules[k][0] + rules[k][1])) for k in order), F.lit(None).cast("string"))
    accepts = F.coalesce(*(F.when(fits[k], F.lit(rules[k][2])) for k in order), F.lit(None).cast("boolean"))
    return name, accepts


def fold_url(url: Column) -> Column:
    """A URL without its scheme, in the symbols of ALPHABET."""
    lower = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://", "")
    return F.regexp_replace(F.regexp_replace(lower, "[0-9]", "0"), r"[^a-z0./-]", "~")


def log_ratios(known: DataFrame) -> DataFrame:
    """``code`` of each possible run of ORDER + 1 symbols and ``weight``, log(accepted / rejected).

    ``known`` has columns ``folded`` and ``accepted``.
    """
    size = len(ALPHABET)
    seen = runs_of(known, "accepted").groupBy("code").agg(
        *(F.count(F.when(F.col("accepted") == kind, 1)).alias(name) for name, kind in (("yes", True), ("no", False))))
    seen = materialize(seen)
    table = known.sparkSession.range(size).select(F.col("id").alias("code"), *(F.lit(1 / size).alias(f"p_{name}") for name in ("yes", "no")))
    for order in range(ORDER + 1):
        span = size ** (order + 1)
        counts = seen.groupBy((F.col("code") % span).alias("code")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        before = counts.groupBy(F.floor(F.col("code") / size).alias("context")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        grid = known.sparkSession.range(span).select(F.col("id").alias("code"), (F.col("id") % (span // size if order else size)).alias("shorter"),
                                                     F.floor(F.col("id") / size).alias("context"))
        joined = grid.join(table.withColumnRenamed("code", "shorter"), "shorter").join(counts, "code", "left").join(before, "context", "left")
        table = joined.select("code", *(
            ((F.coalesce(name, F.lit(0)) + SMOOTHING * F.col(f"p_{name}")) / (F.coalesce(f"all_{name}", F.lit(0)) + SMOOTHING)).alias(f"p_{name}")
            for name in ("yes", "no")))
    return table.select("code", F.log(F.col("p_yes") / F.col("p_no")).alias("weight"))


def runs_of(urls: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``code`` for each run of ORDER + 1 symbols that ends in a folded URL."""
    padded = F.concat(F.lit(ALPHABET[0] * ORDER), F.col("folded"))
    runs = F.transform(F.sequence(F.lit(1), F.length("folded")), lambda k: padded.substr(k, F.lit(ORDER + 1)))
    code = reduce(lambda total, k: total * len(ALPHABET) + F.instr(F.lit(ALPHABET), F.substring("run", k, 1)) - 1, range(1, ORDER + 2), F.lit(0))
    return urls.filter("folded <> ''").select(*keep, F.explode(runs).alias("run")).select(*keep, code.cast("long").alias("code"))


def score_urls(urls: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean weight over the symbols of each distinct ``folded`` URL, as ``url_score``.

    ``weights`` has len(ALPHABET) ** (ORDER + 1) rows at any size of the data, so every task gets it whole.
    """
    runs = runs_of(urls.select("folded").distinct(), "folded")
    return runs.join(F.broadcast(weights), "code").groupBy("folded").agg(F.avg("weight").alias("url_score"))


def judge_urls(urls: DataFrame, known: DataFrame, url_col: str = "url") -> DataFrame:
    """``urls`` with ``url_score`` and ``accepted``.

    ``known`` has columns ``url`` and ``accepted`` (boolean); repeated URLs count once each.  A null or empty URL
    scores 0.  If all known URLs are of one class, that class is the answer for all; without any, all are accepted.
    """
    known = known.filter("url is not null and accepted is not null").select(fold_url(F.col("url")).alias("folded"), "accepted").distinct()
    known = known.withColumn("test", F.pmod(F.xxhash64("folded"), F.lit(HELD_OUT)) == 0)
    weights = materialize(log_ratios(known.filter("not test")))
    # the boundary with the highest share of right answers per class, from counts of scores in steps of 0.01
    tested = known.filter("test")
    steps = tested.join(score_urls(tested, weights), "folded").select("accepted", F.floor(100 * F.col("url_score")).alias("step"))
    counts = steps.groupBy("step").agg(F.count(F.when(F.col("accepted"), 1)).alias("yes"), F.count(F.when(~F.col("accepted"), 1)).alias("no")).orderBy("step").collect()
    yes, no = sum(r.yes for r in counts), sum(r.no for r in counts)
    kinds = {r.accepted for r in known.select("accepted").distinct().collect()}
    best, boundary, below_yes, below_no = -1.0, 0.0, 0, 0
    for before, r in zip([None, *counts], counts) if yes and no else []:
        right = (yes - below_yes) / yes + below_no / no
        if right > best:  # in the middle of the gap below this score
            best, boundary = right, (r.step + (before.step if before else r.step)) / 200
        below_yes, below_no = below_yes + r.yes, below_no + r.no
    if len(kinds) < 2:
        boundary = float("inf") if kinds == {False} else float("-inf")
    urls = urls.withColumn("folded", fold_url(F.col(url_col)))
    scored = urls.join(score_urls(urls, weights), "folded", "left").withColumn("url_score", F.coalesce("url_score", F.lit(0.0)))
    return scored.withColumn("accepted", F.col("url_score") >= F.lit(boundary)).drop("folded")


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every stored page: by rule where one fits, else by the models of the ruled URLs."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, root, "pages", ["page_id", "url"]).withColumn("host", host).withColumn("path", path)
    name, accepts = rule_of(F.col("host"), F.col("path"), RULES)
    pages = pages.withColumn("rule", name).withColumn("ruled", accepts)
    judged = judge_urls(pages, pages.select("url", F.col("ruled").alias("accepted")))
    verdict = F.when(F.coalesce("ruled", "accepted"), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "url_score")
