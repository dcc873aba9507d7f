"""URL filters: written host and path rules, and association rules mined from labels.

Frequent-pattern growth finds combinations of URL tokens that mostly stand in
unwanted pages.  Each mined rule is filed under its rarest token; a URL looks up
its own tokens there and then checks whole combinations only."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import quoted, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPREAD = 32
PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with host (A-Z lower-cased) and path; both empty for a null URL and
    one without ``://``."""
    url = F.coalesce(quoted(url_col), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER),
                              "path": F.regexp_extract(url, PARTS, 2)})


def with_written_rule(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` (host, path, ...) with the longest of ``rules`` that fits, as ``rule``
    and ``rule_verdict``; both null without one.

    A rule is a host and a path in one, like ``example.org/en/``.  It fits its host and
    all subdomains where the path starts with the rule's.  ``rules`` is a short list
    that each row is held against."""
    fits = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.endswith("host", F.lit("." + host)))
                           & F.startswith("path", F.lit(slash + path)),
                           F.struct(F.lit(len(rule)).alias("n"), F.lit(rule).alias("rule"),
                                    F.lit(verdict).alias("verdict"))))
    best = F.array_max(F.array(*fits)) if fits else F.expr("cast(null as struct<rule string, verdict string>)")
    return pages.withColumn("__best", best).withColumns(
        {"rule": F.col("__best.rule"), "rule_verdict": F.col("__best.verdict")}).drop("__best")


def tokens() -> F.Column:
    """Distinct tokens of host and path: host labels without the last, and path parts
    with every run of digits as #."""
    labels = F.expr("slice(split(host, '[.]'), 1, greatest(size(split(host, '[.]')) - 1, 0))")
    parts = F.split(F.regexp_replace("path", "[0-9]+", "#"), "[/._-]+")
    named = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(parts, lambda x: F.concat(F.lit("path:"), x)))
    return F.array_sort(F.array_distinct(F.filter(named, lambda x: ~F.endswith(x, F.lit(":")))))


def mined_rules(labelled: DataFrame, confidence: float, least: int = 10) -> DataFrame:
    """(token, combination, confidence): combinations of ``tokens`` that stand in at
    least ``least`` unwanted URLs, however many URLs there are, and of whose labelled
    URLs at least the share ``confidence`` is unwanted, each under its rarest token.

    A token that is enough alone needs no company: it is a rule, and the others are
    combined without it.  Of these, tokens that stand in the same unwanted URLs are
    combined as one item, since no URL with only some of them was ever unwanted.  So the
    number of combinations does not double with each further part of a long URL."""
    kinds = stored(labelled.groupBy("tokens").agg(
        F.count("*").alias("n"), F.count_if("unwanted").alias("bad")), "kinds")
    each = kinds.withColumn("token", F.explode("tokens"))
    # two hashes of the set of unwanted token lists that hold the token
    holders = [F.bit_xor(F.when(F.col("bad") > 0, F.xxhash64("tokens", F.lit(i)))).alias(f"h{i}") for i in range(2)]
    counts = stored(each.groupBy("token").agg(F.sum("n").alias("n"), F.sum("bad").alias("freq"), *holders), "counts")
    often = counts.filter(F.col("freq") >= least).withColumn("confidence", F.col("freq") / F.col("n"))
    alone = often.filter(F.col("confidence") >= confidence).select("token", F.array("token").alias("combination"), "confidence")
    items = stored(often.filter(F.col("confidence") < confidence).groupBy("h0", "h1").agg(
        F.min("token").alias("item"), F.collect_list("token").alias("members")).select("item", "members"), "items")
    baskets = each.filter("bad > 0").join(items, F.col("token") == F.col("item")).groupBy("tokens").agg(
        F.collect_list("item").alias("items"))
    unwanted = stored(labelled.filter("unwanted").join(baskets, "tokens").select("items"), "unwanted")
    n = unwanted.count()
    if n < least:
        return stored(alone, "index")
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n).fit(unwanted)
    frequent = stored(model.freqItemsets.select("items", "freq", F.explode("items").alias("item")).join(items, "item").groupBy(
        "items", "freq").agg(F.flatten(F.collect_list("members")).alias("combination")).drop("items"), "frequent")
    filed = stored(frequent.withColumn("token", F.explode("combination")).join(counts.select("token", "n"), "token").groupBy(
        "combination", "freq").agg(F.min_by("token", F.struct("n", "token")).alias("token")), "filed")
    return stored(each.join(filed, "token").filter(F.size(F.array_except("combination", "tokens")) == 0).groupBy(
        "token", "combination", "freq").agg(F.sum("n").alias("n")).select(
        "token", "combination", (F.col("freq") / F.col("n")).alias("confidence")).filter(
        F.col("confidence") >= confidence).union(alone), "index")


def judged_urls(pages: DataFrame, labels: DataFrame, rules: dict[str, str], url_col: str = "url",
                page_id: str = "page_id", label_id: str = "doc_id", confidence: float = 0.6) -> DataFrame:
    """(page_id, host, path, rule, verdict, confidence) for every row of ``pages``.

    The verdict is that of the longest written rule; without one, ``block`` where a
    mined combination stands in the URL (``confidence``: the highest of these), else
    ``allow``.  ``labels`` has quality and toxic per page; pages of quality 0 or toxic
    1 count as unwanted, and null labels as fine.  Null URLs have no tokens and are
    allowed; repeated rows get equal results."""
    parts = with_parts(pages.select(quoted(page_id).alias("page_id"), quoted(url_col).alias("url")))
    urls = stored(with_written_rule(parts, rules).withColumn("tokens", tokens()).drop("url"), "urls")
    bad = labels.groupBy(quoted(label_id).alias("page_id")).agg(
        F.max(F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))).alias("unwanted"))
    index = mined_rules(urls.join(bad, "page_id").filter(F.size("tokens") > 0), confidence)

    kinds = urls.filter("rule is null").select("tokens").distinct()      # many URLs share one
    found = kinds.withColumn("token", F.explode("tokens")).join(index, "token").filter(
        F.size(F.array_except("combination", "tokens")) == 0).groupBy("tokens").agg(
        F.max("confidence").alias("confidence"))
    # a site may give most URLs the same tokens: its rows are dealt over SPREAD tasks
    found = found.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = urls.withColumn("deal", F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int"))
    return dealt.join(found, ["tokens", "deal"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("confidence")).alias("confidence"))
