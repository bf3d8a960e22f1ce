"""Address parts and rules against a plain Python version; the model by held-out accuracy."""

import re

from compare import data_root
from pyspark.sql import functions as F

from vinlake.llm import queries
from vinlake.llm.url_filter import Rule, judge, train


def plain_parts(url):
    _, found, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    lower = "".join(c.lower() if c.isascii() else c for c in host)
    return lower, re.split("[?#]", rest[len(host):])[0]


def plain_rule(host, path, rules):
    fitting = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fitting, key=lambda r: len(r.host + r.path), default=None)


def check(got, urls, rules):
    assert len(got) == len(urls)
    for row in got:
        host, path = plain_parts(urls[row.page_id])
        rule = plain_rule(host, path, rules)
        assert (row.host, row.path, row.rule) == (host, path, rule and rule.host + rule.path)
        assert row.verdict == (rule.verdict if rule else "block" if row.score >= 0.5 else "allow")


def test_every_page(spark, sf001, odd):
    for tables in (sf001, odd):
        urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
        got = queries.judge_urls(spark, tables).collect()
        check(got, urls, queries.URL_RULES)
        assert {r.verdict for r in got if r.rule is None} == {"allow", "block"}


def test_odd_addresses(spark):
    rules = [Rule("block", "a.org", "/"), Rule("allow", "org", "/ab"), Rule("block", "org", "")]
    urls = dict(enumerate([
        None, "", "a.org/x", "http://", "http://A.Org", "http://A.ORG/x?y#z", "x://ba.org/abc", "x://y://a.org/",
        "x://b.a.org/ab/c", "x://\u00c4.org#/ab", "x://org\n/ab\n?c", "x://a.org:80/", "x://a.com/" + "\u00e9" * 300_000]))
    pages = spark.createDataFrame([(i, u, "x", 1.0) for i, u in urls.items()],
                                  "page_id long, url string, host string, features double")
    labelled = pages.select("url", (F.col("page_id") % 2 == 0).alias("blocked"))
    for model in (None, train(labelled), train(labelled.where("blocked"))):
        check(judge(pages, rules, model).collect(), urls, rules)
        check(judge(pages, [], model).collect(), urls, [])
    assert train(labelled.limit(0)) is None
    assert judge(pages.limit(0), rules, None).count() == 0


def test_held_out_addresses(spark):
    """Decisions by host ending and language carry over to addresses the model never saw."""
    ruled = queries.ruled_urls(spark.read.parquet(f"{data_root()}/sf0.1/pages.parquet")).withColumn("page_id", F.xxhash64("url"))
    model = train(ruled.where("page_id % 2 = 0"))
    unseen = ruled.where("page_id % 2 != 0")
    judged = judge(unseen, [], model).join(unseen, "page_id").select((F.col("verdict") == "block").alias("got"), "blocked")
    right, total = judged.agg(F.count_if(F.col("got") == F.col("blocked")), F.count("*")).first()
    assert total > 300 and right / total >= 0.9, (right, total)
