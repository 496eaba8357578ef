"""Judging urls by rules, and where none fits by what is known of pages of the same host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.llm.tables import read_table, stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Suffixes of two names below which the public registers domains; all others have one name.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "com.tw", "gov.uk", "org.au", "org.uk")
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in small letters."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _ending(names: Column, length: Column | int) -> Column:
    """The last ``length`` names of a host, or all of them if it has fewer."""
    count = F.least(F.lit(length), F.size(names))
    return F.array_join(F.slice(names, F.size(names) - count + 1, count), ".")


def with_parents(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of each host; a port doesn't count."""
    names = F.split(F.regexp_replace("host", r":\d*$", ""), r"\.")
    long = _ending(names, 2).isin(*LONG_SUFFIXES)
    return hosts.withColumn("domain", _ending(names, F.when(long, 3).otherwise(2))).withColumn(
        "suffix", _ending(names, F.when(long, 2).otherwise(1)))


def prior_strength(children: DataFrame) -> float:
    """How many outcomes the share expected of a child is worth, at least one.

    ``children`` has bad and known outcomes, and expected, the share of bad ones before looking at them.
    If children differed only by chance, each one's squared deviation from that share, in units of its
    binomial variance, would be 1 on average; the excess gives the correlation of outcomes
    within a child, by the method of moments.
    """
    off = F.col("bad") / F.col("known") - F.col("expected")
    spread = F.col("expected") * (1 - F.col("expected"))
    squares, count, more = children.where("known > 0").agg(
        F.sum(F.col("known") * off * off / spread), F.count("*"), F.sum(F.col("known") - 1)).first()
    correlation = min(max((squares - count) / more, 1e-4), 0.5) if more else 0.5
    return 1 / correlation - 1


def below(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add to children what to expect of each: the share of bad outcomes among its siblings,
    shrunk towards what was expected of the parent."""
    strength = F.lit(prior_strength(parents))
    above = stored(parents.select(key, F.col("bad").alias("_bad"), F.col("known").alias("_known"),
                                  (strength * F.col("expected")).alias("_prior"), strength.alias("_strength")), "reputation")
    share = (F.col("_bad") - F.col("bad") + F.col("_prior")) / (F.col("_known") - F.col("known") + F.col("_strength"))
    return children.join(above, key).withColumn("expected", share)


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Share of bad pages to expect of each host, and a lower bound on it.

    ``hosts`` has one row per host: host, known (labelled pages) and bad (how many of them are bad).
    A host's own outcomes are added to a prior from its registered domain, whose prior comes from its suffix,
    and that one's from all pages; every prior leaves out the outcomes that are added to it, and
    its strength is learned from how much hosts, domains and suffixes differ.  Gives expected and at_least,
    1.645 posterior standard deviations below it.
    """
    hosts = stored(with_parents(hosts), "reputation-hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("bad").alias("bad"), F.sum("known").alias("known"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("known").alias("known"))
    total = suffixes.agg(F.sum("bad").alias("bad"), F.sum("known").alias("known")).first()
    others = (F.lit(total.bad or 0) - F.col("bad") + 1) / (F.lit(total.known or 0) - F.col("known") + 2)
    judged = below(hosts, below(domains, suffixes.withColumn("expected", others), "suffix"), "domain")
    strength = prior_strength(judged)
    known = F.col("known") + strength
    share = (F.col("bad") + strength * F.col("expected")) / known
    return judged.withColumn("expected", share).select("host", "known", "bad", "expected", F.greatest(
        F.col("expected") - 1.645 * F.sqrt(F.col("expected") * (1 - F.col("expected")) / (known + 1)), F.lit(0.0)).alias("at_least"))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host with rules, all that fit it or a domain above it, longest first."""
    names = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: _ending(names, n))
    split = rules.where(F.col("rule").isNotNull()).select(
        F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1).alias("_name"), F.struct(
            F.length("rule").alias("length"), F.length(F.regexp_extract("rule", r"^[^/]*", 0)).alias("name_length"),
            (F.col("verdict") == "block").alias("block"), "rule",
            F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 2).alias("path"), "verdict").alias("_rule"))
    return (hosts.select("host", F.explode(above).alias("_name")).join(split, "_name").groupBy("host")
            .agg(F.sort_array(F.collect_list("_rule"), asc=False).alias("_rules")))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: DataFrame, limit: float = 0.5) -> DataFrame:
    """Allow or block each url.

    ``outcomes`` has page_id and bad, for pages that somebody looked at; ``rules`` has rule, a host and the
    start of a path like ``example.com/ads/``, and verdict, allow or block.  A rule fits its host and
    all hosts below; the longest decides (of equally long ones that of the longer host,
    then one that blocks).  Where none fits, a page is blocked if its host's pages are almost certainly
    bad more often than ``limit``.  Adds host, path, rule, verdict, expected and at_least (see
    ``host_reputation``), replacing columns of these names.

    A null url, or one without ``://``, has an empty host and path, whose outcomes tell nothing
    about other hosts' but count for each other; repeated rows are judged alike, and of repeated outcomes
    a bad one counts; null outcomes don't; an empty table gives an empty one.  The rules that fit one
    host are held together, as a list beside it.
    """
    own = ("host", "path", "rule", "verdict", "expected", "at_least")
    pages = pages.drop(*own).withColumns({"host": host("url"), "path": path("url")})
    known = outcomes.where(F.col("bad").isNotNull()).groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("_bad"))
    hosts = stored(pages.select("page_id", "host").join(known, "page_id", "left").groupBy("host")
                   .agg(F.count("_bad").alias("known"), F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad")), "reputation-counts")
    about = stored(host_reputation(hosts).join(rules_of_hosts(hosts, rules), "host", "left")
                   .select("host", "expected", "at_least", "_rules"), "reputation-rules")
    fitting = F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"]))
    judged = pages.join(about, "host").withColumn("_rule", F.get(fitting, F.lit(0)))
    return judged.withColumns({
        "rule": F.col("_rule.rule"),
        "verdict": F.coalesce("_rule.verdict", F.when(F.col("at_least") > limit, "block").otherwise("allow")),
    }).drop("_rules", "_rule")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url.

    The number that ends a url's path names the document taken from the page; a page is bad
    if that document is labelled toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    document = F.regexp_extract(path("url"), r"/(\d+)(?:\.html)?/?$", 1).try_cast("long")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("document"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    outcomes = pages.select("page_id", document.alias("document")).join(labels, "document").select("page_id", "bad")
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in RULES])))
    return judge_urls(pages, outcomes, rules).select("page_id", "host", "path", "rule", "verdict", "expected", "at_least")
