"""Host reputation from labelled pages, by empirical Bayes.

A host with few labelled pages says little by itself, so its share of bad pages is shrunk
towards that of its registered domain, which is shrunk towards that of its suffix, which is
shrunk towards the overall share. How strongly each level binds is estimated from the data
(method of moments for a beta-binomial). A host is blocked when even the lower bound of its
posterior share of bad pages is far above the usual one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import cut_lineage

#: Host names that end in one of these labels and a country's two letters, such as co.uk, are registered one label further down.
SECOND_LEVEL_LABELS = ["ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "ltd", "mil", "ne", "net", "nom", "or", "org", "plc", "sch"]
_LONG_SUFFIX = rf"(?:^|\.)(?:{'|'.join(SECOND_LEVEL_LABELS)})\.[a-z]{{2}}$"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for NULL and for URLs without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_name(host: Column) -> Column:
    """A host without user name, port and final dot."""
    return F.regexp_replace(host, r"^.*@|\.?(?::\d*)?$", "")


def _is_address(name: Column) -> Column:
    return name.rlike(r"^(?:[\d.]+|\[.*\])$")


def registered_domain(name: Column) -> Column:
    """Last two labels of a :func:`site_name`, or three under a suffix like co.uk; an IP address is its own domain."""
    return (F.when(_is_address(name), name).when(name.rlike(_LONG_SUFFIX), F.substring_index(name, ".", -3))
            .otherwise(F.substring_index(name, ".", -2)))


def public_suffix(name: Column) -> Column:
    """What a domain is registered under; all IP addresses share an empty one."""
    return (F.when(_is_address(name), "").when(name.rlike(_LONG_SUFFIX), F.substring_index(name, ".", -2))
            .otherwise(F.substring_index(name, ".", -1)))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """Longest rule that fits a URL and its verdict, both NULL where none fits.

    A rule is (verdict, ``host/path``). It fits its host and all subdomains when the
    URL's path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decided, pattern in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"))):
        name, slash, rest = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        rule = F.when(fits, F.lit(pattern)).otherwise(rule)
        verdict = F.when(fits, F.lit(decided)).otherwise(verdict)
    return rule, verdict


def _binding(groups: DataFrame) -> float:
    """Strength, in pages, of the parent's share as prior of groups (n, bad, prior)."""
    noise = F.col("prior") * (1 - F.col("prior"))
    spread, within, pairs = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2)), F.sum(F.col("n") * noise),
        F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    correlation = (spread - within) / pairs if pairs else 0.5
    return 1 / min(max(correlation, 0.001), 0.999) - 1


def host_reputation(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages of every host.

    ``pages`` has ``host`` and ``bad`` (1 bad, 0 good, NULL unlabelled). Returns ``host``,
    ``labelled``, ``bad_share`` (posterior mean), ``bad_at_least`` (lower bound, ``z``
    posterior deviations below) and ``usual_share``, that of all pages. Hosts without labelled pages get their domain's share.
    A table without labels gives every host an even share.
    """
    hosts = cut_lineage(pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                        .withColumns({"domain": registered_domain(site_name(F.col("host"))), "suffix": public_suffix(site_name(F.col("host")))}))
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = F.lit(((bad or 0) + 1) / ((n or 0) + 2))
    sums = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    def share(strength: float) -> Column:
        return (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)

    suffixes = hosts.groupBy("suffix").agg(*sums).withColumn("prior", overall)
    suffixes = suffixes.select("suffix", share(_binding(suffixes)).alias("prior"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix")
    domains = domains.select("domain", share(_binding(domains)).alias("prior"))
    hosts = hosts.join(domains, "domain")
    m = _binding(hosts)
    mean = share(m)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + m + 1))
    return hosts.select("host", F.col("n").alias("labelled"), mean.alias("bad_share"),
                        F.greatest(F.lit(0.0), mean - z * deviation).alias("bad_at_least"), overall.alias("usual_share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], times_usual: float = 2.0) -> DataFrame:
    """Allow or block every page by rule, or else by its host's reputation.

    A host is blocked if its share of bad pages is certain enough to be over ``times_usual`` that of all pages, or over a half.
    ``pages`` has ``page_id``, ``url`` and ``bad`` (see :func:`host_reputation`). Every row,
    repeated ones too, gives one row: ``page_id, host, path, rule, verdict, bad_at_least``.
    Other columns are ignored.
    """
    url = F.col("url")
    parts = pages.select("page_id", "bad", url_host(url).alias("host"), url_path(url).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("bad_at_least") > F.least(F.lit(0.5), times_usual * F.col("usual_share")), "block").otherwise("allow")
    return (parts.drop("bad").join(host_reputation(parts).select("host", "bad_at_least", "usual_share"), "host", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
                    "bad_at_least"))
