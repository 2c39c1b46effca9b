"""URL verdicts from a short rule list and, where no rule fits, from the host's reputation.

Reputation is learned from pages with a known outcome. A host's share of good pages is pulled
towards that of its registered domain, a domain's towards its suffix, and a suffix's towards the
overall share. How strongly is estimated from how much the groups of a level differ (empirical Bayes
with beta-binomial counts). A host is blocked only if even the upper bound of its share is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "co.jp", "ne.jp", "or.jp", "com.au", "net.au", "org.au",
                      "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.kr", "co.nz", "co.za")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host and all its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _with_owner(rows: DataFrame) -> DataFrame:
    """Adds ``site`` (the host without user and port), ``domain`` and ``suffix``."""
    site = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    number = F.rlike("site", F.lit(r"^[0-9.]+$|^\["))
    two = F.substring_index("site", ".", -2)
    suffix = F.when(number, "").when(two.isin(*TWO_LABEL_SUFFIXES), two).otherwise(F.substring_index("site", ".", -1))
    labels = F.when(two.isin(*TWO_LABEL_SUFFIXES), F.substring_index("site", ".", -3)).otherwise(two)
    return rows.withColumn("site", site).withColumn("suffix", suffix).withColumn("domain", F.when(number, F.col("site")).otherwise(labels))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many pages the prior of a level counts for, from the spread of its groups around their parents."""
    spread = F.sum((F.col("good") - F.col("n") * mean) ** 2 / (mean * (1 - mean)) - F.col("n"))
    row = groups.agg(spread.alias("spread"), F.sum(F.col("n") * (F.col("n") - 1.0)).alias("pairs")).first()
    alike = row["spread"] / row["pairs"] if row["pairs"] else 0.0
    return 1 / min(0.5, max(0.001, alike)) - 1


def host_reputation(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float, dict[str, float]]:
    """Counts and shrunken means per host, domain and suffix, the overall mean, and each level's prior strength.

    ``outcomes`` has ``url`` and ``good`` (boolean); rows with a null outcome are ignored."""
    host, _ = url_parts()
    known = _with_owner(outcomes.where("good is not null").select(host.alias("host"), F.col("good").cast("int").alias("good")))
    sites = known.groupBy("site", "domain", "suffix").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    domains = sites.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    overall = (total[1] + 1) / (total[0] + 2)
    strength = {"suffix": _strength(suffixes, F.lit(overall))}
    shrunk = lambda parent, level: (F.col("good") + strength[level] * parent) / (F.col("n") + strength[level])
    suffixes = suffixes.select("suffix", shrunk(F.lit(overall), "suffix").alias("suffix_mean"))
    inner = domains.join(suffixes, "suffix")
    strength["domain"] = _strength(inner, F.col("suffix_mean"))
    domains = inner.select("domain", shrunk(F.col("suffix_mean"), "domain").alias("domain_mean"))
    strength["host"] = _strength(sites.join(domains, "domain"), F.col("domain_mean"))
    return sites.select("site", "n", "good"), domains, suffixes, overall, strength


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[UrlRule, ...] = (),
               least_good: float = 0.5, deviations: float = 2.0) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bound`` for every page.

    The longest fitting rule decides; ``rule`` is its host and path. Without one, a page is blocked if its
    host's share of good pages lies below ``least_good`` by ``deviations`` posterior deviations. Hosts without
    outcomes are judged by their domain, suffix or the overall share. A null URL or one without ``://`` has an
    empty host and path. Rows may repeat; without any outcome nothing is blocked but by rule.
    """
    host, path = url_parts()
    sites, domains, suffixes, overall, strength = host_reputation(outcomes)
    rows = _with_owner(pages.select("page_id", host.alias("host"), path.alias("path")))
    known = rows.join(sites, "site", "left").join(domains, "domain", "left").join(suffixes, "suffix", "left")
    prior = F.coalesce("domain_mean", "suffix_mean", F.lit(overall))
    n, good, weight = F.coalesce("n", F.lit(0)), F.coalesce("good", F.lit(0)), strength["host"]
    mean = (good + weight * prior) / (n + weight)
    bound = mean + deviations * F.sqrt(mean * (1 - mean) / (n + weight + 1))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    first = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
        F.lit(None).cast("struct<rule:string,verdict:string>"))
    return (known.withColumn("bound", F.least(bound, F.lit(1.0))).withColumn("first", first)
            .select("page_id", "host", "path", F.col("first.rule").alias("rule"),
                    F.coalesce("first.verdict", F.when(F.col("bound") < least_good, "block").otherwise("allow")).alias("verdict"), "bound"))
