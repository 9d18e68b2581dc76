"""Judge web addresses by rules, and by the reputation of their hosts where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tacticlens.llm.staging import staged

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Common endings of two parts under which anybody can register a name.
SHARED_ENDINGS = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "co.kr", "com.cn",
                  "com.hk", "com.sg", "com.tw", "co.in", "co.id", "co.il", "com.tr", "co.za", "com.br", "com.ar", "com.mx", "com.ua")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, A-Z lower-cased; "" without one."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end up to a query or fragment; "" without one."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of rules (host, then path prefix) that fits, or null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def readable(html: str, min_words: int = 50, max_repeated: float = 0.3) -> Column:
    """Whether a page's text has ``min_words`` words, and at most ``max_repeated`` of its three-word runs repeat earlier ones."""
    parts = F.transform(F.split(html, "<"), lambda part, i: F.when((i > 0) & part.rlike("^(?i:script|style)"), F.lit(""))
                        .otherwise(F.substring(part, F.instr(part, F.lit(">")) + 1, F.length(part))))
    words = F.filter(F.split(F.array_join(parts, " "), r"\s+"), lambda w: w != "")

    def judged(words: Column) -> Column:
        # As texts, runs are told apart by hashing; lists of structs would be compared pair by pair.
        runs = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)))
        return (F.size(words) >= min_words) & (F.size(F.array_distinct(runs)) >= (1 - max_repeated) * F.size(runs))

    # The words are bound once, not worked out anew for each use.
    return F.coalesce(F.element_at(F.transform(F.array(words), judged), 1), F.lit(False))


def with_domain(hosts: DataFrame, shared_endings: tuple[str, ...] = SHARED_ENDINGS) -> DataFrame:
    """Add the registered ``domain`` of each host and the ``suffix`` it is registered under.

    Ports and user names don't count.  A numeric address is a domain of its own.
    """
    name = F.regexp_replace("host", r"^.*@|:\d*$|\.$", "")
    numeric = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    ending = F.substring_index(name, ".", -2)
    shared = ending.isin(list(shared_endings))
    return hosts.withColumns({
        "domain": F.when(numeric, name).when(shared, F.substring_index(name, ".", -3)).otherwise(ending),
        "suffix": F.when(numeric, "numeric").when(shared, ending).otherwise(F.substring_index(name, ".", -1))})


def _shrunk(groups: DataFrame, prior: str, name: str) -> DataFrame:
    """Add each group's posterior mean and variance under a beta prior around ``prior``.

    The prior's weight in pages follows from how far the groups scatter around
    their priors beyond what chance explains (method of moments).  The prior is
    itself an estimate; its variance counts as far as the group leans on it.
    """
    m = F.col(prior)
    spread = groups.where("n > 1").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * m, 2) - F.col("n") * m * (1 - m)),
        F.sum(F.col("n") * (F.col("n") - 1) * m * (1 - m))).first()
    alike = min(max((spread[0] or 0) / spread[1], 1e-3), 0.999) if spread[1] else 0.5
    weight = 1 / alike - 1
    total = F.col("n") + weight
    mean = (F.col("good") + weight * m) / total
    return groups.withColumns({name: mean, f"{name}_variance": mean * (1 - mean) / (total + 1) + F.pow(weight / total, 2) * F.col(f"{prior}_variance")})


def host_reputations(pages: DataFrame, outcomes: DataFrame, shared_endings: tuple[str, ...] = SHARED_ENDINGS) -> DataFrame:
    """Per host: how likely its pages are good, as a beta posterior.

    ``pages`` has page_id and host, ``outcomes`` page_id and good (boolean) for
    some pages.  A host's labelled pages are weighed against its registered
    domain, the domain against its suffix and the suffix against all pages, so hosts with few or no labelled
    pages lean on what stands above them.  Returns host, n (labelled pages),
    good, mean and deviation.
    """
    judged = pages.join(outcomes.where("good is not null").groupBy("page_id").agg(F.min("good").alias("good")), "page_id", "left")
    hosts = staged(with_domain(judged.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.count_if("good"), F.lit(0)).alias("good")),
                               shared_endings), "hosts")
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    every = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    suffixes = hosts.groupBy("suffix").agg(*sums).withColumns({"every": F.lit(every), "every_variance": F.lit(every * (1 - every) / ((total[1] or 0) + 3))})
    suffixes = staged(_shrunk(suffixes, "every", "suffix_mean").select("suffix", "suffix_mean", "suffix_mean_variance"), "suffixes")
    domains = hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes, "suffix")
    domains = staged(_shrunk(domains, "suffix_mean", "domain_mean").select("domain", "domain_mean", "domain_mean_variance"), "domains")
    found = _shrunk(hosts.join(domains, "domain"), "domain_mean", "mean")
    return found.select("host", "n", "good", "mean", F.sqrt("mean_variance").alias("deviation"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], least_good: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """Allow or block every page by its address.

    ``rules`` maps "host/path" to allow or block; a rule fits its host and all
    subdomains, and the longest fitting rule wins.  Other pages are blocked if
    even the upper bound of their host's reputation (``deviations`` above its
    mean) stays under ``least_good``.

    Returns page_id, host, path, rule (or null), verdict and reputation (the
    mean).  Null addresses and those without :// have an empty host and path,
    and share the reputation of the empty host.  Repeated rows are judged
    each; other columns are ignored.
    """
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = staged(host_reputations(placed, outcomes), "reputations")
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    says = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    bound = F.col("mean") + deviations * F.col("deviation")
    return (placed.withColumn("rule", rule).join(known, "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(says, F.when(bound < least_good, "block").otherwise("allow")).alias("verdict"),
                    F.col("mean").alias("reputation")))
