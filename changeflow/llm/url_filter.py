"""Allow or block pages by address rules that also hold for a page's aliases.

Pages name other addresses of themselves by canonical links and redirects.
Addresses that such links connect, over any number of steps, are one page: a
rule that blocks one of them blocks them all. An explicit allow rule comes
first, for the address that it fits and for aliases that no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_path(path: Column) -> Column:
    """A path without `.` and `..` steps; an empty one is that of the host's first page."""
    steps = F.split(path, "/")
    back = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
    walk = lambda done, step: F.when(step == "..", back(done)).when(step.isin("", "."), done).otherwise(F.array_append(done, step))
    walked = F.aggregate(steps, F.array().cast("array<string>"), walk)
    folder = (F.size(walked) > 0) & F.element_at(steps, -1).isin("", ".", "..")
    stepped = F.concat(F.lit("/"), F.array_join(walked, "/"), F.when(folder, "/").otherwise(""))
    return F.when(path.rlike(r"(^|/)\.{1,2}(/|$)"), stepped).when(path == "", "/").otherwise(path)


def address_of(url: Column) -> Column:
    """Host, path and query: what two links to the same page have in common."""
    return F.concat(host_of(url), plain_path(path_of(url)), F.regexp_extract(url, r"(?s)^.*?://[^?#]*([^#]*)", 1))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    `rules` maps host and path start, such as `example.org/en/`, to `allow` or
    `block`. A rule fits its host and all subdomains.
    """
    chain = F
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        chain = chain.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), rule)
    return chain if isinstance(chain, Column) else F.lit(None).cast("string")


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.when(rule.isin([r for r, v in rules.items() if v == "block"]), "block").when(rule.isNotNull(), "allow")


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pairs of addresses (a, b) that a canonical link or a redirect of a page connects."""
    own, content = F.col(f"`{url}`"), F.col(f"`{html}`")
    links = pages.select(own.alias("url"), F.explode(F.array(*(F.regexp_extract(content, p, 1) for p in (CANONICAL, REDIRECT)))).alias("link"))
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    root = F.concat(F.lit("x://"), host_of(F.col("url")))
    whole = F.when(link.contains("://"), link).when(link.startswith("//"), F.concat(F.lit("x:"), link)).when(link.startswith("/"), F.concat(root, link))
    whole = whole.otherwise(F.concat(root, F.coalesce(F.nullif(F.regexp_extract(path_of(F.col("url")), "(?s)^.*/", 0), F.lit("")), F.lit("/")), link))
    return links.where("link != '' and contains(url, '://')").select(address_of(F.col("url")).alias("a"), address_of(whole).alias("b")).where("a != b")


def judge_pages(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row for each page: `key`, host, path, rule and verdict.

    The verdict is that of the longest fitting rule. Where none fits, it is
    `block` if a rule blocks an alias and none allows one, else `allow`. A null
    url, or one without `://`, has an empty host and path and is allowed.
    """
    groups = connected_components(alias_links(pages, url, html))
    address = F.concat(F.lit("x://"), F.col("node"))
    known = _verdict(fitting_rule(host_of(address), path_of(address), rules), rules)
    decided = groups.withColumn("known", known)
    blocked = decided.groupBy("component").agg(F.max(F.col("known") == "block").alias("block"), F.max(F.col("known") == "allow").alias("allow")).where("block and not allow")
    aliases = decided.join(blocked, "component", "left_semi").select("node", F.lit(True).alias("blocked"))
    own = F.col(f"`{url}`")
    judged = pages.select(F.col(f"`{key}`"), host_of(own).alias("host"), path_of(own).alias("path"), address_of(own).alias("node"))
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    return judged.select(f"`{key}`", "host", "path", "rule", F.coalesce(_verdict(F.col("rule"), rules), F.when(F.col("blocked"), "block"), F.lit("allow")).alias("verdict"))
