"""Allow and block decisions on page URLs that follow redirects and canonical links.

Rules name a host and a path prefix and fit the host with all its subdomains; the longest fitting
rule decides. URLs that lead to the same page - a declared canonical link, an immediate refresh to
another address, or the same address in another spelling - are joined to one component, and a
decision reaches all aliases in it. An allow rule anywhere in a component outweighs its blocks.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.graph import connected_components, written
from orderlake.tables import read_table

#: (host, path prefix, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Query parameters that say where a visitor came from, not which page is meant.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"

_LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, ``m.``, default port, fragment,
    tracking parameters or closing slash. Null for text that is no URL."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)$", ""), r"^(www|m)\.", "")
    query = F.concat(F.lit("&"), F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1))
    query = F.regexp_replace(F.regexp_replace(query, rf"&({TRACKING})(=[^&]*)?(?=&|$)", ""), "^&+", "")
    page = F.concat(host, F.regexp_replace(url_path(url), r"/+$", ""))
    return F.when(host != "", F.when(query != "", F.concat(page, F.lit("?"), query)).otherwise(page))


def _absolute(link: Column, url: Column) -> Column:
    """A link found on a page as a full URL; relative links start at the page's host or folder."""
    root = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_replace(url_path(url), r"[^/]*$", "")
    return (
        F.when(link == "", None).when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )


def rule_of(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits (as ``host/path``) and its verdict; nulls where none fits."""
    name, verdict = F.when(F.lit(False), ""), F.when(F.lit(False), "")
    for rule_host, prefix, says in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        name, verdict = name.when(fits, rule_host + prefix), verdict.when(fits, says)
    return name, verdict


def judged_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``pages(page_id, url, html)`` to one row per input row: ``page_id, host, path, rule, verdict, via``.

    ``verdict`` is the rule's where one fits. Else it is ``allow`` when any alias of the URL has an
    allow rule, ``block`` when any has a block rule, and ``allow`` when no rule reaches it; ``via``
    says which (``rule``, ``alias`` or ``none``). Null URLs and text without ``://`` have an empty
    host and path and are allowed. Repeated rows stay. Other columns are ignored.
    """
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    declared = F.array(F.regexp_extract(F.regexp_extract(html, _LINK_TAG, 0), _HREF, 1),
                       F.regexp_extract(F.regexp_extract(html, _REFRESH_TAG, 0), _TARGET, 1))
    read = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"),
        F.filter(F.transform(F.transform(declared, lambda link: _absolute(link, url)), lambda link: F.struct(
            address(link).alias("address"), url_host(link).alias("host"), url_path(link).alias("path"))),
            lambda target: target["address"].isNotNull()).alias("leads_to"))
    name, verdict = rule_of(F.col("host"), F.col("path"), rules)
    read = written(read.withColumns({"rule": name, "own": verdict}), "urls")

    joined = connected_components(read.select(F.col("address").alias("u"), F.explode("leads_to.address").alias("v")))
    # Targets that were never fetched have rules too, for the host and path as linked.
    targets = read.select(F.explode("leads_to").alias("target")).select("target.*").distinct()
    says = read.select("address", "own").union(
        targets.select("address", rule_of(F.col("host"), F.col("path"), rules)[1])).where("own is not null")
    rooted = lambda df: df.join(joined, df["address"] == joined["node"], "left").withColumn(
        "root", F.coalesce("root", "address")).drop("node")
    spread = rooted(says).groupBy("root").agg(F.min("own").alias("passed_on"))  # allow sorts before block
    return rooted(read).join(spread, "root", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "passed_on", F.lit("allow")).alias("verdict"),
        F.when(F.col("own").isNotNull(), "rule").when(F.col("passed_on").isNotNull(), "alias").otherwise("none").alias("via"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages of a data folder."""
    return judged_urls(read_table(spark, data_dir, "pages"))
