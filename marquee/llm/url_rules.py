"""URL block and allow rules that also hold for a page's other addresses.

A page is often reachable under several addresses: redirects, declared
canonical links, mobile and ``www`` hosts, tracking parameters. Addresses tied
by such links form groups (connected components), and a decision made for one
of them holds for the group. An explicit allow rule takes precedence: it wins
for its own address, and for the group's addresses that no rule names.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str  # "allow" or "block"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased;
    empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.array_join(taken, "/")).otherwise(path)


def address(url: Column) -> Column:
    """The url without scheme, fragment, dot steps and tracking parameters; null where
    it has no host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", "")
    return F.when(url_host(url) != "", F.concat(url_host(url), _without_dots(url_path(url)), kept))


def followed(target: Column, url: Column) -> Column:
    """The absolute url that a link to ``target`` leads to from the page ``url``."""
    site, path = F.concat(F.lit("http://"), url_host(url)), url_path(url)
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .when((target == "") | target.startswith("#"), url)
        .otherwise(F.concat(site, folder, target))
    )


def declared_targets(html: Column, url: Column) -> Column:
    """Addresses that the page's canonical links and refresh redirects name. Tags within
    comments and scripts are none."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|textarea)\b.*?(?:</\1|\z)", " ")
    tags = F.regexp_extract_all(shown, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    canonical = r"""(?i)\brel\s*=\s*(?:["'][^"'>]*)?\bcanonical(?![\w-])"""
    links = F.filter(tags, lambda t: t.rlike(canonical) | t.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""))
    href = r"""(?i)(?<![\w-])href\s*=\s*(?:"([^"]*)|'([^']*)|([^"'\s>]+))"""
    moved = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
    target = lambda t: F.when(t.rlike(canonical), F.concat(*[F.regexp_extract(t, href, i) for i in (1, 2, 3)])).otherwise(F.regexp_extract(t, moved, 1))
    decoded = lambda t: F.trim(F.regexp_replace(target(t), "&(?:amp|#38|#x26);", "&"))
    return F.transform(links, lambda t: address(followed(decoded(t), url)))


def longest_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, else null. ``rules`` is
    configuration: a list short enough to stand in the query."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``pages``.

    The longest fitting rule decides. Without one, the page's group decides:
    allow if a rule allows one of its addresses, else block if a rule blocks
    one, else allow. A null or odd url has an empty host and path and is allowed.
    Repeated rows are kept; an empty table gives no rows."""
    link = F.col("_u")
    named = pages.select(F.col(id_column).alias("_id"), F.col(url).alias("_u"), F.col(html).alias("_h"))
    # Mobile and www hosts and closing slashes name the same page.
    short = F.regexp_replace(F.regexp_replace(address(link), r"^(?:www|m|mobile|amp)\.", ""), r"/(\?|$)", "$1")
    edges = named.select(address(link).alias("a"), F.explode(F.array_append(F.coalesce(declared_targets(F.col("_h"), link), F.array()), short)).alias("b"))
    groups = connected_components(edges)
    host, path = F.col("host"), F.col("path")
    judged = named.select("_id", url_host(link).alias("host"), url_path(link).alias("path"), address(link).alias("node")).select(
        "*", longest_rule(host, path, rules, "name").alias("rule"), longest_rule(host, path, rules, "verdict").alias("own")
    )
    placed = judged.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Addresses that are only linked to are judged as well.
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    as_url = F.concat(F.lit("://"), F.col("node"))
    decisions = members.groupBy("component").agg(F.min(longest_rule(url_host(as_url), url_path(as_url), rules, "verdict")).alias("shared"))  # "allow" < "block"
    return placed.join(decisions, "component", "left").select(
        F.col("_id").alias(id_column), "host", "path", "rule", F.coalesce("own", "shared", F.lit("allow")).alias("verdict")
    )
