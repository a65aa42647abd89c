"""Block and allow rules for urls, carried over to aliases.

A url that no rule fits is judged by its aliases: addresses that redirects and
canonical links connect to it, however long the chain. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.functions.json import let
from metagame.llm.components import connected_components

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""

_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between `://` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """A url without its fragment, which servers never see."""
    return F.regexp_replace(url, "(?s)#.*", "")


def unescape(text: Column) -> Column:
    """Text with its numeric character references, and those that XML names, decoded."""

    def decoded(part: Column) -> Column:
        digits = F.regexp_extract(part, "^&#0*([0-9]{1,5});", 1)
        hexadecimal = F.regexp_extract(part, "^&#[xX]0*([0-9a-fA-F]{1,4});", 1)
        code = F.when(digits != "", digits.try_cast("int")).when(hexadecimal != "", F.conv(hexadecimal, 16, 10).try_cast("int"))
        letter = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.when((code > 0) & (code < 0xD800), F.concat(letter, F.regexp_replace(part, "^&#[^;]*;", ""))).otherwise(part)

    text = F.array_join(F.transform(F.split(text, "(?=&#)"), decoded), "")
    for name, letter in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(letter))
    return text


def resolve(base: Column, target: Column) -> Column:
    """The address that a link on the page `base` leads to; an empty target leads to the page itself."""
    return let(base, lambda page: let(target, lambda link: let(_joined(page, link), _walked)))


def _joined(base: Column, target: Column) -> Column:
    site = F.regexp_extract(base, r"(?s)^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^[^/?#]*://[^/?#]*(/(?:[^?#]*/)?)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(site == "", F.lit(None))
        .when(target.startswith("//"), F.concat(F.regexp_extract(site, "^[^/]*", 0), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.rlike("^[?]"), F.concat(F.regexp_replace(base, "(?s)[?#].*", ""), target))
        .when(target.rlike("^(#|$)"), F.concat(address(base), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def _walked(joined: Column) -> Column:
    """An address without the steps . and .. in its path."""
    parts = r"(?s)^([^/?#]*://[^/?#]*)([^?#]*)(.*)$"
    steps = F.split(F.regexp_replace(F.regexp_extract(joined, parts, 2), r"(/[.]{1,2})$", "$1/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    path = F.array_join(walked, "/")
    return F.when(joined.rlike(r"^[^/?#]*://[^?#]*/[.]{1,2}([/?#]|$)"), F.concat(F.regexp_extract(joined, parts, 1), path, F.regexp_extract(joined, parts, 3))).otherwise(joined)


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target): canonical links and refreshes in the html of pages(url, html), as absolute addresses.

    Relative ones start from the page's url, or from what its `<base>` names.
    """
    found = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (_CANONICAL, _REFRESH)))
    base = resolve(F.col("url"), unescape(F.regexp_extract("html", _BASE, 1)))
    links = pages.select("url", F.when(F.col("html").rlike(_BASE), base).otherwise(F.col("url")).alias("base"), F.explode(found).alias("target")).where("target != ''")
    return links.select(F.col("url").alias("source"), resolve(F.col("base"), unescape(F.col("target"))).alias("target")).where("target like '%://%'")


def fit_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """urls(host, path, ...) with the `rule` and its `action`, null where none fits.

    A rule of rules(host, path, action) fits its host and all subdomains when
    the path starts with the rule's. The longest wins; of equally long ones an
    allow wins. Rules are looked up once for each different host.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    text = F.concat("rule_host", "path")
    by_host = (
        urls.select("host").distinct().select("host", F.explode(suffixes).alias("rule_host"))
        .join(rules.select(F.col("host").alias("rule_host"), "path", "action"), "rule_host")
        .groupBy("host")
        .agg(F.collect_set(F.struct(F.length(text).alias("size"), (F.col("action") == "allow").alias("allows"), text.alias("rule"), "path", "action")).alias("candidates"))
    )
    best = F.array_max(F.filter("candidates", lambda r: F.startswith(F.col("path"), r["path"])))
    return urls.join(by_host, "host", "left").withColumn("best", best).select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """`host`, `path`, `rule` and `verdict` (block or allow) for each row of urls(url, ...).

    The verdict is the fitting rule's. Without one, a url is blocked if a rule
    blocks any of its aliases and none allows one; else it is allowed. Aliases
    are connected by links(source, target), in either direction.

    A null url, or one without `://`, has an empty host and path, fits no rule
    and is allowed. Repeated rows each give a row; links with a null end count
    for nothing. Columns of urls keep their place, unless they have a result's name.
    """
    ends = links.select(address(F.col("source")).alias("source"), address(F.col("target")).alias("target")).dropna()
    groups = connected_components(ends.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b")))
    aliases = ends.select(F.explode(F.array("source", "target")).alias("alias")).distinct()
    judged = fit_rules(aliases.select("alias", url_host(F.col("alias")).alias("host"), url_path(F.col("alias")).alias("path")), rules)
    members = judged.select(F.xxhash64("alias").alias("node"), "action").join(groups, "node")
    blocked = (
        members.groupBy("component")
        .agg(F.count_if(F.col("action") == "block").alias("blocks"), F.count_if(F.col("action") == "allow").alias("allows"))
        .where("blocks > 0 and allows = 0")
        .join(groups, "component")
        .select(F.col("node").alias("_address"), F.lit(True).alias("_blocked"))
    )
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    split = urls.select(F.struct(*own).alias("_row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.xxhash64(address(F.col("url"))).alias("_address"))
    verdict = F.coalesce("action", F.when(F.col("_blocked"), "block"), F.lit("allow"))
    return fit_rules(split, rules).join(blocked, "_address", "left").select("_row.*", "host", "path", "rule", verdict.alias("verdict"))
