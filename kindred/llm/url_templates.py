"""Allow or block URLs by rules and by path templates learned from the URLs that the rules judge.

The paths of each host form a tree. Segments that few URLs share become
wildcards, branches with like shares of blocked URLs are pooled, and what is
left is a template whose URLs are blocked when nearly all judged ones are.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.batches import store

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """Judges URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Tree:
    """How templates are built and judged.

    A segment stays literal when at least ``min_count`` URLs at its node have
    it, however large the host is. Branches are pooled when both have enough judged URLs for
    Hoeffding's test at level ``alpha`` and it does not tell them apart. A template is blocked from the share
    ``min_purity`` of blocked URLs on, after ``prior_weight`` URLs with the
    overall share, one half at most, are added.
    """

    min_count: int = 5
    alpha: float = 0.05
    prior_weight: float = 5.0
    min_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Host with A-Z in lower case; empty for a null or a text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(text, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _templates(urls: DataFrame, tree: Tree) -> DataFrame:
    """``urls`` with ``template``, and ``family``, the template with its last literal segment as a wildcard too."""
    rows, ended, wildcard = urls.withColumns({"template": F.lit(""), "family": F.lit("")}), [], F.lit("/*")
    for level in count():
        segment = F.get(F.split("path", "/"), F.lit(level + 1))
        rows = store(rows.withColumn("segment", segment), "url-tree")
        longer = rows.where("segment IS NOT NULL")
        if longer.groupBy("host", "template").count().where(F.col("count") >= tree.min_count).isEmpty():
            break
        ended.append(rows.where("segment IS NULL"))
        counts = longer.groupBy("host", "template", "segment").count()
        common = counts.where(F.col("count") >= tree.min_count).select("host", "template", "segment", F.lit(True).alias("common"))
        rows = longer.join(common, ["host", "template", "segment"], "left").withColumns({
            "template": F.concat("template", F.when(F.col("common"), F.concat(F.lit("/"), "segment")).otherwise(wildcard)),
            "family": F.concat(F.when(F.col("common"), F.col("template")).otherwise(F.col("family")), wildcard),
        }).drop("segment", "common")
    # Too few URLs go on from any node for another literal segment.
    rest = F.repeat(wildcard, F.greatest(F.size(F.split("path", "/")) - 1 - level, F.lit(0)))
    rows = rows.withColumns({"template": F.concat("template", rest), "family": F.concat("family", rest)})
    return reduce(DataFrame.unionByName, ended, rows).drop("segment")


def _purity(rows: DataFrame, tree: Tree) -> DataFrame:
    """``(host, template, purity)``: each template's smoothed share of blocked URLs."""
    judged, blocked = F.count("judged").alias("judged"), F.count_if(F.col("judged") == BLOCK).alias("blocked")
    templates = rows.groupBy("host", "template", "family").agg(judged, blocked)
    total = templates.agg(F.sum("judged"), F.sum("blocked")).first()
    # At most one half, so that a template is never blocked without URLs of its own that are.
    overall = min(total[1] / total[0], 0.5) if total[0] else 0.0
    pool = templates.groupBy("host", "family").agg(F.sum("judged").alias("pool_judged"), F.sum("blocked").alias("pool_blocked"))
    slack = math.sqrt(0.5 * math.log(2 / tree.alpha))
    others, others_blocked = F.col("pool_judged") - F.col("judged"), F.col("pool_blocked") - F.col("blocked")
    # Shares differ by one at most, so a margin of one or more can tell nothing; without judged URLs it is null.
    margin = slack * (F.try_divide(F.lit(1.0), F.sqrt("judged")) + F.try_divide(F.lit(1.0), F.sqrt(others)))
    difference = F.abs(F.try_divide("blocked", "judged") - F.try_divide(others_blocked, others))
    alike = (F.col("blocked") > 0) & (margin < 1) & (difference <= margin)
    branches = templates.join(pool, ["host", "family"]).withColumn("apart", ~F.coalesce(alike, F.lit(False)))
    # A branch that stands apart keeps its own counts; the others of its family share theirs.
    branches = branches.withColumn("branch", F.when(F.col("apart"), F.col("template")).otherwise(F.col("family")))
    merged = branches.groupBy("host", "family", "branch", "apart").agg(F.sum("judged").alias("j"), F.sum("blocked").alias("b"))
    purity = (F.col("b") + tree.prior_weight * overall) / (F.col("j") + tree.prior_weight)
    return branches.join(merged, ["host", "family", "branch", "apart"]).select("host", "template", "family", purity.alias("purity"))


def judge_urls(
    df: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", tree: Tree = Tree()
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every row.

    The longest rule that fits decides, else the URL's template. A null or
    malformed URL has an empty host and path and is allowed unless a rule fits.
    Repeated rows count as often as they occur. Other columns are ignored.
    """
    link = F.col("link")
    urls = df.select(F.col(key).alias("id"), F.col(url).alias("link")).withColumns({"host": url_host(link), "path": url_path(link)})
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    urls = urls.withColumn("match", rule) if rules else urls.withColumn("match", F.lit(None).cast("struct<text:string,verdict:string>"))
    rows = _templates(urls.select("id", "host", "path", F.col("match.text").alias("rule"), F.col("match.verdict").alias("judged")), tree)
    learned = F.when(F.col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    return rows.join(_purity(rows, tree), ["host", "template", "family"]).select(
        F.col("id").alias(key), "host", "path", "rule", F.coalesce("judged", learned).alias("verdict"), "template", "purity"
    )
