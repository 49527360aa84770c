"""Allow and block lists for URLs, extended to unseen pages by path templates.

The path segments of a host's URLs form a tree. Segments with digits count as one wildcard, and so do, at every node,
the branches that have few pages each; a branch with enough pages keeps its name however many others there are.
Paths are followed to their end. Pages that a rule judges are the labels. On every level, sibling branches whose
blocked shares do not differ significantly are merged. A template's blocked share is smoothed towards that of the branch
above it, up to the host's and that of all hosts, and the template is rejected where the share is high.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.tables import stored

BRANCH_PAGES = 20
SMOOTHING = 2.0
REJECT_FROM = 0.8
SIGNIFICANT = 1.96
WILDCARD = "*"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Judges a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``; null where none does."""
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit(f".{rule.host}"))
        found = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(fits & F.startswith(F.col("path"), F.lit(rule.path)), found).otherwise(out)
    return out


def _segments(path: Column) -> Column:
    """The segments of a path; one with a digit is a wildcard."""
    parts = F.filter(F.split(path, "/"), lambda part: part != "")
    return F.transform(parts, lambda part: F.when(part.rlike("[0-9]"), WILDCARD).otherwise(part))


def _rate(blocked: Column, judged: Column, prior: Column | float) -> Column:
    return (blocked + SMOOTHING * prior) / (judged + SMOOTHING)


def path_templates(paths: DataFrame) -> DataFrame:
    """Add each path's ``template``, from the root down. Takes host, segments and their number of ``pages``.

    A template ends with its path, or below a node with too few pages for any branch of their own.
    """
    rows, done, level = stored(paths.withColumn("template", F.array().cast("array<string>")), "paths"), [], 0
    while not rows.isEmpty():
        ended = F.size("segments") == level
        done.append(rows.where(ended))
        longer = rows.where(~ended).withColumn("segment", F.get("segments", F.lit(level)))
        branches = stored(longer.groupBy("host", "template", "segment").agg(F.sum("pages").alias("own_pages")), "branches")
        nodes = branches.groupBy("host", "template").agg(F.sum("own_pages").alias("node_pages"))
        sized = stored(branches.join(nodes, ["host", "template"]), "sized-branches")  # written, so that a join can split a hot one
        placed = stored(longer.join(sized, ["host", "template", "segment"]), "placed-paths")
        small = F.col("node_pages") < BRANCH_PAGES
        done.append(placed.where(small).select(*rows.columns))
        name = F.when(F.col("own_pages") >= BRANCH_PAGES, F.col("segment")).otherwise(WILDCARD)
        rows = placed.where(~small).withColumn("template", F.concat("template", F.array(name))).select(*rows.columns)
        level += 1
    return reduce(DataFrame.unionByName, done) if done else rows


def merged_branches(leaves: DataFrame) -> DataFrame:
    """(host, node, b, n): blocked and judged pages of each node together with the siblings that it is merged with.

    Takes host, template, blocked and judged. A branch stands alone if its blocked share differs significantly from
    that of all its siblings together, or if nothing is known about it.
    """
    level = F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")
    nodes = leaves.select("host", "template", "blocked", "judged", level).groupBy(
        "host", F.expr("slice(template, 1, level)").alias("node"), F.expr("slice(template, 1, greatest(level - 1, 0))").alias("above"), "level"
    ).agg(F.sum("blocked").alias("blocked"), F.sum("judged").alias("judged"))
    nodes = stored(nodes, "url-nodes")
    family = ["host", "above", "level"]
    all_of = nodes.groupBy(*family).agg(F.sum("blocked").alias("all_blocked"), F.sum("judged").alias("all_judged"))
    share = F.col("all_blocked") / F.greatest("all_judged", F.lit(1))
    spread = F.sqrt(share * (1 - share) / F.greatest("judged", F.lit(1)))
    alone = (F.col("judged") == 0) | (F.abs(F.col("blocked") / F.greatest("judged", F.lit(1)) - share) > SIGNIFICANT * spread)
    nodes = stored(nodes.join(all_of, family).withColumn("alone", alone), "url-siblings")
    together = nodes.where("NOT alone").groupBy(*family).agg(F.sum("blocked").alias("b"), F.sum("judged").alias("n"))
    return nodes.join(together, family, "left").select(
        "host", "node", F.when(F.col("alone"), F.col("blocked")).otherwise(F.col("b")).alias("b"),
        F.when(F.col("alone"), F.col("judged")).otherwise(F.col("n")).alias("n"),
    )


def rejected_paths(urls: DataFrame) -> DataFrame:
    """(host, segments, rejected) of all paths seen.

    Takes host, segments and ``blocked``: 1 or 0 for a page that a rule judges, null for others.
    """
    paths = urls.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"), F.count("blocked").alias("judged")
    )
    tree = stored(path_templates(paths), "url-templates")
    leaves = stored(tree.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("judged").alias("judged")), "url-leaves")
    overall = leaves.agg(F.sum("blocked").alias("b"), F.sum("judged").alias("n")).first()
    base = (overall["b"] or 0) / overall["n"] if overall["n"] else 0.0

    level = F.explode(F.sequence(F.lit(0), F.size("template"))).alias("level")
    way = leaves.select("host", "template", level).withColumn("node", F.expr("slice(template, 1, level)"))
    steps = way.join(merged_branches(leaves), ["host", "node"]).groupBy("host", "template").agg(
        F.array_sort(F.collect_list(F.struct("level", "b", "n"))).alias("steps")
    )
    rate = F.aggregate("steps", F.lit(float(base)), lambda above, step: _rate(step["b"], step["n"], above))
    verdicts = stored(steps.select("host", "template", (rate >= REJECT_FROM).alias("rejected")), "url-verdicts")
    return stored(tree.join(verdicts, ["host", "template"]).select("host", "segments", "rejected"), "rejected-paths")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page by its longest fitting rule, else by the template of its path.

    Takes ``page_id`` and ``url``. Returns page_id, host, path, rule and verdict (allow or block), one row
    per input row. A null URL or one without ``://`` has an empty host and path and is allowed, unless
    pages of that kind are blocked by a rule.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("found", longest_rule(rules)).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("given"),
        _segments(F.col("path")).alias("segments"),
    )
    rejected = rejected_paths(urls.withColumn("blocked", (F.col("given") == "block").cast("int")))
    guess = F.when(F.col("rejected"), "block").otherwise("allow")
    return urls.join(rejected, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", guess).alias("verdict")
    )
