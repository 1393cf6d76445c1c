"""Which addresses to crawl or keep: rules made by hand, and templates of paths learnt from them.

Addresses that a rule decides are labelled examples. For every host a tree of path segments grows
from the top: segments that few addresses share become wildcards, and branches that go on alike are
merged. A path's way down the tree is its template. Addresses that no rule fits are blocked if nearly
all labelled addresses of their template are.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import stored
from kestrel.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"
#: Rules by host and path: each holds for the host, its subdomains and all longer paths.
HAND_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}

#: A segment keeps its name if this many different paths, and this share of its siblings', have it.
LEAST_PATHS = 10
LEAST_SHARE = 0.02
#: Branches whose continuations diverge by no more bits than this are one branch.
ALIKE = 0.05
#: Segments from here on are one wildcard.
DEPTH = 12
#: A template is blocked from this smoothed share of blocked addresses on.
LEAST_PURITY = 0.9


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, part), F.lit("")) for part in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    cases = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        cases.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def divergence(left: np.ndarray, right: np.ndarray) -> float:
    """Jensen-Shannon divergence of two lists of counts, in bits."""
    left, right = left / left.sum(), right / right.sum()
    middle = (left + right) / 2
    return sum(float((side[side > 0] * np.log2(side[side > 0] / middle[side > 0])).sum()) / 2
               for side in (left, right))


def merged_branches(branches: Iterable[tuple[str, np.ndarray]]) -> dict[str, str]:
    """Names of sibling branches after those that go on alike are merged, the largest first."""
    groups: list[tuple[np.ndarray, list[str]]] = []
    for segment, onward in sorted(branches, key=lambda branch: (-branch[1].sum(), branch[0])):
        for at, (counts, members) in enumerate(groups):
            if divergence(counts, onward) <= ALIKE:
                groups[at] = counts + onward, [*members, segment]
                break
        else:
            groups.append((onward, [segment]))
    return {segment: members[0] if len(members) == 1 else "{" + "|".join(sorted(members)) + "}"
            for _, members in groups for segment in members}


def _merged(node: pd.DataFrame) -> pd.DataFrame:
    names = merged_branches((s, np.array(o, float)) for s, o in zip(node["segment"], node["onward"]))
    return node[["host", "template", "segment"]].assign(name=node["segment"].map(names))


def path_templates(paths: DataFrame) -> DataFrame:
    """The template of every path: ``host``, ``path``, ``labelled``, ``bad`` and ``template``.

    ``paths`` has one row for each host and path, with the numbers of its labelled addresses and of
    the bad ones among them. Digits in segments count as ``#``. The tree grows a level at a time for
    all hosts together; each level's branches are counted before they are shuffled.
    """
    rows = paths.select("host", "path", "labelled", "bad", F.lit("").alias("template"), F.slice(F.split(
        F.regexp_replace("path", "[0-9]+", "#"), "/"), 2, 2**31 - 1).alias("rest"))
    for level in range(DEPTH):
        rows = stored(rows, "templates")
        open_rows = rows.where(F.size("rest") > level).withColumn("segment", F.col("rest")[level])
        if open_rows.isEmpty():
            return rows.drop("rest")
        after = F.get("rest", F.lit(level + 1))
        shapes = [after.isNull(), after == "", after.contains("#"), ~after.contains("#") & (after != "")]
        labels = [F.col("labelled") == 0, F.col("bad") * 2 > F.col("labelled"),
                  (F.col("labelled") > 0) & (F.col("bad") * 2 <= F.col("labelled"))]
        branches = open_rows.groupBy("host", "template", "segment").agg(
            F.count("*").alias("size"),
            F.array(*[F.count(F.when(shape & label, 1)) for shape in shapes for label in labels]).alias("onward"))
        nodes = branches.groupBy("host", "template").agg(F.sum("size").alias("all"))
        named = (branches.where(F.col("size") >= LEAST_PATHS).join(nodes, ["host", "template"])
                 .where(F.col("size") >= LEAST_SHARE * F.col("all"))
                 .groupBy("host", "template").applyInPandas(  # at most 1 / LEAST_SHARE branches
                     _merged, "host string, template string, segment string, name string"))
        step = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
        rows = (rows.withColumn("segment", F.get("rest", F.lit(level)))
                .join(named, ["host", "template", "segment"], "left")
                .withColumn("template", F.when(F.size("rest") > level, step).otherwise(F.col("template")))
                .select(rows.columns))
    return rows.withColumn("template", F.when(F.size("rest") > DEPTH, F.concat("template", F.lit("/**")))
                           .otherwise(F.col("template"))).drop("rest")


def judge_urls(pages: DataFrame, rules: dict[str, str] = HAND_RULES, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Verdict on every address: the longest fitting rule's, else its template's.

    Returns the id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict``, ``template`` and
    ``purity``, the template's smoothed share of blocked addresses among those that rules decide. An
    address that is NULL or has no ``://`` has an empty host and path and takes part like any other.
    Repeated rows keep a row each; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    given = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()],
                       F.lit(None).cast("string"))
    rows = rows.withColumn("given", given)
    templates = stored(path_templates(rows.groupBy("host", "path").agg(
        F.count("given").alias("labelled"), F.count(F.when(F.col("given") == BLOCK, 1)).alias("bad"))), "templates")
    purity = templates.groupBy("host", "template").agg(
        ((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("purity"))
    learnt = templates.join(purity, ["host", "template"]).select("host", "path", "template", "purity")
    own = F.when(F.col("purity") >= LEAST_PURITY, BLOCK).otherwise(ALLOW)
    return rows.join(learnt, ["host", "path"]).select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("given", own).alias("verdict"),
        "template", "purity")


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(read_table(spark, data_dir, "pages"))
