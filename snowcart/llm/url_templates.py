"""URL filtering by rules first and by a tree of path templates for the rest.

Rules name a host and the start of a path; they hold for all subdomains, and
the longest one decides.  URLs that no rule fits are judged by the templates
of their host:

1. Paths are a tree of segments under their host.  Segments that vary freely
   (numbers, long tokens, or one of many rare names in its place) become ``*``,
   so that ``/en/728`` and ``/en/91`` are one template ``/en/*``.
2. Sibling templates, alike but for one segment, merge when their shares of
   blocked URLs don't differ by more than chance, which gives rare templates
   the evidence of their kind.  Templates without labelled URLs have nothing that
   sets them apart from their kind and take its evidence too.
3. URLs with a known label count for or against their template.  A template is
   rejected when its blocked share reaches a limit.  The share is smoothed by that
   of the host, and the host's by that of all labelled URLs, so that a few labels
   of one sort don't settle a verdict.

Defined results: a null URL, or one without ``://``, has an empty host and
path, fits no rule and is allowed.  A template is allowed if no labelled URL of its
host is of its kind.  Repeated rows count as often as they
occur.  All other columns stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowcart.llm.columns import unused_names

from snowcart.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateRules:
    """Limits for generalising, merging and rejecting templates."""

    #: A name is rare in its place if it has less than this share of the URLs there.
    rare_share: float = 0.02
    #: Standard errors by which similar branches may differ.
    similar: float = 2.0
    #: Labelled URLs that the share of the level above weighs as much as.
    smoothing: float = 4.0
    reject_share: float = 0.6


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _shape(segment: Column) -> Column:
    """``*`` for segments that are numbers, dates or long mixed tokens; an extension stays."""
    return F.regexp_replace(segment, r"^(?=[^.]*\d)[\w~%=+-]+(?=$|\.[a-z]{2,5}$)|^[\w~%=+-]{33,}(?=$|\.[a-z]{2,5}$)", "*")


def judge_templates(paths: DataFrame, rules: TemplateRules = TemplateRules(), depth: int = 4) -> DataFrame:
    """(host, path, template, verdict) for each distinct row of ``paths(host, path, label)``.

    ``label`` is allow, block or null.  Segments beyond ``depth`` count as one.
    """
    counted = paths.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("label").alias("known"), F.count_if(F.col("label") == "block").alias("blocked")
    )
    spark, run = paths.sparkSession, new_run_dir(paths.sparkSession, "url-templates")
    # One step per level: what stands above is settled, and rare names in this place become a wildcard.
    tree = counted.withColumn("parts", F.transform(F.split("path", "/", depth + 1), _shape)).withColumn("template", F.lit(""))
    for level in range(1, depth + 1):
        name = F.coalesce(F.get("parts", F.lit(level)), F.lit(None).cast("string"))
        # Each level reads the tree three times, so it's written once rather than derived anew.
        tree.withColumn("name", name).write.parquet(f"{run}/level-{level}")
        tree = spark.read.parquet(f"{run}/level-{level}")
        names = tree.where("name is not null").groupBy("host", "template", "name").agg(F.sum("n").alias("of_name"))
        places = names.groupBy("host", "template").agg(F.sum("of_name").alias("of_place"))
        rare = names.join(places, ["host", "template"]).where(F.col("of_name") < rules.rare_share * F.col("of_place"))
        rare = rare.select("host", "template", "name", F.lit(True).alias("rare"))
        tree = tree.join(rare, ["host", "template", "name"], "left")
        step = F.when(F.col("rare"), "*").otherwise(F.col("name"))
        tree = tree.withColumn("template", F.concat("template", F.coalesce(F.concat(F.lit("/"), step), F.lit("")))).drop("rare")
    tree.select("host", "path", "template", "n", "known", "blocked").write.parquet(f"{run}/templates")
    tree = spark.read.parquet(f"{run}/templates")

    sums = lambda: [F.sum(c).alias(c) for c in ("known", "blocked")]
    templates = tree.groupBy("host", "template").agg(*sums())
    hosts = templates.groupBy("host").agg(F.sum("known").alias("host_known"), F.sum("blocked").alias("host_blocked"))
    # Siblings agree in all but their first segment.
    kind = F.regexp_replace("template", r"^/[^/]*(?=/)", "/?")
    kinds = templates.where("known > 0").groupBy("host", kind.alias("kind")).agg(
        F.sum("known").alias("kind_known"), F.sum("blocked").alias("kind_blocked")
    )
    seen = templates.withColumn("kind", kind).join(kinds, ["host", "kind"], "left").join(hosts, "host")
    pooled = F.col("kind_blocked") / F.col("kind_known")
    error = F.sqrt(F.try_divide(pooled * (1 - pooled), F.col("known")))
    apart = F.abs(F.try_divide(F.col("blocked"), F.col("known")) - pooled) > rules.similar * error
    own = F.coalesce(apart, F.lit(False)) | F.col("kind_known").isNull()
    known = F.when(own, F.col("known")).otherwise(F.col("kind_known"))
    blocked = F.when(own, F.col("blocked")).otherwise(F.col("kind_blocked"))
    all_known, all_blocked = hosts.agg(F.sum("host_known"), F.sum("host_blocked")).first()
    overall = all_blocked / all_known if all_known else 0.0
    prior = (F.col("host_blocked") + rules.smoothing * overall) / (F.col("host_known") + rules.smoothing)
    share = (blocked + rules.smoothing * prior) / (known + rules.smoothing)
    verdict = F.when((known > 0) & (share >= rules.reject_share), "block").otherwise("allow")
    return tree.select("host", "path", "template").join(
        seen.select("host", "template", share.alias("blocked_share"), verdict.alias("verdict")), ["host", "template"]
    )


def filter_urls(
    pages: DataFrame, url: str, rules: list[Rule], how: TemplateRules = TemplateRules(), into: str = "url_filter"
) -> DataFrame:
    """``pages`` with a struct column ``into``: host, path, rule, template, blocked_share and verdict."""
    host, path = url_parts(F.col(url))
    parted = pages.withColumn(into, F.struct(host.alias("host"), path.alias("path")))
    rule, label = longest_rule(F.col(into)["host"], F.col(into)["path"], rules)
    parted = parted.withColumn(into, F.struct(f"{into}.*", rule.alias("rule"), label.alias("label")))
    judged = judge_templates(parted.select(f"{into}.host", f"{into}.path", f"{into}.label"), how)
    address, by_template = unused_names(parted, "address", "by_template")
    judged = judged.select(
        F.struct("host", "path").alias(address), F.struct("template", "blocked_share", "verdict").alias(by_template)
    )
    joined = parted.join(judged, F.struct(f"{into}.host", f"{into}.path") == F.col(address), "left")
    verdict = F.coalesce(F.col(into)["label"], F.col(by_template)["verdict"], F.lit("allow"))
    found = F.struct(
        *[F.col(into)[c].alias(c) for c in ("host", "path", "rule")],
        *[F.col(by_template)[c].alias(c) for c in ("template", "blocked_share")],
        verdict.alias("verdict"),
    )
    return joined.select(*[c for c in pages.columns if c != into], found.alias(into))
