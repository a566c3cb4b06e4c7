"""Judge URLs by host rules and, where none fits, by a tree of path templates.

The path of a URL is a way through a tree of segments below its host. Segments that vary
from page to page are generalised to a wildcard, so pages of one kind share a template.
Pages that a rule judges are the labels. A template with few or no labels takes evidence
from the rest of its host and from branches with the same segments on other hosts. Sibling
templates with a similar share of blocked labels are merged, and a template is rejected
when its share is so high that evidence of this kind is right about labelled templates.
Everything is a column expression, and only template counts are shuffled besides the URLs'
own rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
         "com/de/": "block"}

# The first two segments, those between them and the last one, and the last one.
TREE_DEPTH = 4
# A level is variable when it has many values and few pages for each.
LEAST_VALUES, MOST_PAGES_A_VALUE = 20, 3.0
PRIOR_PAGES = 10.0
PRIOR_HOSTS = 2.0
MERGE_BANDS = 4
# Of the labelled pages at or above the share that rejects, this part is blocked.
LEAST_PURITY = 0.95
SHARE_STEPS = 50


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for this host or a parent of it whose path starts the URL's path."""
    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    cases = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*cases, F.lit(None).cast("string"))


def tree_levels(path: Column) -> list[Column]:
    """The way through a host's tree: every segment of the path, those in its middle as one step.

    Numbers within a segment never tell kinds of pages apart. Levels that a short path lacks are empty.
    """
    segments = F.filter(F.split(F.regexp_replace(path, "[0-9]+", "*"), "/"), lambda s: s != "")
    middle = F.array_join(F.slice(segments, 3, F.greatest(F.size(segments) - 3, F.lit(0))), "/")
    last = F.when(F.size(segments) > 2, F.element_at(segments, -1))
    return [F.coalesce(level, F.lit("")) for level in (F.get(segments, F.lit(0)), F.get(segments, F.lit(1)), middle, last)]


def borrowed_shares(templates: DataFrame, levels: list[str]) -> DataFrame:
    """Add ``borrowed``, the blocked share that all labels but a template's own suggest for it.

    It starts from the other templates of the host. Branches with the same first segment on
    other hosts, then those with all segments alike, outweigh that; each host counts once.
    """
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("_labelled"), F.sum("bad").alias("_bad"))
    found = templates.join(hosts, "host").withColumn(
        "borrowed", (F.col("_bad") - F.col("bad")) / (F.col("_labelled") - F.col("labelled") + PRIOR_PAGES))
    found = found.drop("_labelled", "_bad")
    for same in (levels[:1], levels):
        branches = templates.where("labelled > 0").groupBy("host", *same).agg(
            (F.sum("bad") / F.sum("labelled")).alias("_own"))
        alike = branches.groupBy(*same).agg(F.count("_own").alias("_hosts"), F.sum("_own").alias("_shares"))
        others = F.coalesce("_hosts", F.lit(0)) - F.col("_own").isNotNull().cast("int")
        shares = F.coalesce("_shares", F.lit(0.0)) - F.coalesce("_own", F.lit(0.0))
        found = (found.join(branches, ["host", *same], "left").join(alike, same, "left")
                 .withColumn("borrowed", (shares + PRIOR_HOSTS * F.col("borrowed")) / (others + PRIOR_HOSTS))
                 .drop("_own", "_hosts", "_shares"))
    return found


def rejecting_share(templates: DataFrame) -> float:
    """The lowest borrowed share, from a half up, above which labelled pages are nearly all blocked."""
    step = F.floor(F.col("borrowed") * SHARE_STEPS).alias("step")
    steps = (templates.where("labelled > 0").groupBy(step)
             .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).where(F.col("step") >= SHARE_STEPS // 2))
    lowest, labelled, bad = SHARE_STEPS // 2, 0, 0
    for row in sorted(steps.collect(), reverse=True):
        labelled, bad = labelled + row.labelled, bad + row.bad
        if bad < LEAST_PURITY * labelled:
            lowest = max(lowest, row.step + 1)
    return lowest / SHARE_STEPS


def judge_urls(pages: DataFrame, rules: dict[str, str], keep: list[str], url_col: str = "url") -> DataFrame:
    """Return the ``keep`` columns with ``host, path, rule, verdict, template, blocked_share``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A NULL URL, or one without
    ``://``, has an empty host and path and is judged like any other template; with no
    labels at all everything without a rule is allowed. Each input row gives one row.
    """
    url = F.col(url_col)
    parts = pages.select(*keep, host_of(url).alias("host"), path_of(url).alias("path"))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumn("rule", rule)
    blocked = F.coalesce(F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"]), F.lit(False))
    levels = {f"s{i}": level for i, level in enumerate(tree_levels(F.col("path")))}
    shaped = parts.withColumns({"blocked": blocked, **levels})
    raw = [f"s{i}" for i in range(TREE_DEPTH)]
    counted = [F.count(F.lit(1)).alias("pages"), F.count("rule").alias("labelled"),
               F.sum(F.col("blocked").cast("bigint")).alias("bad")]
    tree = shaped.groupBy("host", *raw).agg(*counted)

    # From the root down, replace the values of variable levels.
    wild = [f"t{i}" for i in range(TREE_DEPTH)]
    for i in range(TREE_DEPTH):
        above = ["host", *wild[:i]]
        values = tree.groupBy(*above, f"s{i}").agg(F.sum("pages").alias("pages"))
        varied = (values.groupBy(*above).agg(F.count(F.lit(1)).alias("values"), F.avg("pages").alias("each"))
                  .select(*above, ((F.col("values") >= LEAST_VALUES)
                                   & (F.col("each") <= MOST_PAGES_A_VALUE)).alias("_varied")))
        tree = tree.join(varied, above).withColumn(
            wild[i], F.when(F.col("_varied") & (F.col(f"s{i}") != ""), "*").otherwise(F.col(f"s{i}"))).drop("_varied")

    tree = materialize(tree)
    templates = materialize(borrowed_shares(
        tree.groupBy("host", *wild).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")), wild))
    reject = rejecting_share(templates)
    smooth = (F.col("bad") + PRIOR_PAGES * F.col("borrowed")) / (F.col("labelled") + PRIOR_PAGES)
    templates = templates.withColumn("band", F.floor(smooth * MERGE_BANDS))
    # Siblings in one band are too alike to be told apart: they share their labels.
    siblings = ["host", *wild[:-1], "band"]
    merged = templates.groupBy(*siblings).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"),
                                              F.avg("borrowed").alias("borrowed"))
    shares = merged.select(*siblings, smooth.alias("blocked_share"))
    template = F.concat_ws("/", "host", F.filter(F.array(*wild), lambda s: s != ""))
    judged = (tree.select("host", *raw, *wild).join(templates.select("host", *wild, "band"), ["host", *wild])
              .join(shares, siblings).select("host", *raw, template.alias("template"), "blocked_share"))

    by_rule = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), rules,
                     F.when(F.col("blocked_share") >= reject, "block").otherwise("allow"))
    return shaped.join(judged, ["host", *raw], "left").select(
        *keep, "host", "path", "rule", by_rule.alias("verdict"), "template", "blocked_share")


def page_verdicts(spark: SparkSession, base_path: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{base_path}/pages.parquet"), RULES, ["page_id"])
