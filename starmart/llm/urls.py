"""Allows or blocks web addresses by fixed rules, and by learned path templates where no rule speaks.

Each path becomes a template: numbers, long codes and rare names turn into wildcards, folder by
folder at every depth.  The addresses that the rules decide are labels.  A template's share of blocked
addresses, smoothed by that of the same template on all hosts and then by those of shorter paths,
decides the other addresses.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starmart.session import scratch_path
from starmart.sources.tables import read_table

#: Host and start of the path, and what is done with such addresses; the longest rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Levels of a template; what lies deeper counts as one name on the last level.
MOST_LEVELS = 16
#: A folder name stays in a template if at least this share of its siblings' addresses have it.
COMMON_SHARE = 0.05
#: Sibling templates whose blocked shares differ by less than this many standard errors are merged.
ALIKE_ERRORS = 1.0
#: How many labels the templates above count for.
PRIOR_LABELS = 5.0
#: Templates with a smoothed blocked share from here on are rejected.
REJECT_FROM = 0.5


def host_of(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, with A-Z lower-cased; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, lower)


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits a host or one above it, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _shape(folder: Column) -> Column:
    """A folder name with its variable parts as wildcards: digits, and codes of 16 characters or more."""
    return F.when(folder.rlike(r"^[0-9A-Za-z_-]{16,}$"), F.lit("*")).otherwise(F.regexp_replace(folder, r"\d+", "*"))


def _templates(leaves: DataFrame) -> DataFrame:
    """Adds `template` to rows of host, names and n: the names, level by level, with * for rare ones.

    A name is rare if few addresses under the same template have it, so names below a wildcard are
    counted together.  Each level is stored, which keeps the work in proportion to the levels.
    """
    spark, n_levels = leaves.sparkSession, leaves.agg(F.max(F.size("names"))).first()[0] or 0
    tree = leaves.withColumn("template", F.array().cast("array<string>"))
    for level in range(n_levels):
        named = tree.withColumn("name", F.get("names", F.lit(level)))
        names = named.where("name is not null").groupBy("host", "template", "name").agg(F.sum("n").alias("of_name"))
        every = names.groupBy("host", "template").agg(F.sum("of_name").alias("of_all"))
        kept = names.join(every, ["host", "template"]).select("host", "template", "name", F.when(
            F.col("of_name") >= COMMON_SHARE * F.col("of_all"), F.col("name")).otherwise(F.lit("*")).alias("folder"))
        path = scratch_path(spark, f"url-templates-{level}")
        named.join(kept, ["host", "template", "name"], "left").withColumn("template", F.when(
            F.col("folder").isNull(), F.col("template")).otherwise(F.concat("template", F.array("folder")))).drop(
            "name", "folder").write.parquet(path)
        tree = spark.read.parquet(path)
    return tree


def _judged(tree: DataFrame) -> DataFrame:
    """(host, template, merged, impurity): the smoothed share of blocked addresses of each template."""
    sums = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    share = lambda a, b: F.try_divide(F.col(a), F.col(b))
    leaves = tree.groupBy("host", "template").agg(*sums)
    starts = F.explode(F.transform(F.sequence(F.lit(1), F.size("template")), lambda i: F.slice("template", 1, i))).alias("node")
    nodes = leaves.select("host", "labelled", "blocked", starts).groupBy("host", "node").agg(*sums)
    everywhere = nodes.groupBy("node").agg(F.sum("labelled").alias("e_labelled"), F.sum("blocked").alias("e_blocked"))
    overall = leaves.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0))).first()[0]

    # Labelled siblings merge, and share their labels, where their blocked shares are about the same.
    nodes = nodes.withColumn("above", F.slice("node", F.lit(1), F.size("node") - 1))
    branch = nodes.groupBy("host", "above").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    mean = share("all_blocked", "all_labelled")
    error = F.sqrt((mean * (1 - mean) + 0.01) / F.greatest(F.col("labelled"), F.lit(1)))
    alike = F.coalesce(F.abs(share("blocked", "labelled") - mean) <= ALIKE_ERRORS * error, F.lit(False))
    nodes = nodes.join(branch, ["host", "above"]).select("host", "above", "node", "labelled", "blocked", alike.alias("alike"))
    pooled = nodes.where("alike").groupBy("host", "above").agg(
        F.sum("labelled").alias("p_labelled"), F.sum("blocked").alias("p_blocked"), F.count("*").alias("n_alike"))
    own = lambda c: F.when(F.col("alike"), F.col(f"p_{c}")).otherwise(F.col(c)).alias(c)
    nodes = nodes.join(pooled, ["host", "above"], "left").join(everywhere, "node").select(
        "host", "node", F.struct(F.size("node").alias("level"), "e_labelled", "e_blocked", own("labelled"), own("blocked"),
                                 (F.col("alike") & (F.col("n_alike") > 1)).alias("merged")).alias("counts"))

    # From the whole table down: each level on all hosts, then on this host.
    smoothed = lambda blocked, labelled, above: (blocked + PRIOR_LABELS * above) / (labelled + PRIOR_LABELS)
    levels = F.col("levels")
    return (leaves.select("host", "template", starts).join(nodes, ["host", "node"]).groupBy("host", "template")
            .agg(F.array_sort(F.collect_list("counts")).alias("levels"))
            .select("host", "template", F.element_at(levels, -1)["merged"].alias("merged"), F.aggregate(
                levels, F.lit(float(overall)), lambda above, x: smoothed(
                    x["blocked"], x["labelled"], smoothed(x["e_blocked"], x["e_labelled"], above))).alias("impurity")))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """(page_id, url, host, path, rule, template, verdict) for every row.

    pages: `page_id` and `url`; other columns are ignored.  A null url and one without :// have an
    empty host and path.  `rule` is null where none fits; then the template decides, by the share of
    blocked addresses among the labelled ones of its host and template, of the same template on all
    hosts, of the next shorter path in both ways, and so on up to the whole table, each smoothed by
    the next.  Without any label it allows.  `template` ends in ** where sibling templates merged.

    Everything is counted by host and template before rows meet, so one very common host is no
    burden, and the counts are joined back to the rows.
    """
    rules = RULES if rules is None else rules
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    names = F.filter(F.split(path, "/"), lambda x: x != "")
    verdict = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    rows = (pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
            .withColumn("rule", rule_of(host, path, rules))
            .withColumn("names", F.transform(F.when(F.size(names) == 0, F.array(F.lit(""))).when(
                F.size(names) <= MOST_LEVELS, names).otherwise(F.concat(F.slice(names, 1, MOST_LEVELS - 1), F.array(
                    F.array_join(F.slice(names, MOST_LEVELS, 1 << 20), "/")))), _shape)))
    blocked = F.when(F.col("rule").isNotNull(), (verdict[F.col("rule")] == "block").cast("int")) if rules else F.lit(None).cast("int")
    path_of_leaves = scratch_path(pages.sparkSession, "url-leaves")
    rows.groupBy("host", "names").agg(
        F.count("*").alias("n"), F.count(blocked).alias("labelled"),
        F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked")).write.parquet(path_of_leaves)
    tree = _templates(pages.sparkSession.read.parquet(path_of_leaves))
    leaf = tree.select("host", "names", "template").join(_judged(tree), ["host", "template"])
    shown = F.when(F.col("merged"), F.concat(F.slice("template", F.lit(1), F.size("template") - 1), F.array(F.lit("**")))).otherwise(F.col("template"))
    return rows.join(leaf, ["host", "names"], "left").select(
        "page_id", "url", "host", "path", "rule", F.concat(F.col("host"), F.lit("/"), F.array_join(shown, "/")).alias("template"),
        F.coalesce(verdict[F.col("rule")] if rules else F.lit(None).cast("string"), F.when(
            F.col("impurity") >= REJECT_FROM, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is done with the address of every page, and by which rule or template."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "template")
