"""Verdicts on URLs: site rules, and association rules mined from the URLs that site rules decide.

Site rules allow or block hosts and paths. The URLs they decide are labelled examples: FP-growth
finds combinations of URL tokens that go with a verdict, and rules with enough support and
confidence judge all other URLs. What only one site rule supports may be a habit of that site, such as
a language folder: it must also hold when the URLs that no site rule decides count as allowed. Each mined rule is indexed under its rarest token, so a URL is only
held against rules that share a token with it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import stored

#: Share of the labelled URLs that a token combination must occur in, and of those, the share with the verdict.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
#: The verdict where no rule applies.
DEFAULT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that covers a URL: its host or a subdomain, and a start of its path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits.append(F.when(((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host and folders of the path, sorted; numbers and file names are left out."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    folders = F.transform(F.split(F.regexp_extract(path, r"(?s)^/?(.*)/", 1), "/"), lambda x: F.concat(F.lit("/"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, folders), lambda x: x.rlike(r"^.*[^0-9./]"))))


def fitting_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The rows of ``token_sets (tokens, ...)`` with each rule that fits them, as ``needed, verdict, confidence``."""
    spread = rules.withColumn("token", F.explode("tokens"))
    common = spread.groupBy("token").agg(F.count("*").alias("n_rules"))
    index = (spread.join(common, "token").groupBy("tokens", "verdict", "confidence")
             .agg(F.min_by("token", F.struct("n_rules", "token")).alias("token")).withColumnRenamed("tokens", "needed"))
    return (token_sets.withColumn("token", F.explode("tokens")).join(index, "token")
            .where(F.size(F.array_except("needed", "tokens")) == 0))


def general_rules(rules: DataFrame, judged: DataFrame) -> DataFrame:
    """The ``rules`` that several site rules support, or that hold among all URLs if undecided ones are allowed."""
    sets = judged.groupBy("tokens", "rule", "by_rule").agg(F.count("*").alias("n"))
    agreeing = F.when(F.coalesce("by_rule", F.lit(DEFAULT)) == F.col("verdict"), F.col("n")).otherwise(0)
    supporting = F.when(F.col("by_rule") == F.col("verdict"), F.col("rule"))
    held = (fitting_rules(sets, rules).groupBy(F.col("needed").alias("tokens"), "verdict")
            .agg(F.sum("n").alias("n"), F.sum(agreeing).alias("agreeing"), F.count_distinct(supporting).alias("supporting"))
            .where((F.col("supporting") > 1) | (F.col("agreeing") >= MIN_CONFIDENCE * F.col("n"))))
    return rules.join(held.select("tokens", "verdict"), ["tokens", "verdict"], "left_semi")


def mine_rules(judged: DataFrame) -> DataFrame:
    """Rules ``(tokens, verdict, confidence)`` from ``judged (tokens, rule, by_rule)``, without those a shorter rule implies."""
    baskets = judged.where("rule is not null").select(F.array_append("tokens", F.concat(F.lit("="), "by_rule")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets)
    rules = (model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("=")))
             .select(F.array_sort("antecedent").alias("tokens"), F.expr("substring(consequent[0], 2)").alias("verdict"), "confidence"))
    rules = stored(general_rules(stored(rules, "mined-rules"), judged), "general-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"))
    implied = (F.col("verdict") == F.col("same")) & (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0)
    with_token = rules.withColumn("token", F.explode("tokens")).join(shorter.withColumn("token", F.col("part")[0]), "token").where(implied)
    return rules.join(with_token.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """For each of the distinct ``token_sets (tokens)`` that a rule fits, the verdict of the surest, then longest rule."""
    return fitting_rules(token_sets, rules).groupBy("tokens").agg(
        F.max_by("verdict", F.struct("confidence", F.size("needed"), "verdict")).alias("mined"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages (page_id, url)`` as ``page_id, host, path, rule, verdict``, one row for each row.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. ``rule`` is null where none applies; the
    mined rules decide there, and URLs that they do not know are allowed, as are null and malformed
    ones. Without URLs that site rules decide nothing is mined. Other columns are ignored.
    """
    host, path = split_url(F.col("url").cast("string"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = (split.withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
              .withColumn("by_rule", F.element_at(known, F.col("rule"))).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    mined = mine_rules(judged.select("tokens", "rule", "by_rule"))
    other = match_rules(judged.where("rule is null").select("tokens").distinct(), mined)
    return judged.join(other, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "mined", F.lit(DEFAULT)).alias("verdict"))
