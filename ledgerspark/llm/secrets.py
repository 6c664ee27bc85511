"""Secrets in texts, told apart from copied examples by who owns the places they occur in.

Patterns find assignments, access keys and long hexadecimal strings, and further candidates: opaque
strings of mixed letters and digits. Every candidate's distinct owners and repositories are counted
over the corpus. A string that several owners or many repositories hold is an example that was copied
around; one that a single owner holds looks live. Pattern matches are always reported, opaque
strings only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import split_by_ids, stored

#: Each kind of span in the order in which spans that start together are listed. Group 1 is the secret itself.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
    "opaque": r"(?<![A-Za-z0-9+/_=-])((?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,})",
}
#: An assigned value counts from this many characters.
MIN_ASSIGNED = 6
#: A string that more owners or more repositories hold than this is a copied example.
LIVE_OWNERS = 1
LIVE_REPOSITORIES = 3
MASK = "[secret]"


def _candidates(text: Column, kind: str) -> Column:
    """Matches of one kind, leftmost first without overlap, with the distance from the end of one to the next.

    ``\\G`` ties a match to the end of the last, so a text is read once, whatever it holds.
    """
    pattern = PATTERNS[kind]
    stretches = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?{pattern}"), F.lit(0))
    return F.transform(stretches, lambda s, k: F.struct(
        F.lit(list(PATTERNS).index(kind)).alias("kind"), k.alias("number"), F.length(s).alias("reach"),
        F.length(F.regexp_extract(s, pattern, 0)).alias("length"),
        F.length(F.regexp_extract(s, pattern, 1)).alias("size"),
        F.xxhash64(F.regexp_extract(s, pattern, 1)).alias("secret")))


def find_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per document of ``docs (doc_id, text)`` with its ``spans``.

    ``spans`` lists ``kind``, ``start``, ``end`` (characters, end exclusive) and ``live``, ordered by
    start and kind. Null and empty texts have none. Null owners count as one owner, null repositories
    as one repository. Repeated rows of a ``doc_id`` count once. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.concat(*[_candidates(text, kind) for kind in PATTERNS])
    scanned = stored(docs.select("doc_id", F.coalesce(owner, F.lit("")).alias("owner"),
                                 F.coalesce(repository, F.lit("")).alias("repository"), found.alias("found"))
                     .dropDuplicates(["doc_id"]), "secret-candidates")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("number")
    spans = (scanned.select("doc_id", "owner", "repository", F.inline("found"))
             .withColumn("end", F.sum("reach").over(so_far)).withColumn("start", F.col("end") - F.col("length"))
             .where(f"kind != 0 or size >= {MIN_ASSIGNED}"))
    usage = (spans.select("secret", "owner", "repository").distinct().groupBy("secret")
             .agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")))
    live = (F.col("owners") <= LIVE_OWNERS) & (F.col("repositories") <= LIVE_REPOSITORIES)
    name = F.element_at(F.array(*map(F.lit, PATTERNS)), F.col("kind") + 1)
    reported = spans.join(usage, "secret").withColumn("live", live).where("live or kind != 3").select(
        "doc_id", F.struct("start", F.col("kind").alias("rank"), "end", name.alias("kind"), "live").alias("span"))
    by_document = reported.groupBy("doc_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return scanned.select("doc_id").join(by_document, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(by_document.schema["spans"].dataType)))


def mask_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """``docs`` with all columns, each reported span in ``text`` replaced by a mark; overlapping spans share one."""
    spans = (find_secrets(docs, owner, repository).select("doc_id", F.inline("spans"))
             .withColumn("from", F.coalesce(F.max("end").over(
                 Window.partitionBy("doc_id").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    keeps = stored(spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.expr("start >= from"), F.struct("from", "start")))).alias("_keeps"),
        F.max("end").alias("_rest")), "secret-spans")
    possible, others = split_by_ids(docs, keeps)
    # Columns are named by their table: the documents may have columns of the same names.
    text, rest = F.col("d.text"), F.col("s._rest")
    kept = F.transform("s._keeps", lambda k: F.substring(text, k["from"] + 1, k["start"] - k["from"]))
    masked = F.concat(F.array_join(kept, MASK), F.lit(MASK), F.substr(text, rest + 1))
    columns = [F.when(rest.isNull(), text).otherwise(masked).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return others.union(possible.alias("d").join(keeps.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left").select(columns))
