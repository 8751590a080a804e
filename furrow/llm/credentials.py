"""Secrets in texts, and credentials whose parts are told only by each other's company.

Some secrets are plain by their form: assignments to a password, access keys, long hexadecimal
strings. Others are weak: a user name, a short password or a host alone says little. Weak parts are
reported only where parts that complete them stand in the same paragraph and close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from furrow.workspace import materialize

GIVEN = r"""["']?\x20*[:=]\x20*["']?"""
NAMED = r"(?i:password|passwd|secret|token|api_?key)" + GIVEN

#: Kinds that are reported wherever they stand, in the order in which equal starts are listed.
PLAIN = {
    "assign": NAMED + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: Kinds that need company: who asks, with what, and where.
WEAK = {
    "identifier": r"\b(?i:user_?name|user|login|account|client_?id|access_?key_?id)" + GIVEN + r"[A-Za-z0-9@._+-]{3,}",
    "secret": r"\b(?:(?i:pass|pwd|passphrase|credential|secret_?key|secret_?access_?key|private_?key)" + GIVEN + r"[^\s\"',;]{4,}|(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=]))",
    "endpoint": r"\b(?:(?:https?|ftps?|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?|s3)://[^\s\"'<>]{4,}|(?i:host|hostname|server|endpoint)" + GIVEN + r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?)",
}
KINDS = (*PLAIN, *WEAK)
PARAGRAPH = "paragraph"
#: A value of this length makes an assignment a secret by itself; a shorter one is a weak secret.
VALUE_LENGTH = 8


def places(text: Column, kind: str, pattern: str) -> Column:
    """Every match of ``pattern``: its kind, the characters between it and the one before, its length, and whether it is plain.

    What stands between the matches is what splitting at them leaves. No part of the text is returned.
    """
    long_enough = lambda m: F.length(F.regexp_replace(m, F.lit("^" + NAMED), F.lit(""))) >= VALUE_LENGTH
    plain = long_enough if kind == "assign" else lambda m: F.lit(kind in PLAIN)
    found = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda m, before: F.struct(F.lit(kind).alias("kind"), F.length(before).alias("gap"), F.length(m).alias("size"), plain(m).alias("plain")),
    )
    return F.filter(found, lambda p: p["size"].isNotNull())  # the last piece has no match after it


def _nearest(role: str) -> Column:
    """Characters between a part and the nearest one of ``role`` in its paragraph, below 0 if they overlap; null if there is none.

    Parts are swept in both directions, so that no pair of them is ever formed.
    """
    before = Window.partitionBy("row", "scope").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row", "scope").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    is_role = F.col("role") == role
    behind = F.col("start") - F.max(F.when(is_role, F.col("end"))).over(before)
    ahead = F.min(F.when(is_role, F.col("start"))).over(after) - F.col("end")
    return F.least(behind, ahead)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 300) -> DataFrame:
    """``doc_id``, ``base`` (plain secrets) and ``linked`` (weak parts in company) for every row.

    Both are arrays of ``kind``, ``start``, ``end``, in characters, ends exclusive, ordered by start and then
    by the order of ``KINDS``. Within a kind matches do not overlap. A weak secret is reported if an identifier
    is at most ``reach`` characters away in its paragraph, an identifier if a secret is, and an endpoint
    if both are; plain secrets count as company, access keys as identifiers. Weak parts that
    overlap a plain secret are left out. Null and empty texts have no spans; rows with equal ids
    stay apart.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    seen = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"), body.alias("body"))
    every = F.concat(*[places(F.col("body"), kind, pattern) for kind, pattern in (PLAIN | WEAK).items()])
    seen = seen.withColumn("found", every)
    breaks = places(F.col("body"), PARAGRAPH, r"\n[ \t\r]*\n")
    # Written once: row numbers must not change between the uses below. Paragraphs matter only to weak parts.
    seen = materialize(
        seen.select("doc_id", "row", F.when(F.exists("found", lambda p: ~p["plain"]), F.concat("found", breaks)).otherwise(F.col("found")).alias("found")),
        "places",
    )

    by_kind = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        seen.select("row", F.posexplode("found").alias("at", "part"))
        .select("row", "at", "part.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(by_kind))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("scope", F.count(F.when(F.col("kind") == PARAGRAPH, 1)).over(in_order))
        .withColumn("taken", F.max(F.when(F.col("plain"), F.col("end"))).over(in_order))
        .withColumn("next", F.min(F.when(F.col("plain"), F.col("start"))).over(backwards))
        .where(F.col("kind") != PARAGRAPH)
        .where(F.col("plain") | ~F.coalesce((F.col("taken") > F.col("start")) | (F.col("next") < F.col("end")), F.lit(False)))
    )
    roles = F.when(F.col("kind").isin("access", "identifier"), "who").when(F.col("kind") == "endpoint", "where").otherwise("what")
    parts = parts.withColumn("role", roles)
    who, what = (F.coalesce(_nearest(role) <= reach, F.lit(False)) for role in ("who", "what"))
    parts = parts.withColumns({"who": who, "what": what}).where(
        F.col("plain") | ((F.col("role") == "who") & F.col("what")) | ((F.col("role") == "what") & F.col("who")) | (F.col("who") & F.col("what"))
    )
    parts = parts.withColumn("kind", F.when((F.col("kind") == "assign") & ~F.col("plain"), "secret").otherwise(F.col("kind")))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    spans = parts.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", order, "end", "kind", "plain"))).alias("spans"))

    def listed(plain: bool) -> Column:
        chosen = F.filter("spans", lambda s: s["plain"] == plain)
        return F.coalesce(F.transform(chosen, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))), F.array())

    return seen.select("doc_id", "row").join(spans, "row", "left").select("doc_id", listed(True).alias("base"), listed(False).alias("linked"))
