"""Credentials in document texts, found with SQL functions only.

Assignments, access ids and long hexadecimal strings are reported wherever they stand. Weaker
signs (a random-looking string, the address of a service) are reported only if a part that
complements them stands nearby, as the parts of one credential do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
#: Patterns of whole finds. A find of the first three kinds needs no company.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"https?://[A-Za-z0-9.-]+\.[a-z]{2,}(?::[0-9]+)?",
}
#: A cheap test that a text can hold a find of the kind at all.
HINTS = {"assign": r"(?i)(?:passw|secret|token|api_?key)", "access": "AKIA", "endpoint": "://"}
#: Which kinds complete a weak one.
PARTNERS = {"random": ["assign", "access", "endpoint"], "endpoint": ["assign", "access", "random"]}
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _finds(text: Column, kind: str) -> Column:
    """Spans of a pattern's matches, in code points.

    Splitting at a pattern gives what lies between its matches, so the lengths of both lists
    add up to the positions.
    """
    groups = [F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(g))
              for g in ((0, 2) if kind == "assign" else (0, 0))]
    sizes = F.arrays_zip(F.transform(F.split(text, PATTERNS[kind], -1), F.length).alias("gap"),
                         *(F.transform(g, F.length).alias(n) for g, n in zip(groups, ("size", "value"))))

    def add(done: Column, one: Column) -> Column:
        begin = done["at"] + one["gap"]
        end = begin + one["size"]
        span = F.struct(begin.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"),
                        F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(one["value"] >= 6, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(sizes, start, add, lambda done: done["spans"])
    return F.when(text.rlike(HINTS.get(kind, PATTERNS[kind])), found).otherwise(none)


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Spans of credentials in every text: (doc_id, strong, linked), one row per input row.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``strong`` holds the assignments
    whose value has 6 characters or more, the access ids and the long hexadecimal strings;
    ``linked`` the weak candidates with a complementary part within ``scope`` characters. A part
    that overlaps the candidate doesn't complement it. Both are sorted arrays of (start, rank,
    kind, end) in code points, the end exclusive. Null and empty texts have none.

    Parts of one credential never stand in different documents, so the join of the intervals
    stays inside each row and nothing is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = found.select("*", *(_finds(F.col("text"), k).alias(k) for k in HINTS), _finds(F.col("text"), "hex").alias("hex"))
    # A random-looking string counts only beside another part, so other texts aren't searched.
    found = found.withColumn("random", F.when(
        F.size("assign") + F.size("access") + F.size("endpoint") > 0, _finds(F.col("text"), "random")).otherwise(F.array().cast(SPAN)))

    def near(weak: str) -> Column:
        others = F.concat(*(F.col(k) for k in PARTNERS[weak]))
        return F.filter(F.col(weak), lambda w: F.exists(others, lambda o: (
            o["start"].between(w["end"], w["end"] + scope) | o["end"].between(w["start"] - scope, w["start"]))))

    return found.select("doc_id", F.array_sort(F.concat("assign", "access", "hex")).alias("strong"),
                        F.array_sort(F.concat(*map(near, PARTNERS))).alias("linked"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
