"""Secrets in documents: certain ones by their form, doubtful ones by what stands near them.

Passwords, tokens and keys with a clear form are always reported. A login name,
an endpoint or a random-looking string alone proves nothing. Such weak
candidates are reported only if they stand within ``SCOPE`` characters of a
complementary part: a secret next to an identifier or an endpoint, or either of
those next to a secret. What counts is the gap between the two, however long they are.

Everything is a DataFrame expression. Texts are scanned where they are read;
only their keys and the found parts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.common import row_key

SCOPE = 200

# Kind: role, pattern, group whose length counts, least length. The first three kinds are certain.
KINDS = {
    "assign": ("secret", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 8),
    "access": ("identifier", r"AKIA[A-Z0-9]+", 0, 16),
    "hex": ("secret", r"[0-9a-f]{32,}", 0, 32),
    "login": ("identifier", r"""(?i)\b(user_?name|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[^\s"',;]+""",
              0, 1),
    "endpoint": ("endpoint", r"""(?i)\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""", 0, 1),
    "random": ("secret", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]{0,39}[0-9])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}"
                         r"(?![A-Za-z0-9+/])", 0, 40),
}
CERTAIN = ("assign", "access", "hex")
_KIND_NAMES = list(KINDS)


def _found(text: Column, place: int, pattern: str, group: int) -> Column:
    """One struct per match: its kind's and its own number, the characters since the last match, its length.

    ``split`` gives what lies between the matches, so lengths add up to positions.
    """
    expression = F.lit(pattern)
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    values = F.regexp_extract_all(text, expression, F.lit(group)) if group else matches
    each = F.transform(F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value")),
                       lambda x, i: F.struct(F.lit(place).alias("kind"), i.alias("number"),
                                             F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
                                             F.length(x["value"]).alias("value_size")))
    # The stretch after the last match has no match of its own.
    return F.when(text.rlike(pattern), F.filter(each, lambda x: x["size"].isNotNull()))


def _digest_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, _KIND_NAMES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, counts of the certain kinds, and the spans of every document.

    ``base_spans`` and ``spans`` are arrays of ``(start, kind, end)`` in code
    points, end exclusive, sorted; ``spans`` adds the weak candidates that have
    their complement. ``base_text`` and ``span_text`` write them as
    ``kind:start:end``, joined by commas. Null texts count as empty and have no
    spans. Repeated rows each get their row.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    marker = F.array(F.struct(F.lit(-1).alias("kind"), F.lit(0).alias("number"), F.lit(0).alias("gap"),
                              F.lit(0).alias("size"), F.lit(0).alias("value_size")))
    kinds = [F.coalesce(_found(text, place, pattern, group), F.filter(marker, lambda x: F.lit(False)))
             for place, (_, pattern, group, _) in enumerate(KINDS.values())]
    # Each document sends one marker besides its parts, so documents without parts keep their row.
    parts = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"),
                        F.explode(F.concat(marker, *kinds)).alias("part")).select("doc_id", "key", "part.*")
    counted = parts.repartition("key").groupBy(*parts.columns).agg(F.count("*").alias("rows"))
    before = Window.partitionBy("key", "kind").orderBy("number")
    placed = counted.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).withColumn(
        "start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*[F.lit(k[3]) for k in KINDS.values()]), F.col("kind") + 1)
    long_enough = placed.where((F.col("kind") < 0) | (F.col("value_size") >= F.when(F.col("kind") >= 0, least)))
    earlier = Window.partitionBy("key").orderBy("start")
    later = Window.partitionBy("key").orderBy(F.desc("start"))

    def role(*roles: str) -> Column:
        return F.col("kind").isin([n for n, k in enumerate(KINDS.values()) if k[0] in roles])

    def near(*roles: str) -> Column:
        """Whether a part with one of the roles ends or starts within ``SCOPE`` characters."""
        last_end = F.max(F.when(role(*roles), F.col("end"))).over(earlier)
        next_start = F.min(F.when(role(*roles), F.col("start"))).over(later)
        return F.coalesce(F.col("start") - last_end <= SCOPE, F.lit(False)) | F.coalesce(
            next_start - F.col("end") <= SCOPE, F.lit(False))

    certain = F.col("kind").between(0, len(CERTAIN) - 1)
    linked = F.when(role("secret"), near("identifier", "endpoint")).otherwise(near("secret"))
    span = F.struct("start", "kind", "end")
    spans = long_enough.withColumn("linked", linked).groupBy("doc_id", "key").agg(
        F.max(F.when(F.col("kind") < 0, F.col("rows"))).alias("rows"),
        *[F.count(F.when(F.col("kind") == _KIND_NAMES.index(name), 1)).alias(f"n_{name}") for name in CERTAIN],
        F.array_sort(F.collect_list(F.when(certain, span))).alias("base_spans"),
        F.array_sort(F.collect_list(F.when(certain | ((F.col("kind") >= 0) & F.col("linked")), span))).alias("spans"))
    return spans.select("doc_id", *[f"n_{name}" for name in CERTAIN], "base_spans", "spans",
                        _digest_text(F.col("base_spans")).alias("base_text"),
                        _digest_text(F.col("spans")).alias("span_text"),
                        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("rows"))).alias("row")).drop("row")
