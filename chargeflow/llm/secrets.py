"""Secret scans that link the parts of a credential.

Strong patterns are reported wherever they occur.  Weak candidates (a random
looking token, a user or client name, a service address) are common in clean
text, so they are reported only where complementary parts stand close together.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table, text_key, written

#: Kind to pattern.  Order is the tie order of spans that start together.
STRONG = {
    "assign": r"""((?=[pPsStTaA])(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
WEAK = {
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{32})(?=[A-Za-z+/_-]{0,60}[0-9])(?=[a-z0-9+/_-]{0,60}[A-Z])"
              r"(?=[A-Z0-9+/_-]{0,60}[a-z])[A-Za-z0-9+/_-]{32,88}={0,2}(?![A-Za-z0-9+/=_-])",
    "identifier": r"""(?=[uUlLcCaA])(?<![A-Za-z0-9])(?i:user(?:name)?|login|client_?id|account(?:_?name)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""",
    "endpoint": r"(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._~:@-]+",
}
KINDS = (*STRONG, *WEAK)
SHORTEST_ASSIGNED = 6
SCOPE_CHARS = 400

_SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Appending to an array copies it, so matches are placed in blocks of this many.
_BLOCK = 256


def pattern_spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of one kind as ``(start, kind, end)``, in code points.

    The text between matches gives their positions, so a text is split only if
    it has a match at all.
    """
    pattern = (STRONG | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    order = F.lit(KINDS.index(kind))
    if kind == "assign":
        long_enough = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)),
                                  lambda value: F.length(value) >= SHORTEST_ASSIGNED)
    else:
        long_enough = F.transform(found, lambda value: F.lit(True))
    step = "struct<at:int,spans:" + _SPANS + ">"

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.array(F.struct(start.alias("start"), order.alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["ok"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans")).cast(step)

    parts = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("found"),
                         long_enough.alias("ok"))
    # Within the one-element array all blocks share one evaluation of the parts.
    blocks = F.transform(F.array(parts), lambda once: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(once) - 1) / _BLOCK).cast("int")),
        lambda n: F.slice(once, n * _BLOCK + 1, F.lit(_BLOCK))))[0]
    all_blocks = f"struct<at:int,spans:array<{_SPANS}>>"

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans")).cast(step)
        placed = F.aggregate(block, start, add)
        return F.struct(placed["at"].alias("at"), F.concat(state["spans"], F.array(placed["spans"]))
                        .alias("spans")).cast(all_blocks)

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans")).cast(all_blocks)
    spans = F.aggregate(blocks, start, add_block, lambda state: F.flatten(state["spans"]))
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPANS))


def linked_parts(spans: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """Weak candidates that complementary parts stand close to: ``id, linked``.

    ``spans`` has a unique ``id`` and ``strong`` and ``weak`` span arrays.  Parts are
    identifiers (access keys count), secrets (assigned ones count) and endpoints.
    A weak secret needs an identifier within ``scope`` characters, a weak
    identifier a secret, and an endpoint is reported where it stands near both.

    An interval join by cells of ``scope`` characters: of each part type, only the
    first and the last in a cell can be the nearest to a span in a
    neighbouring cell, so a text full of parts adds two per cell, not all pairs.
    """
    role = F.expr("case kind when 0 then 'secret' when 1 then 'identifier' when 3 then 'secret' "
                  "when 4 then 'identifier' when 5 then 'endpoint' end")
    cell = F.floor(F.col("start") / scope)
    parts = (spans.filter(F.size("weak") > 0)
             .select("id", F.explode(F.concat("strong", "weak")).alias("p")).select("id", "p.*")
             .filter("kind <> 2").select("*", role.alias("role"), cell.alias("cell")))
    edges = (parts.filter("role <> 'endpoint'").groupBy("id", "cell", "role")
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    near = edges.select("id", F.explode(F.array([F.col("cell") + i for i in (-1, 0, 1)])).alias("cell"),
                        F.col("role").alias("other"), "first", "last")
    distance = F.least(F.abs(F.col("start") - F.col("first")), F.abs(F.col("start") - F.col("last")))
    weak = parts.filter("kind >= 3")
    joined = (weak.join(near, ["id", "cell"])
              .filter((F.col("role") != F.col("other"))
                      & ((distance <= scope) | F.col("start").between(F.col("first"), F.col("last")))))
    others = joined.groupBy("id", "start", "kind", "end", "role").agg(
        F.count_distinct("other").alias("n"))
    return (others.filter("n >= case role when 'endpoint' then 2 else 1 end")
            .groupBy("id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked")))


def secret_spans(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``doc_id, strong, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``strong`` holds the spans of the strong patterns and ``spans`` these and the
    linked weak ones, both ordered by start and then kind.  A weak candidate
    that overlaps a strong span is that span's text and is not repeated.  Null
    and empty texts have no spans.  Repeated rows each get their own.
    """
    none = F.array().cast(_SPANS)
    named = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    strong = named.select("*", *[pattern_spans(text, kind).alias(kind) for kind in (*STRONG, "identifier")])
    # Every link has an identifier, so other weak parts are looked for only beside one.
    weak = F.when(F.size("identifier") + F.size("access") > 0, F.concat(
        "identifier", pattern_spans(text, "secret"), pattern_spans(text, "endpoint"))).otherwise(none)
    parts = strong.select("doc_id", F.struct("doc_id", "text_key").alias("id"),
                          F.array_sort(F.concat(*STRONG)).alias("strong"), weak.alias("weak"))
    apart = F.filter("weak", lambda w: ~F.exists(
        "strong", lambda s: (w["start"] < s["end"]) & (s["start"] < w["end"])))
    found = written(parts.withColumn("weak", apart), "spans")
    linked = linked_parts(found.dropDuplicates(["id"]), scope).withColumnRenamed("id", "linked_id")
    return (found.join(linked, F.col("id").eqNullSafe(F.col("linked_id")), "left")
            .select("doc_id", "strong", F.when(F.col("linked").isNull(), F.col("strong"))
                    .otherwise(F.array_sort(F.concat("strong", "linked"))).alias("spans")))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, with counts per strong kind."""
    found = secret_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [count_kind("strong", kind).alias(f"n_{kind}") for kind in STRONG]
    return found.select("doc_id", *counts, F.sha2(spans_text("strong"), 256).alias("base_sha256"),
                        spans_text("spans").alias("spans"))
