"""Personal data in texts: exact patterns, and further spans that boosted trees pick from loose proposals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.store import keep

KINDS = ["email", "ip", "card", "phone"]
# Possessive runs keep the search linear: a match may begin inside a run only
# where the match before it has ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"\b[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,64}+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,64}+){1,5}",
    "ip": r"\b[0-9]{1,5}+(?: ?[.:] ?[0-9]{1,5}+){3,7}",
    "card": r"\b[0-9](?:[\x20./-]?+[0-9]){11,18}+\b",
    "phone": r"(?:\+|\b|\()[0-9](?:[\x20()./-]{0,3}+[0-9]){7,15}+\b",
}
BLOCK = 100
HINTS = r"(?i)(?:mail|phone|tel|fax|call|mobile|card|visa|account|address|server|host|\bip\b)[^\n]{0,12}$"
FEATURES = ["kind_number", "size", "digits", "groups", "longest_group", "luhn", "bytes_only", "at", "plus", "brackets", "own_word", "hint"]


def _no_spans() -> Column:
    return F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>)")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and without overlap: start, kind number, end, value and the text around.

    The text between the matches gives their places, counted in code points.
    Places are summed up within blocks and from block to block, since a list
    that grows by one entry is copied each time.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    bound = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # computes the value once
    parts = bound(gaps, lambda g: F.arrays_zip(g.alias("gap"), found.alias("value"), F.slice(g, 2, F.greatest(F.size(g), F.lit(1))).alias("next")))
    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))

    def span(at: Column, part: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
            F.right(part["gap"], F.lit(24)).alias("before"), F.left(part["next"], F.lit(3)).alias("after"))

    def placed(block: Column, at: Column) -> Column:
        step = lambda done, part: F.struct((done["at"] + length(part)).alias("at"), F.array_append(done["spans"], span(done["at"], part)).alias("spans"))
        return F.aggregate(block, F.struct(at.alias("at"), _no_spans().alias("spans")), step)["spans"]

    def all_placed(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda k: F.slice(parts, k * BLOCK + 1, BLOCK))
        sizes = lambda blocks: F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, part: total + length(part)))
        starts = lambda blocks: F.aggregate(
            sizes(blocks), F.array(F.lit(0)), lambda starts, size: F.array_append(starts, F.element_at(starts, -1) + size))
        return bound(blocks, lambda b: F.flatten(F.zip_with(b, F.slice(starts(b), 1, F.size(b)), placed)))

    return F.when(text.rlike(pattern), F.filter(bound(parts, all_placed), lambda s: s["value"].isNotNull())).otherwise(_no_spans())


def _written(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*[F.lit(k) for k in KINDS]), s["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees and the least probability at which each kind's spans are accepted."""

    trees: PipelineModel
    thresholds: dict[int, float]


def _described(proposals: DataFrame) -> DataFrame:
    """Format and context of each proposed span as numbers; the digits of an email tell nothing."""
    digits = F.when(F.col("kind") == 0, "").otherwise(F.regexp_replace("value", "[^0-9]", ""))
    groups = F.regexp_extract_all(F.when(F.col("kind") == 0, "").otherwise(F.col("value")), F.lit("[0-9]+"), F.lit(0))
    number = lambda c: c.cast("double")
    return proposals.withColumns({
        "kind_number": number(F.col("kind")), "size": number(F.length("value")), "digits": number(F.length(digits)),
        "groups": number(F.size(groups)), "longest_group": number(F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0))),
        "luhn": number(F.when(digits == "", False).otherwise(F.call_function("luhn_check", digits))),
        "bytes_only": number(~F.exists(groups, lambda g: (F.length(g) > 3) | (F.lpad(g, 3, "0") > "255"))),
        "at": number(F.contains("value", F.lit("@"))), "plus": number(F.startswith("value", F.lit("+"))),
        "brackets": number(F.contains("value", F.lit("("))),
        "own_word": number(F.col("before").rlike(r"(?:^|\s)$") & F.col("after").rlike(r"^(?:[.,;:!?]?(?:\s|$))")),
        "hint": number(F.col("before").rlike(HINTS)),
    })


def _rewritten(known: DataFrame) -> DataFrame:
    """Known spans as people also write them: no plus or country code, marks spelt out, other marks between digits."""
    value, kind = F.col("value"), F.col("kind")
    between = lambda marks, sign: F.regexp_replace(value, marks, sign)
    forms = F.when(kind == 0, F.array(
        F.replace(F.replace(value, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) ")), F.replace(value, F.lit("@"), F.lit("[at]")),
        F.replace(value, F.lit("@"), F.lit(" @ "))))
    forms = forms.when(kind == 1, F.array(between(r"\.", " . "), between(r"\.", ". ")))
    forms = forms.when(kind == 2, F.array(*[F.regexp_replace(F.regexp_replace(value, "[ -]", ""), "([0-9]{4})(?=[0-9])", f"$1{sign}") for sign in "./"]))
    national = F.regexp_replace(value, r"^\+[0-9]{0,3}[ .-]*(?=[(0-9])", "")
    forms = forms.otherwise(F.array(F.substring(value, 2, 1000), national, F.regexp_replace(national, "[() -]+(?=[0-9])", "."), F.regexp_replace(national, "[() .]+(?=[0-9])", "-")))
    return known.withColumn("value", F.explode(forms))


def examples(spans: DataFrame, full_weight: int = 20_000) -> DataFrame:
    """Every known span in other notations (label 1) and every other proposal (label 0), with weights.

    Spans of a sort weigh 1 each, or less where there are more than
    ``full_weight`` of them, so that neither sort drowns the other.
    """
    sizes = {r["exact"]: r["count"] for r in spans.groupBy("exact").count().collect()}
    weight = lambda exact: F.lit(min(1.0, full_weight / max(1, sizes.get(exact, 0)))).alias("weight")
    return _rewritten(spans.where("exact").select("*", weight(True))).withColumn("label", F.lit(1.0)).unionByName(
        spans.where("not exact").select("*", weight(False)).withColumn("label", F.lit(0.0)))


def fit(spans: DataFrame, found: float = 0.95, least: float = 0.7) -> SpanModel | None:
    """Train on all spans.

    Examples of personal data are known spans in other notations; the others
    are proposals that touch no known span. Some of these may be personal data, too, so
    thresholds rest on the known ones alone: a fourth is left out of training,
    and each kind accepts what scores like the best ``found`` share of its own, and
    ``least`` or more. Without examples of both sorts there is no model, and a kind without
    known spans accepts nothing.
    """
    known = keep(_described(examples(spans)).select(*FEATURES, "label", "weight", "kind", (F.pmod(F.xxhash64("id", "start"), F.lit(4)) == 0).alias("left_out")), "span-examples")
    if known.where("not left_out").select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, minInstancesPerNode=10, seed=1, labelCol="label", featuresCol="features", weightCol="weight").fit(assembler.transform(known.where("not left_out")))
    model = PipelineModel([assembler, trees])
    scores = model.transform(known.where("left_out and label = 1")).select("kind", vector_to_array("probability")[1].alias("p"))
    lows = scores.groupBy("kind").agg(F.greatest(F.percentile("p", F.lit(1 - found)), F.lit(least)).alias("low"))
    return SpanModel(model, {r["kind"]: r["low"] for r in lows.collect()})


def _apart(spans: DataFrame) -> DataFrame:
    """The exact spans, and the proposals that touch none of them."""
    text, exact = Window.partitionBy("id", "text_hash"), F.col("exact")
    reached = F.max(F.when(exact, F.col("end"))).over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(exact, F.col("start"))).over(text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1))
    free = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(following >= F.col("end"), F.lit(True))
    return spans.withColumn("free", free).where("exact or free").drop("free")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Emails, IP addresses, payment cards and phone numbers of every whole text.

    Returns per row: doc_id; ``exact`` and ``added``, both arrays of start,
    kind number, end and value; places count code points and ends are
    exclusive. ``exact`` holds the valid matches of PATTERNS. Proposals of the
    loose patterns beside them are added where the boosted trees accept them,
    overlapping ones included.
    Null and empty texts have no spans, rows that repeat id and text get the
    same ones, and rows without an id get exact spans only. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    exact = texts.select("id", "text", *[find_spans(F.col("text"), k, PATTERNS[k]).alias(k) for k in KINDS])
    loose = F.concat(*[find_spans(F.col("text"), k, LOOSE[k]) for k in KINDS])
    found = keep(exact.select("id", F.xxhash64("text").alias("text_hash"), F.concat(*[_valid_spans(k) for k in KINDS]).alias("exact"), loose.alias("loose")), "found-spans")
    rows = lambda spans, known: found.where("id is not null").select("id", "text_hash", F.explode(spans).alias("s")).select("id", "text_hash", "s.*", F.lit(known).alias("exact"))
    spans = keep(_apart(rows("exact", True).unionByName(rows("loose", False))), "proposed-spans")
    model = fit(spans)
    plain = lambda spans: F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "kind", "end", "value")]))
    nothing = found.select("id", "text_hash", plain("exact").alias("exact"))
    if model is None or not model.thresholds:
        return nothing.select(F.col("id").alias("doc_id"), "exact", F.slice("exact", 1, 0).alias("added"))
    low = F.create_map(*[F.lit(x) for pair in model.thresholds.items() for x in pair])[F.col("kind")]
    scored = model.trees.transform(_described(spans.where("not exact")))
    accepted = scored.where(vector_to_array("probability")[1] >= low).groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "kind", "end", "value"))).alias("more"))
    return nothing.join(accepted, ["id", "text_hash"], "left").select(
        F.col("id").alias("doc_id"), "exact", F.coalesce("more", F.slice("exact", 1, 0)).alias("added"))


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the exact spans by kind, a checksum of their places, and all places as text."""
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_written(F.col("exact")), 256).alias("base_sha256"), _written(F.concat("exact", "added")).alias("spans"))
