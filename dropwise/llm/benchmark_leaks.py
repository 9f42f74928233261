"""Benchmark questions inside documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropwise.llm.store import keep

WINDOW = 5
MIN_SHARE = 0.8
LITERALS = 2  # words besides placeholders that tell a template window from others
SHORTEST = 3  # any text may hold an item of fewer words
MAX_BROADCAST_WINDOWS = 1_000_000
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "sec", "min", "h", "hours", "minutes", "seconds",
         "days", "weeks", "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "usd", "eur", "percent", "degrees"]


def words_of(text: Column) -> Column:
    """A text's words parted by single blanks; marks are dropped, except inside numbers."""
    return F.trim(F.regexp_replace(text, r"(?:[^\p{L}\p{N}.,]|[.,](?!\p{N}))+", " "))


def _numbers(words: Column) -> Column:
    return F.regexp_replace(words, r"[.,]?\p{N}[\p{N}.,]*", "0")


def _units(words: Column) -> Column:
    return F.when(F.contains(words, F.lit("0 ")), F.regexp_replace(words, rf"0 (?<=(?:^| )0 )(?:{'|'.join(UNITS)})(?= |$)", "0 U")).otherwise(words)


def template_of(words: Column) -> Column:
    """The same words with placeholders: 0 for a number, N for a capitalised word, U for a unit behind a number."""
    return _units(F.regexp_replace(_numbers(words), r"\p{Lu}\p{L}*", "N"))


def caseless(words: Column) -> Column:
    """The same words in one letter case, so that ``ß`` and ``SS`` agree, too."""
    return F.lower(F.upper(words))


def _run(words: str, at: Column, size: int = WINDOW) -> Column:
    """The hash of ``size`` words from a place on."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(size)])


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """Every run of WINDOW words with its place, hashed once as a template and once without letter case."""
    forms = texts.select(
        key, F.split(template_of(F.col("words")), " ").alias("template"), F.split(_units(caseless(_numbers(F.col("words")))), " ").alias("plain")
    ).where(F.size("template") >= WINDOW)
    both = F.transform(F.sequence(F.lit(0), F.size("template") - WINDOW), lambda at: F.struct(_run("template", at).alias("window"), _run("plain", at).alias("plain")))
    return forms.select(key, F.posexplode(both).alias(f"{key}_at", "run")).select(key, f"{key}_at", "run.*")


def _either(windows: DataFrame) -> DataFrame:
    """One row for each form of a window; lower-case words have the same in both."""
    forms = F.when(F.col("window") == F.col("plain"), F.array("window")).otherwise(F.array("window", "plain"))
    return windows.withColumn("form", F.explode(forms))


def _wanted(items: DataFrame) -> DataFrame:
    """The items' windows in the forms that count, and whether the window is ``firm``, with enough words of its own.

    A template window of placeholders would stand for any names or numbers, so
    it counts only with the words that it has.
    """
    words = lambda form: F.split(form, " ")
    own = lambda form, at: F.size(F.filter(F.slice(words(form), at + 1, WINDOW), lambda w: ~w.isin("N", "0", "U"))) >= LITERALS
    windows = _windows(items, "item").join(items.dropDuplicates(["item"]), "item")
    plain = _units(caseless(_numbers(F.col("words"))))
    named = _either(windows).where((F.col("form") == F.col("plain")) | own(template_of(F.col("words")), F.col("item_at")))
    return named.select("item", "item_at", F.col("plain").alias("window"), "form", own(plain, F.col("item_at")).alias("firm")).distinct()


def _short_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold items of SHORTEST words or more, but fewer than WINDOW, word for word."""
    words = lambda df: df.withColumn("words", F.split(caseless(F.col("words")), " "))
    short = keep(words(items).where(F.size("words").between(SHORTEST, WINDOW - 1)).distinct(), "short-items")
    found = documents.sparkSession.range(0).select(F.col("id").cast(documents.schema["doc"].dataType).alias("doc"), F.col("id").cast(items.schema["item"].dataType).alias("item"))
    for size in range(SHORTEST, WINDOW):
        these = short.where(F.size("words") == size).select("item", _run("words", F.lit(0), size).alias("run"))
        if not these.isEmpty():
            runs = F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda at: _run("words", at, size))
            found = found.union(words(documents).where(F.size("words") >= size).select("doc", F.explode(runs).alias("run")).join(these, "run").select("doc", "item"))
    return found.distinct()


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Documents that hold MIN_SHARE or more of a benchmark item's template windows.

    A window also counts as found if its words stand there in another letter
    case. Returns doc_id, item_id, the ``share`` of windows found and
    ``changed``, whether numbers, names or units differ. Placeholders must be filled
    consistently: equal values of the item by equal ones, different by different
    ones, along each passage. An item of which most windows are numbers is found
    only with its own. Items of fewer than WINDOW words are found word for word;
    those of fewer than SHORTEST words and null texts match nothing. Rows without
    an id are left out, and repeated rows count once. Other columns are ignored.
    """
    read = lambda df, key, text, name: df.select(F.col(key).alias(name), words_of(F.col(text)).alias("words")).where(F.col(name).isNotNull())
    documents, items = read(docs, id_col, text_col, "doc"), read(benchmark, item_col, item_text_col, "item")
    wanted = keep(_wanted(items), "benchmark-windows")
    sizes = wanted.groupBy("item").agg(F.countDistinct("window").alias("of"), F.avg(F.col("firm").cast("double")).alias("firm"))
    few = wanted.count() <= MAX_BROADCAST_WINDOWS
    found = keep(_either(_windows(documents, "doc")).select("doc", "doc_at", "form").join(F.broadcast(wanted) if few else wanted, "form"), "benchmark-matches")
    share = F.col("n") / F.col("of")
    enough = lambda df: df.groupBy("doc", "item").agg(F.countDistinct("window").alias("n")).join(sizes, "item").where(share >= MIN_SHARE)
    likely = keep(enough(found), "likely-leaks")

    # A passage is a run of matches at one distance between both places.
    passages = found.join(likely.select("doc", "item"), ["doc", "item"]).withColumn("shift", F.col("doc_at") - F.col("item_at"))
    values = lambda df, key: df.join(likely.select(key).distinct(), key).select(key, F.split("words", " ").alias(f"{key}_words")).dropDuplicates([key])
    places = passages.select("doc", "item", "shift", F.explode(F.sequence("item_at", F.col("item_at") + WINDOW - 1)).alias("at")).distinct()
    words = (
        places.join(values(items, "item"), "item").withColumn("item_word", F.get("item_words", F.col("at"))).drop("item_words")
        .join(values(documents, "doc"), "doc").withColumn("doc_word", F.get("doc_words", F.col("at") + F.col("shift"))).drop("doc_words"))
    compared = words.withColumns({"named": F.col("item_word").rlike(r"[\p{N}\p{Lu}]"), **{w: caseless(F.col(w)) for w in ("item_word", "doc_word")}})
    slots = compared.where(F.col("named") | (F.col("item_word") != F.col("doc_word")))
    fillings = slots.groupBy("doc", "item", "shift").agg(
        F.countDistinct("item_word", "doc_word").alias("pairs"), F.countDistinct("item_word").alias("own"), F.countDistinct("doc_word").alias("filled"),
        F.max(F.col("item_word") != F.col("doc_word")).alias("changed"))
    mixed = fillings.join(sizes, "item").where("pairs <> own or pairs <> filled or (changed and firm < 0.5)").select("doc", "item", "shift")
    changed = fillings.join(mixed, ["doc", "item", "shift"], "left_anti").groupBy("doc", "item").agg(F.max("changed").alias("changed"))
    long = enough(passages.join(mixed, ["doc", "item", "shift"], "left_anti")).join(changed, ["doc", "item"], "left").select(
        "doc", "item", share.alias("share"), F.coalesce("changed", F.lit(False)).alias("changed"))
    short = _short_items(documents, items).select("doc", "item", F.lit(1.0).alias("share"), F.lit(False).alias("changed"))
    return long.union(short).withColumnsRenamed({"doc": "doc_id", "item": "item_id"})
