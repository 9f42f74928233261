"""Removal of lines and sentences that repeat earlier ones of the corpus, long ones up to one changed word."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dropwise.llm.store import expect_texts, keep, sent_if_small, unused_name
from dropwise.llm.words import blocks, find_words, hash_spans, mix

MIN_WORDS = 10
WHOLE = -1
SENTENCE_END = re.compile("(?<=[.!?] )")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_HALVES = ["head", "tail", "shorter_head", "shorter_tail"]
_LINE = "id long, text_hash long, line int, place long, hash long, words int, head long, tail long, shorter_head long, shorter_tail long"


def _powers(n: int) -> np.ndarray:
    powers = np.full(max(n, 1), _BASE, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _lines(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every line, each followed by its long sentences, and all words' hashes.

    Per piece: its row, number in the row, place, first word and word behind the
    last. A place is the line's number times 2**32, plus the sentence's number
    from 1. A sentence that is its line up to one word is no piece of its own.
    """
    raw = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero(raw == 10) + 1
    begins = np.union1d(breaks, offsets[:-1][np.diff(offsets) > 0])
    begins = begins[begins < len(data)]
    ends = np.flatnonzero((raw[1:] == 32) & np.isin(raw[:-1], list(b".!?"))) + 2
    parts = np.union1d(begins, ends[ends < len(data)])
    line = np.searchsorted(begins, parts, side="right") - 1
    starts, word_ends, _ = find_words(data, offsets)
    reach = lambda at: (first := np.searchsorted(starts, at), np.append(first[1:], len(starts)))
    (first, last), (part_first, part_last) = reach(begins), reach(parts)
    size = part_last - part_first
    own = (size >= MIN_WORDS) & ((last - first)[line] - size > 1)
    part = np.arange(len(parts)) - np.searchsorted(line, line) + 1

    order = np.argsort(np.concatenate([np.arange(len(begins)), line[own]]), kind="stable")
    both = lambda lines, sentences: np.concatenate([lines, sentences[own]])[order]
    row = np.searchsorted(offsets, begins, side="right") - 1
    line_number = np.arange(len(begins)) - np.searchsorted(row, row)
    place = both(line_number << 32, (line_number[line] << 32) + part)
    row = both(row, row[line])
    return row, np.arange(len(row)) - np.searchsorted(row, row), place, both(first, part_first), both(last, part_last), hash_spans(data, starts, word_ends)


def _sums(words: np.ndarray) -> np.ndarray:
    """Running sums of the words' hashes times powers of a base: any run of words is a difference of two."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(len(words))[: len(words)], dtype=np.uint64)])


def _back(at: np.ndarray) -> np.ndarray:
    """Powers of the base's inverse, which move a run of words to the line's start."""
    steps = np.full(int(at.max(initial=0)) + 1, _INVERSE, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)[at]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line that has words and every long sentence, with a hash of its words and hashes of its halves.

    One edit leaves one half of the shorter line as it is. The hashes are taken
    for the line's own number of words and for one less, so that two lines an
    edit apart always share one.
    """
    for batch in batches:
        for at, data, offsets in blocks(batch.column(2)):
            row, number, place, first, last, words = _lines(data, offsets)
            filled = last > first
            row, number, place, first, last = row[filled], number[filled], place[filled], first[filled], last[filled]
            sums, back = _sums(words), _back(first)
            run = lambda a, b, shift: mix((sums[b] - sums[a]) * shift).view(np.int64)
            halves = []
            for words_then in (last - first, last - first - 1):
                half = words_then // 2
                for side, a, b in ((0, first, first + half), (1, last - half, last)):
                    halves.append(mix((sums[b] - sums[a]) * _back(a) + (2 * words_then + side).astype(np.uint64)).view(np.int64))
            ids = pa.array(row + at)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(ids), batch.column(1).take(ids), pa.array(number.astype(np.int32)), pa.array(place),
                pa.array(run(first, last, back)), pa.array((last - first).astype(np.int32)),
                *map(pa.array, halves),
            ], names=["id", "text_hash", "line", "place", "hash", "words", *_HALVES])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All forms of the wanted lines with one word left out, and the lines themselves."""
    for batch in batches:
        for at, data, offsets in blocks(batch.column(3)):
            row, number, place, first, last, words = _lines(data, offsets)
            sums = _sums(words)
            wanted = batch.column(2).slice(at, len(offsets) - 1)
            rows = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            pick = np.searchsorted(row, rows) + wanted.flatten().to_numpy()
            first, last, row, number = first[pick], last[pick], row[pick], number[pick]
            size = last - first
            line = np.repeat(np.arange(len(pick)), size)
            gone = np.arange(len(line)) - np.repeat(np.cumsum(size) - size, size) + first[line]
            left_out = (sums[gone] - sums[first[line]]) + (sums[last[line]] - sums[gone + 1]) * _INVERSE
            whole = (sums[last] - sums[first]) * _back(first)
            hashes = np.concatenate([mix(left_out * _back(first)[line]), mix(whole)]).view(np.int64)
            places = np.concatenate([gone - first[line], np.full(len(pick), WHOLE)]).astype(np.int32)
            line = np.concatenate([line, np.arange(len(pick))])
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes), pa.array(places), batch.column(0).take(pa.array(row[line] + at)), pa.array(number[line].astype(np.int32)),
                batch.column(1).take(pa.array(row[line] + at)),
            ], names=["variant", "place", "id", "line", "text_hash"])


def _near_repeats(firsts: DataFrame, rows: DataFrame) -> DataFrame:
    """First places of the distinct long lines that are one word apart from an earlier one."""
    halves = firsts.where(F.col("words") >= MIN_WORDS).select("first", F.explode(F.array(*_HALVES)).alias("half"))
    shared = keep(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    suspects = halves.join(sent_if_small(shared), "half", "left_semi").select("first.*").distinct()
    wanted = keep(suspects.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list("line")).alias("lines")), "suspect-lines")
    texts = rows.join(sent_if_small(wanted), ["id", "text_hash"]).select("id", "text_hash", "lines", "text")
    every = keep(texts.mapInArrow(_variants, "variant long, place int, id long, line int, text_hash long"), "line-variants")
    met = keep(every.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1").select("variant"), "shared-variants")
    variants = every.join(sent_if_small(met), "variant", "left_semi")

    at = F.struct("id", "line", "text_hash")
    same_place = variants.groupBy("variant", "place").agg(F.min(at).alias("same"), F.count("*").alias("n"))
    groups = keep(
        same_place.groupBy("variant").agg(
            F.min(F.when(F.col("place") == WHOLE, F.col("same"))).alias("whole"),
            F.min(F.when(F.col("place") != WHOLE, F.col("same"))).alias("longer"),
            F.map_from_entries(F.collect_list(F.when(F.col("n") > 1, F.struct("place", "same")))).alias("same")),
        "variant-groups")
    # Equal variants are one replaced word apart if the same place was left out,
    # one added word apart if one of them is a whole line, and farther apart else.
    other = F.when(F.col("place") == WHOLE, F.col("longer")).otherwise(F.col("whole"))
    earlier = F.least(other, F.col("same")[F.col("place")])
    return variants.join(groups, "variant").where(earlier < at).select(at.alias("first")).distinct()


def _left(text: str, gone: np.ndarray) -> str:
    """The text without the lines and sentences at these places; a line of which all sentences go is gone, too."""
    lines, parts = set(), defaultdict(set)
    for place in gone.tolist():
        parts[place >> 32].add(place & 0xFFFFFFFF)
        if not place & 0xFFFFFFFF:
            lines.add(place >> 32)
    left = []
    for at, line in enumerate(text.split("\n")):
        if at in lines:
            continue
        if at in parts:
            said = "".join(s for k, s in enumerate(SENTENCE_END.split(line), 1) if k not in parts[at])
            if line.strip(" ") and not said.strip(" "):
                continue
            line = said
        left.append(line)
    return "\n".join(left)


@F.pandas_udf(StringType())
def _without(texts: pd.Series, gone: pd.Series) -> pd.Series:
    return pd.Series([None if text is None else _left(text, places) for text, places in zip(texts, gone)], dtype=object)


# Spark copies a deterministic function into later filters on the text, and would run it twice, in two workers for each task.
_without_once = _without.asNondeterministic()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier one with at most one word added, left out or replaced.

    Lines are ordered by document id and place. Lines of fewer than MIN_WORDS
    words go only if they repeat all words of an earlier one, since one word may
    change what they say; lines without words stay. Sentences of at least
    MIN_WORDS words are compared like lines, also where the text around them
    differs; shorter ones inside a line stay. All columns are returned, the text
    without what repeats, and ``lines_removed``, the lines and sentences removed. Null and empty texts and
    rows without an id stay as they are; a text of which nothing is left is
    empty. Rows that repeat both id and text are treated alike.
    """
    expect_texts(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text")
    ).where("id is not null")
    lines = keep(rows.mapInArrow(_describe, _LINE), "lines")
    firsts = keep(
        lines.groupBy("hash", "words").agg(F.min(F.struct("id", "line", "text_hash")).alias("first"), *[F.min(h).alias(h) for h in _HALVES]),
        "distinct-lines")
    near = _near_repeats(firsts, rows).withColumn("near", F.lit(True))
    classes = firsts.join(near, "first", "left").select("hash", "words", "first", F.coalesce("near", F.lit(False)).alias("near"))
    row, text_hash, gone = (unused_name(docs, name) for name in ("row_id", "row_text_hash", "gone"))
    repeated = keep(
        lines.join(classes, ["hash", "words"]).where(F.col("near") | (F.struct("id", "line", "text_hash") != F.col("first")))
        .groupBy(F.col("id").alias(row), F.col("text_hash").alias(text_hash)).agg(F.collect_set("place").alias(gone)),
        "repeated-lines")
    same = (F.col(id_col).cast("long") == F.col(row)) & (F.xxhash64(text_col) == F.col(text_hash))
    some = F.col(gone).isNotNull()
    return (
        docs.join(sent_if_small(repeated, F.size(gone)), same, "left")
        .withColumn("lines_removed", F.coalesce(F.size(gone), F.lit(0)))
        .withColumn(text_col, F.when(some, _without_once(F.when(some, F.col(text_col)), F.col(gone))).otherwise(F.col(text_col)))
        .drop(row, text_hash, gone)
    )
