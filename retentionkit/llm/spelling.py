"""Rare spellings of words, each with the common word it most likely stands for.

Words are found near each other by their rotations.  A word with an end mark,
`word$`, can be rotated to start behind any of its letters.  Two words that
differ in one letter have a rotation each that starts behind that letter, and
these agree in everything but their last letter; a word that lacks the letter
has a whole rotation that is just the part in which they agree.  So every word
enters one range for each letter it could have wrong and one for each place
where it could lack a letter, rotations are sorted by range, and a range holds
near words only.  A range never holds more words than the alphabet has letters
plus one, whatever the number of words, and each word is told the best and the
number of the others there, so pairs are never written down.

Ranges are kept as two 64-bit hashes of the rotation's text, so a run of a
million letters costs a million small rows and not a million long strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentionkit.llm.columns import bounded_slices, written
from retentionkit.llm.shingles import mixed

# basic Latin letters in lower case, and the accented ones
_OTHERS = r"[^a-z\x{C0}-\x{FF}]+"
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_END = np.uint64(0x110000)  # no letter has this code
#: So many rotations are worked out at a time.
ROTATIONS = 100_000


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """`word` and `n`, its number of occurrences, for words of the whole texts.

    A word is a longest run of the letters A-Z, a-z and U+00C0 to U+00FF, with
    A-Z in lower case.  Words of fewer than `shortest` letters and those found
    fewer than `fewest` times are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            runs = pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), _OTHERS, " ")
            found = pc.value_counts(pc.split_pattern(runs, " ").flatten())
            found = pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(found.column("word")), shortest))

    counted = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _sums(codes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the letters before each place, letter k weighted by base to the k, and the weights' inverses.

    The difference of two sums, times the inverse at the first place, is the
    hash of the letters between them, wherever these stand.
    """
    weighted = mixed(codes, base) * _powers(base, len(codes))
    return np.append(np.uint64(0), np.cumsum(weighted, dtype=np.uint64)), _powers(pow(base, -1, 1 << 64), len(codes) + 1)


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges that each word enters: `range_a`, `range_b`, `id`, `n` and `kind`.

    A word that lacks the skipped letter is of kind 2, one that has it of kind 0
    or 1.  A word can lack any letter of a run of equal ones; a single place of
    each run is of kind 1, so that this pair is counted once.
    """
    for batch in bounded_slices(batches, "word", 250_000):
        words = batch.column("word").to_pylist()
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        sizes = np.array([len(word) for word in words])
        starts = np.cumsum(sizes) - sizes
        ids, n = (batch.column(name).to_numpy() for name in ("id", "n"))
        sums = [_sums(codes, base) for base in _BASES]
        last_of_run = np.append(codes[1:] != codes[:-1], True)
        last_of_run[starts + sizes - 1] = True
        for lacks in (False, True):
            # a word has as many letters to skip as letters, and one more place to lack one
            places = np.cumsum(sizes + lacks)
            for low in range(0, int(places[-1]), ROTATIONS):
                flat = np.arange(low, min(low + ROTATIONS, int(places[-1])))
                word = np.searchsorted(places, flat, side="right")
                start, end = starts[word], starts[word] + sizes[word]
                at = start + flat - (places[word] - sizes[word] - lacks)
                behind = at + (not lacks)
                ranges = []
                for held, inverse in sums:
                    top = inverse[start] * (held[at] - held[start])
                    tail = inverse[behind] * (held[end] - held[behind])
                    size = (end - behind).astype(np.uint64)
                    # the part behind the letter comes first in the rotation, then the mark, then the part before it
                    ranges.append(mixed(mixed(tail + _END * size) + mixed(top + (at - start).astype(np.uint64), 1)).view(np.int64))
                kind = np.full(len(flat), 2, np.int8) if lacks else last_of_run[at].astype(np.int8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in (*ranges, ids[word], n[word], kind)], ["range_a", "range_b", "id", "n", "kind"]
                )


def near_words(words: DataFrame) -> DataFrame:
    """`id`, `n_near` and `best` (`n` and `id`) for every word with a near one.

    `words` has distinct words with an `id` in their order and a number `n`.
    `best` is the near word of the greatest `n`, the first of those in order.
    """
    entries = words.select("word", "id", "n").mapInArrow(_rotations, "range_a long, range_b long, id long, n long, kind byte")
    # at most one word for each letter of the alphabet, and one without
    in_range = Window.partitionBy("range_a", "range_b").orderBy(F.desc("n"), "id")
    whole = in_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.struct((-F.col("n")).alias("less"), "id")
    scanned = entries.select(
        "id",
        "kind",
        F.row_number().over(in_range).alias("at"),
        F.first(held).over(whole).alias("first"),
        F.nth_value(held, 2).over(whole).alias("second"),
        F.count("*").over(whole).alias("held"),
        F.count_if(F.col("kind") == 1).over(whole).alias("counted"),
        F.count_if(F.col("kind") == 2).over(whole).alias("lacking"),
    ).where("held > 1")
    others = (
        F.when(F.col("kind") == 2, F.col("counted"))
        .when(F.col("kind") == 1, F.col("held") - 1)
        .otherwise(F.col("held") - F.col("lacking") - 1)
    )
    best = F.when(F.col("at") == 1, F.col("second")).otherwise(F.col("first"))
    per_word = scanned.groupBy("id").agg(F.sum(others).alias("n_near"), F.min(best).alias("best"))
    return per_word.select("id", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.id").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """`id` and `root`, the last of the forms that follow from it; each form's own form is looked up
    at twice the distance every time, so a few joins are enough."""
    links = written(forms.select("id", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("id").alias("root"), F.col("root").alias("further"))
        longer = written(links.join(further, "root", "left"), "forms")
        links = longer.select("id", F.coalesce("further", "root").alias("root"))
        if longer.where("further IS NOT NULL").isEmpty():
            return links


def spelling_variants(docs: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of the texts with the common word that it is a variant of, if any.

    Two words are near if they differ by exactly one inserted, deleted or
    replaced letter.  The `form` of a word is its near word of the greatest
    `n`, the first by code point among equals, if that is found at least
    `ratio` times as often; otherwise NULL.  Returns `word`, `form`, `root`
    (the form's form and so on to the last; the word itself if it has none),
    `n`, `n_near` (the number of near words) and `form_n`.

    Only `text` is read.  NULL and empty texts have no words, and repeated rows
    count each; without words the result is empty.
    """
    counted = written(word_counts(docs, shortest, fewest), "words")
    # sorted first, so that ids are in the order of the words
    words = written(counted.orderBy("word").select("word", F.monotonically_increasing_id().alias("id"), "n"), "words")
    near = written(near_words(words), "near")
    joined = words.join(near, "id", "left")
    is_form = F.col("best.n") >= ratio * F.col("n")
    forms = joined.where(is_form).select("id", F.col("best.id").alias("form"), F.col("best.n").alias("form_n"))
    named = words.select(F.col("id").alias("form"), F.col("word").alias("form_word"))
    rooted = _roots(forms).join(words.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root")
    return (
        words.join(near.select("id", "n_near"), "id", "left")
        .join(forms.join(named, "form").select("id", "form_word", "form_n"), "id", "left")
        .join(rooted.select("id", "root_word"), "id", "left")
        .select(
            "word",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "form_n",
        )
    )
