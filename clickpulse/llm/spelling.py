"""Spelling variants: words one letter apart, by permuted word ends.

A word is closed with an end mark and turned round at every place. Words that
differ in one letter then have a turn that is alike up to its last letter, and a
word with one letter more has such a turn that begins with a whole turn of the
shorter one. So all turns are sorted by what stands before the last letter, and
words that meet there are neighbours.

At most one word per letter of the alphabet meets in a place, however many words
there are. A turn is named by two 64-bit hashes instead of being spelled out: a
word of n letters takes 2n short rows, not n * n letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.arrays import group_starts, mix64, whole_groups
from clickpulse.session import reliable_checkpoint

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "[A-Za-zÀ-ÿ]+"
NOBODY = np.iinfo(np.int64).max
SLICE_LETTERS = 1 << 18


def text_words(text: Column) -> Column:
    """Runs of Latin letters, A-Z in lower case; null and empty texts have none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), F.lit(LETTERS), F.lit(0))


def _turn_names(letters: np.ndarray, sizes: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all turns of each word: without their last letter, and whole.

    With c(i) the polynomial hash of the first i letters, a turn's hash follows
    from c at the place where the word is turned, so all cost the same.
    """
    base = mix64(np.array([salt], np.uint64))[0] | np.uint64(1)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    longest = int(sizes.max()) + 2
    power, back = (np.cumprod(np.append(np.uint64(1), np.full(longest, b, np.uint64)), dtype=np.uint64) for b in (base, inverse))
    end_mark = mix64(np.array([salt + 1], np.uint64))[0]
    symbol = mix64(letters.astype(np.uint64) + np.uint64(salt + 2))

    starts = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(letters)) - starts[word]
    total = np.append(np.uint64(0), np.cumsum(symbol * power[at], dtype=np.uint64))
    before = total[:-1] - total[starts][word]
    all_, size = (total[starts + sizes] - total[starts])[word], sizes[word]
    cut = (back[at + 1] * (all_ - before - symbol * power[at]) + end_mark * power[size - at - 1] + before * power[size - at])
    whole = back[at] * (all_ - before) + end_mark * power[size - at] + before * power[size - at + 1]
    closed = (total[starts + sizes] - total[starts]) * power[1] + end_mark  # turned at the end mark
    return (mix64(cut + size.astype(np.uint64)),
            mix64(np.append(whole, closed) + np.append(size, sizes).astype(np.uint64) + np.uint64(1)))


def _turns(words: DataFrame) -> DataFrame:
    """``name1, name2, place, cut, first`` of every turn of ``place, word``.

    ``cut`` marks a turn without its last letter, ``first`` one whose letter
    starts a run: taking any letter of a run away gives the same word.
    """
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column(1).to_pylist(), batch.column(0).to_numpy()
            all_sizes = np.array([len(t) for t in texts], np.int64)
            part = np.cumsum(all_sizes) // SLICE_LETTERS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                sizes = all_sizes[rows]
                letters = np.frombuffer("".join(texts[i] for i in rows).encode("utf-32-le"), np.uint32)
                owner = np.repeat(places[rows], sizes)
                first = np.ones(len(letters), bool)
                first[1:] = (letters[1:] != letters[:-1]) | (owner[1:] != owner[:-1])
                (cut1, whole1), (cut2, whole2) = (_turn_names(letters, sizes, salt) for salt in (11, 23))
                count = len(whole1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(cut1, whole1).view(np.int64)), pa.array(np.append(cut2, whole2).view(np.int64)),
                     pa.array(np.concatenate([owner, owner, places[rows]])),
                     pa.array(np.append(np.ones(len(letters), bool), np.zeros(count, bool))),
                     pa.array(np.append(first, np.zeros(count, bool)))],
                    ["name1", "name2", "place", "cut", "first"])

    return words.select("place", "word").mapInArrow(turn, "name1 long, name2 long, place long, cut boolean, first boolean")


def _neighbours(turns: DataFrame) -> DataFrame:
    """``place, n_near, best`` for every turn at which a word meets others; ``best`` is their smallest place."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["name1", "name2"]):
            starts = group_starts(table, ["name1", "name2"])
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(table))))
            place, cut, first = (table.column(c).to_numpy() for c in ("place", "cut", "first"))
            least = lambda chosen: np.minimum.reduceat(np.where(chosen, place, NOBODY), starts)[group]
            count = lambda chosen: np.add.reduceat(chosen.astype(np.int64), starts)[group]
            # Cut turns meet each other: one letter is replaced. The whole turn of a
            # shorter word meets cut ones: one letter is inserted.
            leader = least(cut)
            others = np.where(place == leader, least(cut & (place != leader)), leader)
            n_near = np.where(cut, count(cut) - 1 + first * count(~cut), count(first))
            best = np.where(cut, np.minimum(others, np.where(first, least(~cut), NOBODY)), least(first))
            met = n_near > 0
            yield pa.RecordBatch.from_arrays([pa.array(place[met]), pa.array(n_near[met]), pa.array(best[met])],
                                             ["place", "n_near", "best"])

    return (turns.repartition("name1", "name2").sortWithinPartitions("name1", "name2")
            .mapInArrow(scan, "place long, n_near long, best long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``place, root`` where following ``place, form`` ends; each step doubles the way."""
    roots = forms.select("place", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("place").alias("root"), F.col("root").alias("next"))
        roots = reliable_checkpoint(roots.join(further, "root", "left").select(
            "place", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each distinct ``word`` of ``words``.

    ``words`` has a row for every time a word occurs; words shorter than
    ``min_letters`` code points or rarer than ``min_count`` are left out.
    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    code point. The most frequent of them (the smallest, if several) is the
    word's ``form`` if it is at least ``times`` times as frequent; of two equally
    frequent words only the smaller one can be a form. ``root`` is where the forms
    of forms end, the word itself if it has none. Null words are
    left out; a table without words gives no rows.
    """
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    # The smaller a word's place, the better it is as a form.
    placed = reliable_checkpoint(counted.orderBy(F.desc("n"), "word").withColumn("place", F.monotonically_increasing_id()))
    near = _neighbours(_turns(placed)).groupBy("place").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    counts = placed.select(F.col("place").alias("best"), F.col("n").alias("best_n"))
    judged = reliable_checkpoint(
        placed.join(near.join(counts, "best"), "place", "left")
        .select("place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when((F.col("best_n") >= times * F.col("n")) & (F.col("best") < F.col("place")), F.col("best")).alias("form")))
    forms = judged.where("form is not null").select("place", "form")
    named = lambda what: placed.select(F.col("place").alias(what), F.col("word").alias(f"{what}_word"), F.col("n").alias(f"{what}_n"))
    chosen = forms.join(_roots(forms), "place").join(named("form"), "form").join(named("root"), "root").select(
        "place", "form_word", "form_n", "root_word")
    return judged.drop("form").join(chosen, "place", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
