"""Licence notices in texts, found by their rarest words.

How rare each word of the known notices is, is counted over all documents. The
index holds, for every notice, the places of its rarest words and of its key
phrase. A text that holds such words votes for the places where the notice would
have to start; words that stand as far apart as in the notice vote for the same
place. A place counts where the whole key phrase stands and where enough of the
rare words do, weighted by rarity.

Only texts with the rarest word of some key phrase are taken apart, and only
numbers are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 8      # rare words of a notice that the index holds beside its key phrase
MIN_SHARE = 0.3     # of the weight of a notice's indexed words


@dataclass(frozen=True)
class Notice:
    """Words of a licence notice and the phrase among them that must be there, in lower case.

    Every place of a notice without a ``phrase`` counts, and only where all its words stand.
    """
    label: str
    words: str
    phrase: str = ""


# Labels and usual wording of common licence notices.
NOTICES = [
    Notice("agpl", "gnu affero general public license", "affero general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Notice("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           "permission to use copy modify and or distribute"),
    Notice("lgpl", "gnu lesser general public license", "lesser general public license"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "permission is hereby granted free of charge"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("public-domain", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


def text_words(text: Column) -> Column:
    """Words of a text in order, A-Z in lower case; null and empty texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of the notices, over all documents."""
    known = F.array(*map(F.lit, ["", *vocabulary]))  # no text has the empty word: it counts the documents
    held = words.select(F.explode(F.array_intersect(F.array_append("words", ""), known)).alias("word"))
    texts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return {w: 1 + math.log((1 + texts.get("", 0)) / (1 + texts.get(w, 0))) for w in vocabulary}


def _index(notices: Sequence[Notice], weights: dict[str, float]) -> tuple[list[tuple], list[str]]:
    """Places of the indexed words of every notice, and the rarest word of each key phrase."""
    postings, keys = [], set()
    for number, notice in enumerate(notices):
        words, phrase = notice.words.split(), (notice.phrase or notice.words).split()
        begin = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        rare = sorted(set(words), key=lambda w: (-weights[w], w))[:RARE_WORDS]
        held = [i for i, w in enumerate(words) if w in rare or begin <= i < begin + len(phrase)]
        whole = sum(weights[words[i]] for i in held)
        postings += [(words[i], number, notice.label, not notice.phrase, i, weights[words[i]] / whole,
                      int(begin <= i < begin + len(phrase)), len(phrase)) for i in held]
        keys.add(max(phrase, key=lambda w: (weights[w], w)))
    return postings, sorted(keys)


def find_licences(docs: DataFrame, notices: Sequence[Notice] = tuple(NOTICES), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, places`` of every row.

    ``places`` is an array of ``(start, label, phrase, share)`` in order: the
    word, counted from 0, where the notice starts or would start; whether it is
    one without a key phrase of its own; and how much of it is there, 0 to 1.
    Null and empty texts have no words and no places; repeated rows and rows
    without an id are searched like any other. An empty table gives no rows.
    """
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                        text_words(F.col(text_col)).alias("words"))
    vocabulary = sorted({w for n in notices for w in n.words.split()})
    postings, keys = _index(notices, _word_weights(words, vocabulary))
    index = docs.sparkSession.createDataFrame(
        postings, "word string, notice int, label string, phrase boolean, place int, weight double, key int, keys int")

    may_hold = F.arrays_overlap("words", F.array(*map(F.lit, keys)))
    each = (words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                         F.posexplode_outer(F.when(may_hold, F.col("words"))).alias("at", "word"))
            # The first word stays for the sake of its document.
            .where(F.col("at").isNull() | (F.col("at") == 0) | F.col("word").isin(vocabulary)))
    votes = (each.join(F.broadcast(index), "word", "left")
             .groupBy("row", "doc_id", "n_words", "notice", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.first("label").alias("label"), F.first("phrase").alias("phrase"), F.sum("weight").alias("share"),
                  F.sum("key").alias("key"), F.first("keys").alias("keys")))
    place = F.struct(F.col("start").cast("long").alias("start"), "label", "phrase", F.least("share", F.lit(1.0)).alias("share"))
    found = F.when((F.col("key") == F.col("keys")) & (F.col("share") >= MIN_SHARE), place)
    return (votes.groupBy("row", "doc_id", "n_words").agg(F.sort_array(F.collect_list(found)).alias("places"))
            .drop("row"))
