"""Licence notices against a plain scan of every text."""

from __future__ import annotations

import re

from clickpulse.llm import licences, queries
from clickpulse.llm.licences import Notice

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_scan(spark, sf_small, odd_dir):
    for base_dir in (sf_small, odd_dir):
        texts = {r.doc_id: r.text for r in queries.table(spark, base_dir, "documents").collect()}
        found = queries.licence_notices(spark, base_dir).collect()
        assert len(found) == len(texts)
        for r in found:
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(texts[r.doc_id]), r.doc_id
            assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_and_odd_rows(spark):
    filler = "and so on " * 400
    texts = [
        (1, filler + "Released under the\nMIT license."), (2, "LICENSED under the Apache License, Version 2.0."),
        (3, "Redistribution and use in source and binary forms, with or without modification, are permitted!"),
        (4, "The license of the Apache, a public version."), (5, None), (6, ""), (None, "GNU General Public License, version 3"),
        (7, "mit license"), (7, "mit license"), (8, "all rights reserved " * 3), (9, "ALLİ rights reserved"), (10, "x" * 300_000)]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in texts], "doc_id long, text string, word string, row int")
    found = licences.find_licences(docs, [Notice("reserved", "all rights reserved"), *licences.NOTICES]).collect()
    got = sorted((r.doc_id or 0, r.n_words, [(p.label, p.start) for p in r.places]) for r in found)
    assert got == [
        (0, 6, [("gpl-3.0", 0)]), (1, 1205, [("mit", 1200)]), (2, 8, [("apache-2.0", 0)]), (3, 14, [("bsd", 0)]), (4, 8, []), (5, 0, []),
        (6, 0, []), (7, 2, [("mit", -3)]), (7, 2, [("mit", -3)]), (8, 9, [("reserved", 0), ("reserved", 3), ("reserved", 6)]),
        (9, 3, []), (10, 1, [])]
    assert licences.find_licences(docs.limit(0)).count() == 0
