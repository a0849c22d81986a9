from __future__ import annotations

import random
import re

import pytest

from clickpulse.llm.personal_data import FORMS, OTHER, find_personal_data
from tests.llm.rows import frame, odd_texts, words

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (2 if place % 2 else 1)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def by_hand(text: str | None) -> list[tuple[str, int, int]]:
    spans = []
    for kind, form in PLAIN.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append((kind, match.start(), match.end()))
    return spans


def fixed(row) -> list[tuple[str, int, int]]:
    return [(s.kind, s.start, s.end) for s in row.spans if s.kind != OTHER]


def test_fixed_forms_equal_plain_expressions_on_random_characters(spark):
    """Made-up strings of the characters the forms are made of, and made-up numbers."""
    rng = random.Random(9)
    texts = odd_texts() + ["1" * 20_000, "a.b" * 9_000, "1 " * 9_000, "+" + "1-" * 9_000, "é 🙂 a@b.c@d.e 1.2.3.4.5.6.7.8.9"]
    texts += ["".join(rng.choices(["a", "Z", "@", ".", "-", "+", " ", "(", "_", "%", "é", "1", "25", "0", "300"], k=rng.randint(1, 80)))
              for _ in range(700)]
    texts += [f"pay {rng.choice(['', '4', '55'])}{rng.randrange(10**15, 10**16)} now" for _ in range(300)]
    rows = find_personal_data(frame(spark, texts)).collect()
    assert {r.doc_id: fixed(r) for r in rows} == {i: by_hand(t) for i, t in enumerate(texts)}
    assert {k for t in texts for k, *_ in by_hand(t)} == set(FORMS)


def test_addresses_with_zero_parts_are_found(spark):
    """Made-up lines around reserved addresses."""
    found = ["10.0.0.1", "127.0.0.1", "192.168.1.0", "0.0.0.0", "1.2.3.00", "010.000.0255.1"]
    rows = find_personal_data(frame(spark, [f"host {ip} up" for ip in [*found, "10.0.0.256", "0.0.0.0300"]])).collect()
    assert {r.doc_id: fixed(r) for r in rows} == {
        **{i: [("ip", 5, 5 + len(ip))] for i, ip in enumerate(found)}, len(found): [], len(found) + 1: []}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_fixed_forms_equal_plain_expressions_on_stored_documents(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: fixed(r) for r in find_personal_data(docs).collect()} == {i: by_hand(t) for i, t in texts.items()}


def test_identifiers_of_an_unknown_form_are_found_by_their_context(spark):
    """Made-up contact lines: member numbers stand where addresses stand, part numbers don't."""
    rng = random.Random(10)
    prose = lambda: words(rng, 12)
    texts = [f"{prose()} contact: user{i}@mail.example.com {prose()}" for i in range(40)]
    texts += [f"{prose()} contact: MEMBER-{i}-{rng.randrange(10**6)}" for i in range(4)]
    texts += [f"{prose()} bolt: PART-{i}-{rng.randrange(10**6)} {prose()}" for i in range(40)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_personal_data(frame(spark, texts)).collect()}
    assert all(found[i] == ["email"] for i in range(40))
    assert all(found[i] == [OTHER] for i in range(40, 44))
    assert all(found[i] == [] for i in range(44, 84))


def test_short_and_digit_only_identifiers_are_found_by_their_context(spark):
    """Made-up contact lines: numbers of no fixed form stand where addresses stand, sizes don't."""
    rng = random.Random(11)
    prose = lambda: words(rng, 12)
    numbers = ["123-45-6789", "5550147", "00417", "K7"]
    texts = [f"{prose()} contact: user{i}@mail.example.com {prose()}" for i in range(40)]
    texts += [f"{prose()} contact: {n} {prose()}" for n in numbers] + [f"{prose()} size: {i} {prose()}" for i in range(40)]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == OTHER]
             for r in find_personal_data(frame(spark, texts)).collect()}
    assert found == {i: [numbers[i - 40]] if 40 <= i < 44 else [] for i in range(84)}


def test_a_token_counts_only_where_a_trusted_word_stands_before_it(spark):
    """Made-up contact lines: a year stands once where addresses stand, and often elsewhere."""
    prose = lambda: words(random.Random(12), 12)
    texts = [f"{prose()} contact: user{i}@mail.example.com {prose()}" for i in range(40)]
    texts += ["contact: 2024 was a year", *[f"in 2024 {prose()} since 2024" for _ in range(20)]]
    found = find_personal_data(frame(spark, texts)).collect()
    assert [(r.doc_id, s.start, s.end) for r in found for s in r.spans if s.kind == OTHER] == [(40, 9, 13)]


def test_keys_teach_the_words_before_them(spark):
    """Made-up secrets: long hexadecimal keys, and a short one after the same words."""
    rng = random.Random(13)
    texts = [f'{words(rng, 9)} token = "{rng.getrandbits(160):040x}" {words(rng, 9)}' for _ in range(8)]
    texts += ['token =\n "k3y" = 77', "x = 5", "token 6", f"token{' ' * 100}=  8"]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in find_personal_data(frame(spark, texts)).collect()}
    assert all(len(found[i]) == 1 and len(found[i][0]) == 42 for i in range(8))
    assert [found[i] for i in range(8, 12)] == [['"k3y"'], [], [], []]


def test_empty_table(spark):
    assert find_personal_data(frame(spark, ["a"]).where("false")).count() == 0
