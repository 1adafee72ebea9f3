"""Operators that judge texts one by one. All texts, names and numbers here are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from adledger.llm import bpe, decontamination, fingerprints, html_text, language, licenses, likelihood, personal_data

DOCS = "doc_id bigint, text string"


def rows(df, *columns):
    return {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


# Benchmark passages


def brute_force_hits(text, items, size):
    word = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), s or ""))
    found, hit, ids = word(text), set(), set()
    for item_id, item in items:
        parts = word(item)
        windows = [parts[i : i + size] for i in range(max(1, len(parts) - size + 1))] if parts else []
        for window in windows:
            for i in range(len(found) - len(window) + 1):
                if found[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(str(item_id))
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("block_words", [30_000, 5])
def test_leaks_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice(["a", "B", "é", "7", "ab"]) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(draw.randint(0, 7))) for i in range(12)] + [(3, None), (12, "..."), (13, "A b")]
    docs = [(i, text(draw.randint(0, 60))) for i in range(40)] + [(40, None), (41, ""), (1, "ab ab")]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, DOCS).withColumn("leaks", F.lit(1)), spark.createDataFrame(items, "item_id bigint, text string"), window=4
    )
    got = sorted((r.text or "", r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) for r in found.collect())
    assert got == sorted((t or "", *brute_force_hits(t, items, 4)) for _, t in docs)


def test_leak_spans_are_offsets_of_the_original(spark):
    docs = spark.createDataFrame([(1, "Über: (Eins, ZWEI -- drei) und eins zwei drei!")], DOCS)
    items = spark.createDataFrame([(9, "eins zwei drei")], "item_id bigint, text string")
    row = decontamination.find_leaks(docs, items).first()
    assert [row.text[s.start : s.end] for s in row.leaks.spans] == ["Eins, ZWEI -- drei", "eins zwei drei"]
    assert decontamination.drop_leaking(docs, items).count() == 0
    assert decontamination.drop_leaking(docs, items.limit(0)).columns == docs.columns


# Fingerprints


def test_fingerprints_follow_the_text(spark):
    base = " ".join(f"word{i}" for i in range(200))
    docs = [(1, base), (2, base), (2, base), (3, base + " end"), (4, None), (5, " \n"), (6, "solo"), (7, "日本語の文章です" * 5), (8, " ".join(f"other{i}" for i in range(200)))]
    found = fingerprints.add_fingerprints(spark.createDataFrame(docs, DOCS).withColumn("fingerprint", F.lit("x"))).collect()
    prints = dict(found)
    assert len(found) == len(docs) and prints[1] == prints[2] and prints[4] == prints[5] == 0 and prints[6] != 0
    distance = lambda a, b: ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count()
    assert distance(1, 3) <= 4 < 15 < distance(1, 8)


def test_similar_fingerprints_equal_brute_force(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for v in values for _ in range(4)]
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint bigint")
    near = {(r.query, r.fingerprint) for r in fingerprints.find_similar(table.limit(60), table).collect()}
    queries = {r[0] for r in table.limit(60).collect()}
    assert near == {(a, b) for a in queries for b in set(values) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


# Tokens


def test_tokens_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(bpe.tokenizer_path())
    draw = random.Random(1)
    long = "".join(draw.choice("abcdeéß") for _ in range(30_000))
    texts = ["", None, "Hello  world's\r\n\t end ", "a<|endoftext|>b <|endof", long, "x " + long + "<|endoftext|> 12", "a" * 20_000, "!?" * 9_000 + "'s", "日本語 🙂 текст", " " * 9_000 + "x"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokenizer = bpe.Tokenizer(spark)
    encoded = docs.withColumn("tokens", tokenizer.encode(F.col("text")))
    found = rows(encoded.withColumn("back", tokenizer.decode(F.col("tokens"))), "tokens", "back", bpe.count_tokens(F.col("tokens")))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (b"".join(n.to_bytes(4, "little") for n in ids), text or "", len(ids))


# Languages


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    syllables = {"aa": "ta ko mi ru se", "bb": "sch ung eit ach ein", "cc": "qu oix eau ien aux", "dd": "ing the ould tion ness", "ee": "ski owa cze prz nie", "ff": "ção nho lha ões ais"}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang].split(), k=3)) for _ in range(30))
    train = [(i, text(lang), lang) for i in range(20) for lang in syllables] + [(0, None, "aa"), (0, "x", None)]
    model = language.fit(spark.createDataFrame(train, DOCS + ", lang string"))
    held_out = [(i, text(lang)) for i, lang in enumerate(syllables)]
    found = rows(language.predict(spark.createDataFrame([*held_out, (90, None), (91, "12 !")], DOCS), model), "language.lang", "language.score")
    assert [found[i][0] for i in range(6)] == list(syllables) and all(0 <= score <= 1 for _, score in found.values())
    assert found[90] == found[91] == ("und", 0.0)
    nothing = language.fit(spark.createDataFrame([], DOCS + ", lang string"))
    assert nothing.predict("some text") == ("und", 0.0)


# Licences


APACHE_HEADER = """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""
BSD_BULLETS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation.
"""


@pytest.mark.parametrize("text, licences", [
    ("Released under the MIT License.", ["MIT"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\nThe above copyright notice and this permission notice shall be included in all copies.\nThe software is provided \"as is\".", ["MIT"]),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted:\n\n1. Redistributions of source code must retain the above copyright.\n\n2. Redistributions in binary form must reproduce the above copyright.\n\nNeither the name of X nor Y may be used to endorse or promote products.", ["BSD-3-Clause"]),
    ("# Licensed under the Apache License,\n# Version 2.0 (the \"License\"). You may not use this file except in compliance with the License.", ["Apache-2.0"]),
    ("SPDX-License-Identifier: MIT", ["MIT"]),
    (APACHE_HEADER, ["Apache-2.0"]),
    ("Licensed under MIT or Apache License 2.0", ["Apache-2.0", "MIT"]),
    ("Licensed under the Apache License 2.0 or MIT.", ["Apache-2.0", "MIT"]),
    ("Use it under the GNU General Public License, version 2, or the GNU Lesser General Public License, version 3.", ["LGPL-3.0", "GPL-2.0"]),
    ("Text is under Creative Commons Attribution-NonCommercial-ShareAlike 4.0, CC BY-NC-SA.", ["CC-BY-NC-SA"]),
    (BSD_BULLETS, ["BSD-2-Clause"]),
    ("Software distributed under the licence in this folder.", ["other"]),
    ("Text is CC BY-NC 4.0. Code is under the GNU Lesser General Public License, version 3.", ["LGPL-3.0", "CC-BY-NC"]),
    ("Permission to enter is provided by the mayor.", []),
    (None, []),
    ("", []),
])
def test_licences(spark, text, licences):
    assert rows(licenses.scan_licences(spark.createDataFrame([(1, text)], DOCS)), "licensing.licences") == {1: licences}


# Likelihood


def test_likelihood_counts_and_improves_on_single_words(spark):
    import math

    draw = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    chain = lambda n: " ".join(words[(start + i) % 40] for start in [draw.randrange(40)] for i in range(n))
    train = [(i, chain(50)) for i in range(80)] + [(80, None)]
    test = [(i, chain(50)) for i in range(5)] + [(5, None), (6, "W1 new new"), (6, "W1 new new")]
    model, counts = likelihood.fit(spark.createDataFrame(train, DOCS))
    found = likelihood.score(spark.createDataFrame(test, DOCS).withColumn("score", F.lit("x")), model, counts)
    assert found.count() == len(test)
    seen = {row.token.decode(): row.n for row in counts.collect()}
    total = sum(seen.values())
    assert total == model.total == 80 * 51 + 1
    result = rows(found, "n_tokens", "n_known", "base_score", "score")
    for i, text in test:
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((seen.get(t, 0) + 1) / (total + len(seen) + 1)) for t in tokens)
        assert result[i][:2] == (len(tokens), sum(t in seen for t in tokens)) and result[i][2] == pytest.approx(base)
    assert all(result[i][3] > 0.5 * result[i][2] for i in range(5))


def test_likelihood_weights_come_from_all_texts(spark):
    draw = random.Random(7)
    train = [(i, " ".join(f"w{draw.randrange(30)}" for _ in range(12))) for i in range(1500)]
    fitted = [likelihood.fit(spark.createDataFrame(texts, DOCS))[0].weights for texts in (train, train[::-1])]
    assert abs(fitted[0] - fitted[1]).max() < 1e-5  # in whatever order they are read


def test_likelihood_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], DOCS)
    model, counts = likelihood.fit(docs.limit(0))
    assert rows(likelihood.score(docs, model, counts), "n_tokens", "n_known", "base_score") == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}


def test_unseen_words_cost_their_letters(spark):
    train = [(i, "the cat sat on the mat and the dog sat on the rug") for i in range(50)]
    noise = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyz0123456789", k=400))  # made up
    model, counts = likelihood.fit(spark.createDataFrame(train, DOCS))
    found = rows(likelihood.score(spark.createDataFrame([(1, train[0][1]), (2, noise), (3, "zq")], DOCS), model, counts), "bits_per_byte", "score")
    assert found[2][0] > 4 > found[1][0]
    plain = likelihood.score(spark.createDataFrame([(1, "xxxxzq")], DOCS), model, counts).first()
    assert plain.score == pytest.approx(found[3][1])  # the same suffix class


def test_binary_code_is_a_complete_prefix_code():
    code = likelihood.binary_code([5, 1, 1, 8, 3])
    assert sum(2.0 ** -len(bits) for _, bits in code) == 1 and len({tuple(bits) for _, bits in code}) == 5


# Personal data


def test_surrogates_keep_type_identity_and_format(spark):
    docs = [
        (1, "Call +1 (217) 555-0713 or 217-555-0713, write to Jo@mail.example and jo@mail.example."),
        (2, 'token = "0b0b3c6a43eb78aa99cbd7049c572391524f37a8" from 10.0.254.1, card 4845 1681 1440 7329'),
        (3, "Mrs. Anna Smith and Mr. Carl Smith; госпожа Иванова"),
        (4, "On 2024-05-12 we paid 1,234.50 for v1.2.3 at 10:20."),
        (5, None),
        (6, ""),
    ]
    found = rows(personal_data.replace_personal_data(spark.createDataFrame(docs, DOCS).withColumn("entities", F.lit(0)), "key"), "text", "entities")
    phones = re.fullmatch(r"Call \+1 \((\d{3})\) (\d{3})-(\d{4}) or (\d{3})-(\d{3})-(\d{4}), write to (\w+@example.org) and (\S+)\.", found[1][0]).groups()
    assert phones[:3] == phones[3:6] != ("217", "555", "0713") and phones[6] == phones[7]
    assert re.fullmatch(r'token = "[0-9a-f]{40}" from (\d+\.){3}\d+, card 4\d{3} \d{4} \d{4} \d{4}', found[2][0]) and "1681" not in found[2][0]
    woman, man, russian = re.fullmatch(r"Mrs\. (\w+na \w+) and Mr\. (\w+ro \w+); госпожа ([а-яА-Я]+ва)", found[3][0]).groups()
    assert woman.split()[1] == man.split()[1] != "Smith" and russian != "Иванова"
    assert found[4] == (docs[3][1], []) and found[5] == (None, []) and found[6] == ("", [])


def test_names_and_numbers_in_all_their_forms(spark):
    docs = [  # made-up persons and numbers
        (1, "Mrs. Anna Smith came. Smith said that Anna's car and Smithson's stay."),
        (2, "Dr. J. Smith met Mr. Juan Carlos Garcia Lopez."),
        (3, "01 23 45 67 89, +33 1 23 45 67 89, 030 12345678"),
    ]
    found = rows(personal_data.replace_personal_data(spark.createDataFrame(docs, DOCS), "key"), "text", "entities")
    given, surname = re.fullmatch(r"Mrs\. (\w+) (\w+) came\. \2 said that \1's car and Smithson's stay\.", found[1][0]).groups()
    assert given != "Anna" and surname != "Smith"
    assert re.fullmatch(rf"Dr\. [A-Z]\. {surname} met Mr\. \w+ \w+ \w+ \w+\.", found[2][0]) and not re.search("Juan|Carlos|Garcia|Lopez", found[2][0])
    assert re.fullmatch(r"\d\d( \d\d){4}, \+\d\d \d( \d\d){4}, \d{3} \d{8}", found[3][0])
    assert found[3][1] == ["phone"] * 3 and "23 45" not in found[3][0] and "12345678" not in found[3][0]


@pytest.mark.parametrize("text, types", [  # made-up data
    ("NL91ABNA0417164300 and GB82 WEST 1234 5698 7654 32", ["iban", "iban"]),
    ("password: hunterxyz", ["secret"]),
    ("card 4111 1111 1111 1111, 4111111111111111", ["card", "card"]),
    ("1200 1300 1400 people, 12 345 6789 units, NL92ABNA0417164300, 4111111111111112, password: required", []),
])
def test_check_digits_and_labels(spark, text, types):
    found = rows(personal_data.replace_personal_data(spark.createDataFrame([(1, text)], DOCS), "key"), "text", "entities")[1]
    assert found[1] == types and (found[0] == text) == (not types)


def test_addresses_stay_in_their_network(spark):
    old = ["192.168.0.1", "10.1.2.3", "172.20.1.1", *(f"8.8.{i}.{j}" for i in range(30) for j in range(100))]
    found = rows(personal_data.replace_personal_data(spark.createDataFrame([(1, " ".join(old))], DOCS), "key"), "text")[1].split()
    own = [bool(re.match(r"(10|127|192\.168|172\.(1[6-9]|2\d|3[01]))\.", address)) for address in found]
    assert own == [True] * 3 + [False] * 3000 and len(set(found)) == len(old)
    assert [address.split(".")[0] for address in found[:3]] == ["192", "10", "172"]


@pytest.mark.parametrize("text", ["Mr. " + "A" * 1_000_000, "Mr. " + "Ann " * 20_000, "a@" + "b." * 500_000, "Mr. " + "J." * 500_000, "1 " * 500_000])
def test_long_texts_end(spark, text):
    table = spark.createDataFrame([(1, text)], DOCS)
    assert personal_data.replace_personal_data(table, "key").where(F.length("text") > 0).count() == 1


def test_digits_are_permuted(spark):
    for width in (1, 2, 3):
        numbers = spark.range(10**width).select(F.lpad(F.col("id").cast("string"), width, "0").alias("n"))
        new = [r[0] for r in numbers.select(personal_data._permute_digits("key", F.col("n"))).collect()]
        assert len(set(new)) == 10**width and all(len(n) == width for n in new)


# Pages


def test_main_text_without_surroundings(spark):
    page = lambda i: (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><div class='cookie-notice'>We use cookies</div><nav><a>Home</a></nav>"
        f"<div class='post post-{i}'><h1>Title &amp; {i}</h1><p>One  <b>tw</b>o<br>three<p>Four<script>var x='</p>'</script></div>"
        f"<div class=sidebar>Side</div><section id=comments><p>Nice {'post ' * 50}</p></section><footer>F</footer>"
    )
    pages = [(i, "https://a.example/1", page(i)) for i in range(3)] + [(3, None, None), (4, "x", ""), (5, "https://a.example/", "<p>Plain <a")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string").withColumn("main_text", F.lit(0))
    found = {r.page_id: r.main_text for r in html_text.extract_text(table).collect()}
    assert found == {i: f"Title & {i} One two three Four" for i in range(3)} | {3: "", 4: "", 5: "Plain <a"}


FILL = " ".join(["Long text of the article."] * 20)


@pytest.mark.parametrize("page, text", [
    (f"<body><div class='content has-sidebar'><article><h1>T</h1><p>{FILL}</article><div class=sidebar>S</div></div>", f"T {FILL}"),
    (f"<body><div class='elementor-widget-container'><p>{FILL}</div><div class=cookie-notice>C</div>", FILL),
    (f"<body class=comments-open><form id=all><div class=content><h1>T</h1><p>Intro</p><section class=part><p>{FILL}</p></section></div></form>", f"T Intro {FILL}"),
    (f"<body><div class=page><section class=a>{FILL}</section><section class=b>Second {FILL}</section></div><footer>F", f"{FILL} Second {FILL}"),
    (f"<body><div class=widget><article>{FILL}</article></div><div class=comments><article>Mine {FILL} {FILL}</article></div>", FILL),
    ("<p>1 < 2 <b class=ad>Buy</b> and 3 > 2 <!-- hidden", "1 < 2 and 3 > 2"),
    ("<p title='a > b'>Quoted</p><p class=\"open>Lost</p>", "Quoted Lost"),
])
def test_articles_stay_whole(spark, page, text):
    table = spark.createDataFrame([(1, "https://a.example/", page)], "page_id int, url string, html string")
    assert html_text.extract_text(table).first().main_text == text


@pytest.mark.parametrize("part", ["<a ", "<a '", "<div>x", "<p class='", "<li>", "<script ", "</b>", "<!--", "&lt", "<td a=\"b\"><tr>"])
def test_long_broken_pages_take_seconds(part):
    start = time.monotonic()
    html_text.main_text(part * ((1 << 20) // len(part)), None)
    assert time.monotonic() - start < 30
