"""Scores, rules, licences, languages, benchmark leaks and tokens on small invented texts."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, contamination, languages, licenses, quality, repetition, toxicity
from ledgerflow.llm.texts import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "é", "x" * 3000, "a\x0bb\x0cc", "line\nline\n\nline \nline", "#*$ %&| <>", "the the the the"]
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)


def docs_of(spark, texts, schema="doc_id long, text string, score string, label string"):
    return spark.createDataFrame([(i, t, "taken", "taken") for i, t in enumerate(texts)], schema).repartition(3)


def sentences(rnd, vocabulary, count):
    return " ".join(rnd.choice(vocabulary) for _ in range(count)).capitalize() + "."


def test_repetition_figures_match_a_plain_count(spark):
    rnd = random.Random(5)
    texts = ODD + [" ".join(rnd.choice("abcdefgh"[: k % 7 + 2]) + rnd.choice("xyz") for _ in range(k * 9)) + "\nend\nend"
                   for k in range(1, 25)]
    found = {r.doc_id: r for r in repetition.measure_repetition(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_long_repeats_fail_and_plain_text_is_kept(spark):
    rnd = random.Random(2)
    plain = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(300))
    part = " ".join(plain.split()[:40])
    found = repetition.measure_repetition(docs_of(spark, [plain, f"{plain} {part} {part}"])).collect()
    assert {r.doc_id: r.kept for r in found} == {0: True, 1: False}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR names no vocabulary files")
def test_tokens_equal_those_of_the_library(spark):
    rnd = random.Random(9)
    letters = [chr(c) for c in range(32, 0x250) if chr(c).isprintable()] + list(" ''\t\n\r\x1c\x1f\x85İΣσςßКы語😀½²")
    texts = ODD + ["".join(rnd.choice(letters) for _ in range(k)) for k in range(1, 300)]
    texts += ["It's DON'T we'll", "a<|endoftext|>b <|startoftext|>", "<|endoftext|>", "<| endoftext|>", "é å"]
    library = Tokenizer.from_file(VOCABULARY)
    found = {r.doc_id: tuple(r)[1:] for r in bpe.tokenize(docs_of(spark, texts), VOCABULARY).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(decoded.encode()).hexdigest()), repr(text)


def labelled(spark, make, count=400):
    rnd = random.Random(4)
    labels = [rnd.random() < 0.7 for _ in range(count)]
    docs = docs_of(spark, [make(rnd, label) for label in labels] + ODD)
    return docs, [(i, int(label), int(label)) for i, label in enumerate(labels)] + [(None, 1, 1), (3, None, None)]


def accuracy(rows, labels):
    known = {i: label for i, label, _ in labels if i is not None and label is not None}
    held_out = [r for r in rows if r.held_out and r.doc_id in known]
    assert len(held_out) > 40
    return sum(r.predicted == known[r.doc_id] for r in held_out) / len(held_out)


@pytest.mark.parametrize("operator", [quality.score_quality, toxicity.score_toxicity])
def test_scores_hold_on_unseen_documents(spark, operator):
    words = "river stone walks under bright morning while seven people carry wooden boats toward open water".split()

    def text(rnd, label):
        own = [rnd.choice(words) for _ in range(rnd.randrange(20, 80))]
        if operator is toxicity.score_toxicity:
            # made-up stand-ins for insults, in changing forms
            return " ".join(own + ["grumblewort" + rnd.choice(["", "s", "ish"])] * label)
        return " ".join(own) if label else " ".join(w.upper() + "$$$" for w in own)

    docs, labels = labelled(spark, text)
    rows = operator(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert accuracy(rows, labels) > 0.95


@pytest.mark.parametrize("operator", [quality.score_quality, toxicity.score_toxicity])
def test_scores_without_labels_or_documents(spark, operator):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len(operator(docs_of(spark, ODD), none).collect()) == len(ODD)
    assert operator(docs_of(spark, ODD).where("doc_id < 0"), none).collect() == []


def test_licences_need_all_their_sentences_in_order(spark):
    grant, notice = licenses.SENTENCES["mit-grant"][0], licenses.SENTENCES["mit-notice"][0]
    texts = [f"Copyright (c) 2020 A\n\n{grant}\n\n{notice}\nMore.", f"{notice} {grant}", grant, "text\nReleased under the MIT License\nmore",
             "Some text. LICENSED under the Apache License, version 2.0. More.", "no licence here", None, "",
             " ".join(licenses.SENTENCES[s][0] for s in licenses.RULES["BSD-3-Clause"][0])]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs_of(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: [], 2: [], 3: ["MIT"], 4: ["Apache-2.0"], 5: [], 6: [], 7: [], 8: ["BSD-3-Clause"]}


def test_every_known_licence_sentence_has_a_cue():
    for texts in licenses.SENTENCES.values():
        assert all(any(cue in text.lower() for cue in licenses.CUES) or " cc by" in f" {licenses.plain(text)}" for text in texts)


def test_language_from_text_host_and_declaration(spark):
    rnd = random.Random(1)
    words = {"en": "the and with that which from have this".split(), "de": "und der nicht sich auch eine werden über".split()}
    rows = [(i, sentences(rnd, words[lang], 12), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    pages = [(i, f'<html lang="{lang}"><script>the the</script><p>{text}</p></html>', f"http://{lang}.example.org/{i}")
             for i, text, lang in rows]
    pages += [(900, '<html lang="de"><p>a</p>', "http://de.example.org/"), (901, "<html><p>語語語語</p>", None), (902, None, None), (903, "12 34", "x")]
    found = {r.page_id: r for r in languages.identify(languages.from_web(
        spark.createDataFrame(pages, "page_id long, html string, url string")), model).collect()}
    assert all(found[i].language == lang and found[i].kept for i, _, lang in rows)
    assert found[900].language in (None, "de")
    assert [found[i].kept for i in (901, 902, 903)] == [False] * 3


def test_reworded_questions_are_found_only_with_consistent_values(spark):
    question = ("In the morning Tom has 12 apples and gives 5 of them to his sister, then he buys 12 pears for 5 dollars "
                "and wants to know how many pieces of fruit he holds.")
    other = question.replace("12", "30").replace("5", "8").replace("Tom", "Ann")
    mixed_up = "In the morning Tom has 30 apples and gives 8 of them to his sister, then he buys 44 pears for 9 dollars."
    rnd = random.Random(3)
    filler = " ".join(f"w{rnd.randrange(999)}" for _ in range(100))
    texts = [f"{filler} {question}", f"{filler} {other} {filler}", f"{filler} {mixed_up}", filler, question[:40], None, ""]
    items = spark.createDataFrame([(7, question), (8, question), (9, "too short"), (10, None)], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contaminated(docs_of(spark, texts), items).collect()}
    assert set(found) == {0, 1}
    assert (found[0].item_id, found[0].replaced, found[1].replaced) == (7, 0, 3)
    assert contamination.contaminated(docs_of(spark, texts), items.where("item_id < 0")).collect() == []


def leaks(spark, texts, questions):
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in contamination.contaminated(docs_of(spark, texts), items).collect()}


def test_each_copy_of_a_question_may_have_its_own_values(spark):
    question = "A baker sells 12 rolls every morning and 5 cakes every evening. How many does the baker sell in 7 days?"
    first = question.replace("12", "30").replace("5", "8").replace("7", "9")
    second = question.replace("12", "44").replace("5", "6").replace("7", "3")
    longer = [text.replace("and", "and also") for text in (first, second)]
    found = leaks(spark, [first, second, f"{first} {second}", f"{first}\n{second}\n{question}", " ".join(longer)], [question])
    assert set(found) == {(i, 0) for i in range(5)}
    assert [found[i, 0].replaced for i in range(5)] == [3, 3, 3, 0, 3]


def test_short_questions_and_those_full_of_numbers_are_found_as_they_stand(spark):
    questions = ["What is the capital of France?", "Add 12 and 7 and 5 and 9 and 31 and 8.", "?!", "", "Why"]
    texts = [f"Some text before. {questions[0]} Paris.", f"so: {questions[1].lower()}", "What is the capital of Spain?",
             "Add 12 and 7 and 5 and 9 and 31 and 9.", "add 12 and 7 and 5 and 9 and 31 and", "the capital of France", "But why?"]
    found = leaks(spark, texts, questions)
    assert set(found) == {(0, 0), (1, 1)}
    assert {(r.windows, r.share, r.replaced) for r in found.values()} == {(1, 1.0, 0)}


def test_short_questions_count_only_as_a_sentence_or_line(spark):
    texts = ["But why?", "That is why it rains.", "Why?", 'He left. "Why?" nobody knew.', "Title\nwhy\nnext line", "And what is it, then?",
             "Well: what is it? A cat.", "what is it", "why why", "Know why. Ask why"]
    found = leaks(spark, texts, ["Why", "What is it"])
    assert {k: r.words for k, r in found.items()} == {(2, 0): 1, (3, 0): 1, (4, 0): 1, (6, 1): 3, (7, 1): 3}


def test_copies_of_questions_match_a_plain_search(spark):
    """Without values to replace, a question is found wherever six of its windows, or all of them, stand."""
    rnd = random.Random(12)
    words = [f"w{chr(97 + i)}" for i in range(26)]
    questions = [" ".join(rnd.choice(words) for _ in range(n)) for n in (8, 9, 12, 13, 14, 30)]
    texts = []
    for k in range(120):
        part = rnd.choice(questions).split()
        a = rnd.randrange(len(part))
        own = [rnd.choice(words) for _ in range(rnd.randrange(30))]
        texts.append(" ".join([*own, *part[a if k % 3 else 0 :], *own[:5]]))
    found = leaks(spark, texts, questions)
    expected = set()
    for i, text in enumerate(texts):
        split = text.split()
        held = {tuple(split[k:k + 8]) for k in range(len(split) - 7)}
        for j, question in enumerate(questions):
            asked = question.split()
            windows = [tuple(asked[k:k + 8]) for k in range(len(asked) - 7)]
            if sum(w in held for w in windows) >= min(6, len(windows)):
                expected.add((i, j))
    assert set(found) == expected and len(expected) > 40


def test_names_that_open_sentences_can_be_replaced(spark):
    question = ("Tom has 12 apples. Tom buys 5 more apples. Tom gives 3 apples to his sister. Tom eats 2 apples. "
                "How many apples are left?")
    other = question.replace("Tom", "Ann")
    found = leaks(spark, [other, f"Exercise\n{other}", other.replace("12", "40"), question], [question])
    assert {i: r.replaced for (i, _), r in found.items()} == {0: 1, 1: 1, 2: 2, 3: 0}


GPL_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def licences_of(spark, texts):
    return [r.licenses for r in licenses.scan_licenses(docs_of(spark, texts)).orderBy("doc_id").collect()]


def test_every_licence_is_found_in_wrapped_texts_and_comments(spark):
    rules = [(name, rule) for name, rules in licenses.RULES.items() for rule in rules]
    wrapped = ["\n\n".join(textwrap.fill(" ".join(licenses.SENTENCES[s][0].split()), 60) for s in rule) for _, rule in rules]
    comments = [textwrap.indent(f"Copyright (C) 2020 A\n\n{text}", " * ", lambda line: True) for text in wrapped]
    assert licences_of(spark, wrapped + comments) == [[name] for name, _ in rules] * 2
    assert licences_of(spark, [f"Copyright (C) 2020 A\n{GPL_NOTICE}", textwrap.indent(GPL_NOTICE, "# ", lambda line: True)]) == [
        ["GPL-3.0-or-later"]] * 2


def test_notices_on_lines_and_in_running_text_count_together(spark):
    wrapped = "\n\n".join(textwrap.fill(" ".join(licenses.SENTENCES[s][0].split()), 60) for s in ("mit-grant", "mit-notice"))
    texts = ["Licensed under CC BY 4.0\nA line of text. Released under the MIT License. More text.",
             f"Pictures\nLicensed under CC BY 4.0\nCopyright (c) 2020 A\n{wrapped}\nLicensed under the Apache License, Version 2.0\nEnd"]
    assert licences_of(spark, texts) == [["CC-BY-4.0", "MIT"], ["Apache-2.0", "CC-BY-4.0", "MIT"]]


def test_common_licences_and_wordings_are_known(spark):
    bsd = " ".join(licenses.SENTENCES[s][0] for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    google = ("   * Neither the name of Google Inc. nor the names of its\ncontributors may be used to endorse or promote products "
              "derived from\nthis software without specific prior written permission.")
    cases = {
        f"{bsd}\n{google}": ["BSD-3-Clause"], f"{bsd}\n{google}\n\n{bsd}": ["BSD-2-Clause", "BSD-3-Clause"],
        GPL_NOTICE.replace("version 3", "version 2"): ["GPL-2.0-or-later"],
        GPL_NOTICE.replace("GNU General", "GNU Affero General"): ["AGPL-3.0-or-later"],
        GPL_NOTICE.replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1"): ["LGPL-2.1-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Released under the MIT License. Text v1.2 is available under CC BY 4.0.": ["CC-BY-4.0", "MIT"],
        "The text is available under the Creative Commons Attribution-ShareAlike 4.0 License.": ["CC-BY-SA-4.0"],
        "Released under CC BY-SA 3.0": ["CC-BY-SA-3.0"], "// SPDX-License-Identifier: GPL-2.0+\nint x;": ["GPL-2.0-or-later"],
        "To the extent possible under law, Ann Lee has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This file is not licensed under the MIT License.": [], "Licensed under the GPLv2.": ["GPL-2.0-only"],
    }
    assert dict(zip(cases, licences_of(spark, list(cases)), strict=True)) == cases


def test_features_that_reach_the_driver_are_bounded(spark):
    examples = spark.createDataFrame([(label, place, bytes(size)) for label, sizes in ((0, [40, 40, 40]), (1, [4, 8, 90, 4]))
                                      for place, size in enumerate(sizes)], "label int, place long, features binary")
    found = toxicity._within(examples, 100).collect()
    assert sorted((r.label, len(r.features)) for r in found) == [(0, 40), (0, 40), (1, 4), (1, 8)]
    assert len(toxicity._within(examples, 1).collect()) == 2


def test_share_of_good_text_comes_from_all_documents(spark):
    rnd = random.Random(6)
    good = [sentences(rnd, ["the", "river", "runs", "past", "old", "mills"], 30) for _ in range(300)]
    bad = ["".join(rnd.choice("$#*&@!zqx ") for _ in range(150)) for _ in range(300)]
    rows = next(slices(pa.array(good[:100] + good[100:150] + bad[:50])))
    features = quality.text_features(rows)
    for share in (0.2, 0.8):
        docs = docs_of(spark, good[: int(300 * share)] + bad[: int(300 * (1 - share))])
        assert abs(quality.estimate_prior(features[:100], features[100:], docs) - share) < 0.1
