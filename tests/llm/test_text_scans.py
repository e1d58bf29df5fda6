"""Operators that read each text on its own, against plain computations on small tables."""

import os
import random
import re

import numpy as np
import pytest

from postlens.llm import languages, licenses, packing, personal_data, token_counts
from tests.llm.corpus import ODD_TEXTS, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_patterns(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            good = {"email": True, "phone": 9 <= len(digits) <= 15,
                    "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split("."))}[kind]
            if good:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_regular_expressions():
    draw = random.Random(0)
    bits = ["1", "23", "4.", ".", "-", " ", "@", "a", ".b", "+", "(", "255", "0", "é", "4111 1111 1111 1111", "10.0.0.1"]
    for _ in range(20_000):
        text = "".join(draw.choices(bits, k=draw.randint(1, 14)))
        assert personal_data.find_patterns(text) == plain_patterns(text), text


# The contact details below are made up for the test.
@pytest.fixture(scope="module")
def contacts(spark):
    draw = random.Random(1)
    rows = []
    for k in range(300):
        text = f"{prose(k, 5)} {{}} {prose(k + 1, 5)}"
        rows.append(text.format(draw.choice([
            f"u{k}@mail{k % 7}.example.com", f"10.{k % 256}.3.4", f"+1 ({200 + k}) 555-{1000 + k}", str(k), "2.5", "none"])))
    return documents(spark, rows + ODD_TEXTS)


def test_tagger_learns_shapes_and_finds_what_patterns_miss(contacts):
    tagger = personal_data.learn_tagger(personal_data.label_by_patterns(contacts))
    # Two numbers side by side are too long for one phone number.
    text = "call +1 (217) 555-1234 10.1.2.3 or 17 now"
    (base, more), = personal_data.find_spans([text], tagger)
    assert [text[a:b] for _, a, b in base] == ["10.1.2.3"]
    assert [(k, text[a:b]) for k, a, b in more] == [("phone", "+1 (217) 555-1234")]


def test_personal_data_is_masked_and_other_columns_kept(contacts):
    tagger = personal_data.learn_tagger(personal_data.label_by_patterns(contacts))
    masked = personal_data.mask_personal_data(contacts, tagger)
    assert masked.columns == contacts.columns
    before = {r.doc_id: r.text for r in contacts.collect()}
    for row in masked.collect():
        if row.text is None or not re.search("[0-9@]", before[row.doc_id]):
            assert row.text == before[row.doc_id]
        else:
            assert not plain_patterns(row.text)


def test_viterbi_finds_the_best_path():
    draw = np.random.default_rng(0)
    tagger = personal_data.ChainTagger()
    tagger.emit[:] = draw.normal(size=tagger.emit.shape)
    tagger.move[:] = draw.normal(size=tagger.move.shape)
    runs = [draw.integers(0, personal_data.FEATURES, (n, personal_data.TEMPLATES)) for n in (1, 3, 4, 2)]
    for run, labels in zip(runs, tagger.decode(runs)):
        scores = tagger.emit[run].sum(axis=1)
        paths = np.stack(np.meshgrid(*[range(5)] * len(run), indexing="ij"), -1).reshape(-1, len(run))
        totals = [scores[range(len(run)), p].sum() + tagger.move[p[:-1], p[1:]].sum() for p in paths]
        assert paths[int(np.argmax(totals))].tolist() == labels


def test_languages_are_told_apart_on_unseen_texts(spark):
    letters = {"xx": "abcde", "yy": "defgh", "zz": "ghijé"}
    draw = random.Random(2)
    rows = [(k, "".join(draw.choices(letters[lang] + " ", k=draw.randint(20, 300))), lang)
            for k, lang in enumerate(sorted(letters) * 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 180"), steps=80)
    found = languages.identify_languages(docs.where("doc_id >= 180"), model).collect()
    assert len(found) == 60 and sum(r.lang == r.lang_pred for r in found) >= 57
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in languages.identify_languages(documents(spark, ODD_TEXTS), model).collect()}
    signs = languages.identify_languages(documents(spark, ["①②③", "½", "Ⅷ", "12 %"]), model).collect()
    assert {r.lang_pred for r in signs} == {"und"}
    assert [odd[k].lang_pred for k in range(4)] == ["und"] * 4 and odd[0].score == 0
    assert odd[7].lang_pred in letters
    assert languages.learn_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in languages.identify_languages(docs, None).collect()} == {"und"}


def test_backpropagation_matches_numeric_slopes():
    draw = np.random.default_rng(0)
    at, units = draw.integers(0, 256, (5, 3)), 4
    table, recurrent = draw.normal(size=(12, 256)).astype("f4"), draw.normal(size=(12, units)).astype("f4")
    wanted = draw.normal(size=(5, units, 3)).astype("f4")
    trace = []
    languages._read(at, table, recurrent, trace)
    slopes = languages._unread(at, recurrent, trace, wanted)
    for weights, slope, places in ((table, slopes[0], [(r, at[1, 0]) for r in range(12)]),
                                   (recurrent, slopes[1], [(r, r % units) for r in range(12)])):
        for place in places:
            sides = []
            for step in (1e-2, -1e-2):
                weights[place] += step
                sides.append((languages._read(at, table, recurrent).astype(float) * wanted).sum())
                weights[place] -= step
            assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(slope[place], abs=2e-2)


def test_piece_counts_equal_greedy_matching(spark):
    pieces = {b"a", b"b", b"c", b"d", b" ", b"abcd", b"bc", b"cd", b"ab", b"bcda", b"dab", b" ab", b"abcdab"}
    counter = token_counts.PieceCounter(pieces)
    draw = random.Random(3)
    for _ in range(5000):
        word = rest = bytes(draw.choices(b"abcd", k=draw.randint(0, 14)))
        count = 0
        while rest:
            rest = rest[max(k for k in range(1, len(rest) + 1) if rest[:k] in pieces):]
            count += 1
        assert counter.count_word(word) == count, word
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, ODD_TEXTS)).collect()}
    assert counts[0] == counts[1] == counts[2] == 0 < counts[6] and counts[9] == counts[10]


def test_license_phrases_and_templates(spark):
    texts = [*ODD_TEXTS, "Under the MIT\nLicense; the mit-license", "released, under THE (MIT) license",
             "under license of the MIT, released " + "x " * 200, "licensed under cc by nc 4 0", "license mit under the released"]
    n = len(ODD_TEXTS)
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].first_word, rows[0].labels, rows[0].score) == (0, None, "", 0)
    assert (rows[n].n_base, rows[n].first_word, rows[n].last_word, rows[n].base_labels) == (2, 2, 5, "mit")
    assert rows[n + 1].labels == "mit"
    assert (rows[n + 3].base_labels, rows[n + 3].labels) == ("", "cc-by-nc")
    assert (rows[n + 4].n_base, rows[n + 4].labels) == (0, "mit")


def test_wrapped_notices_and_long_templates_are_found(spark):
    whole = " ".join(f"word{k}" for k in range(300))
    texts = ["x " * 7 + "Licensed under CC\nBY-NC 4.0", "y " * 211 + whole.replace("9 ", "9\n") + " z" * 50, "word1 " * 400]
    templates = [*licenses.TEMPLATES, ("whole", whole)]
    found = licenses.scan_licenses(documents(spark, texts), templates).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in found] == [("cc-by-nc", 1), ("whole", 1), ("", 0)]


@pytest.mark.parametrize("text, labels", [
    ("Released under the BSD License", "bsd"),
    ("Licensed under the Mozilla Public License, Version 2.0", "mpl"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC\nBY-NC-SA 4.0", "cc-by-nc-sa"),
    ("Released under the Example License", ""),
    ("Licensed under CC BY 4.0. " + "x " * 40 + "Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided "
     "that the following conditions\n# are met:", "bsd"),
    # The phrase "general public license" stands in this notice too.
    ("This work is licensed under the GNU Lesser General Public License, version 3", "gpl,lgpl"),
])
def test_alike_notices_are_told_apart(text, labels):
    finder = licenses.NoticeFinder(licenses.TEMPLATES, {}, 0.8)
    words = licenses.words_of("some words before " + text + " and behind")
    found = finder.find(words, finder.known.intersection(words))
    assert sorted(found) == [k for k in labels.split(",") if k and (k != "gpl" or "Lesser" not in text)]


def test_positional_filter_rejects_pairs_without_a_match():
    join = licenses.TemplateJoin([("t", "a b c d e")], dict(zip([b"a", b"b", b"c", b"d", b"e"], range(5))), 0.6)
    assert list(join.candidates({b"c", b"d"})) == [] and list(join.candidates({b"c", b"d", b"e"})) == [0]
    both = licenses.TemplateJoin([("t", "c d e"), ("u", "a b x")], dict(zip([b"a", b"b", b"x", b"c", b"d", b"e"], range(6))), 0.6)
    # Three known words, but none lies behind the one that the block shares with the first template.
    assert list(both.candidates({b"a", b"b", b"c"})) == [1]


def test_filters_lose_no_match():
    draw = random.Random(4)
    words = [f"w{k}" for k in range(12)]
    templates = [(str(k), " ".join(draw.sample(words, draw.randint(1, 8)))) for k in range(20)]
    join = licenses.TemplateJoin(templates, {w.encode(): draw.randint(0, 9) for w in words}, 0.6)
    for _ in range(2000):
        block = {w.encode() for w in draw.sample(words, draw.randint(0, 12))}
        want = {k: len(block & set(t.encode().split())) / len(set(t.split())) for k, t in templates}
        assert dict(join.match(block)) == {k: s for k, s in want.items() if s >= 0.6 - 1e-9}


def test_encoder_equals_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, own, draw = Tokenizer.from_file(path), packing.TextEncoder(path), random.Random(5)
    bits = ["a", "B", "é", "é", "Σ", "σ", "İ", "K", " ", "\x1c", "\x85", "1", "½", "日", "—", ".", "'s", "\n", "🙂",
            "ẞ", "\x00", "​", "<|endoftext|>", "<|"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 8))) for _ in range(5000)]
    for text in texts + [t or "" for t in ODD_TEXTS]:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_only_exact_special_tokens_are_special():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, own = Tokenizer.from_file(path), packing.TextEncoder(path)
    for text in ("<|ENDOFTEXT|>", "<|EndOfText|><|endoftext|>", "a<|endoftext|>B <|startoftext|>", "<|endoftext|", "É <| x"):
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_covers_each_token_once_without_padding(spark):
    docs = documents(spark, ODD_TEXTS + [prose(k, 5 * k) for k in range(100)])
    rows = packing.pack_documents(docs, group_tokens=30_000).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(by_doc) == docs.count() and by_doc[0][0].doc_tokens == 1
    for pieces in by_doc.values():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert sum(r.length for r in pieces) == pieces[0].doc_tokens
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
        assert total == pieces[0].context <= 2048 and total & (total - 1) == 0
