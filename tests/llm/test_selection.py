"""Resampling, tokenizer alignment and near-duplicate groups against plain computations on small tables."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from postlens.llm import alignment, minhash, resampling
from tests.llm.corpus import ODD_TEXTS, documents, prose


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_resampling_equals_its_definition(spark):
    texts = [*ODD_TEXTS, *(prose(k, 10 + k % 40) for k in range(150))]
    targets = ["alpha beta gamma", "Alpha, delta!", None, prose(3, 30)]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return words, [crc32(x.encode()) % 10_000 for x in (*words, *map(" ".join, zip(words, words[1:])))]

    found, wanted = (Counter(b for t in some for b in runs(t)[1]) for some in (texts, targets))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (found.total() + 10_000) / (found[b] + 1) / (wanted.total() + 10_000)))
            for b in range(10_000)}
    rows = {}
    for k, text in enumerate(texts):
        words, own = runs(text)
        noise = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        rows[k] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None, len(words)]
    enough = sorted((k for k in rows if rows[k][4] >= 20), key=lambda k: (-rows[k][2], k))
    for place, k in enumerate(enough[:len(enough) // 4]):
        rows[k][3] = place + 1
    result = resampling.resample(documents(spark, texts), documents(spark, targets))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in result.collect()} == {
        k: row[:4] for k, row in rows.items()}


def test_features_do_not_depend_on_where_a_text_is_cut():
    text = prose(1, 300).encode()
    whole = Counter(s for _, sums in resampling.features(text, 3) for s in sums)
    words = text.split()
    assert whole == Counter(crc32(b" ".join(words[k:k + n])) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    assert [w for part in resampling.word_lists(text, 10) for w in part] == words


def test_empty_tables_pass(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert resampling.resample(empty, empty).count() == 0
    assert minhash.group_near_duplicates(empty).count() == 0
    assert alignment.count_links(spark, alignment.align_documents(empty)).count() == 0


def test_rows_without_or_with_repeated_ids_pass(spark):
    same = prose(1, 50)
    docs = spark.createDataFrame([(None, same), (None, "alone"), (3, same), (3, prose(2, 50)), (3, same), (4, prose(2, 50))],
                                 "doc_id long, text string")
    found = minhash.group_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3), (3, 3), (4, 3)]
    ranks = [r["rank"] for r in resampling.resample(docs, docs, percent=100).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5]
    assert alignment.count_links(spark, alignment.align_documents(docs)).count() == 6


@pytest.mark.parametrize("limits", [{}, {"longest_list": 2, "block": 4}])
def test_near_duplicates_equal_all_pairs(spark, limits):
    def edited(k):
        words = prose(k // 12, 70).split()
        for at in range(k % 12):
            words[at * 5] = f"w{k % 7}"
        return " ".join(words)

    texts = [*ODD_TEXTS, "One two THREE", "one two three", *map(edited, range(120)), edited(3).upper()]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    near = [[j for j, b in enumerate(sets) if a and b and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    group = list(range(len(texts)))
    while (new := [min([group[k], *(group[j] for j in near[k])]) for k in range(len(texts))]) != group:
        group = new
    found = minhash.group_near_duplicates(documents(spark, texts), **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        k: (len(sets[k]), group[k]) for k in range(len(texts))}


def plain_alignment(tokenizer, pair, text):
    """Token bytes compared one by one, with ids from the tokenizer file's own library."""
    if not text:
        return 0, 0, "", []
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, pair.encode_b(text)
    spans = []
    for ids, spelled in ((a, pair.bytes_a), (b, pair.bytes_b)):
        at, own = 0, []
        for k in ids:
            own.append((at, at := at + len(spelled[k]), k))
        spans.append(own)
        if b"".join(spelled[k] for k in ids) != (" " + text).encode():
            return 0, 0, "", []
    groups, links, ends, low = [[[], []]], [], {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}, 0
    for cut in sorted(ends):
        groups.append([",".join(str(k) for s, e, k in side if low <= s and e <= cut) for side in spans])
        inside = [[x for x in side if low <= x[0] and x[1] <= cut] for side in spans]
        links += [(x[2], y[2]) for x in inside[0] for y in inside[1] if max(x[0], y[0]) < min(x[1], y[1])]
        low = cut
    return len(a), len(b), ";".join(map("|".join, groups[1:])), sorted(links)


def test_alignment_equals_token_by_token_comparison(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    tokenizer, pair = Tokenizer.from_file(paths[0]), alignment.TokenizerPair(*paths)
    tokenizer.encode_special_tokens = True
    texts = [*(t for t in ODD_TEXTS if len(t or "") < 1000), "<|endoftext|> <s></s>", "▁ is a sign of its own", "  two  spaces\n\n",
             "unbelievably antidisestablishmentarian naïve café 12345 日本", *(prose(k, 40).title() for k in range(20))]
    want = [plain_alignment(tokenizer, pair, t) for t in texts]
    docs = Counter(link for w in want for link in set(w[3]))
    highest = defaultdict(int)
    for (a, _), n in docs.items():
        highest[a] = max(highest[a], n)
    found = alignment.count_links(spark, alignment.align_documents(documents(spark, texts))).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in found} == {
        k: (*w[:3], len(w[3]), sum(docs[x] == highest[x[0]] for x in w[3]), sum(docs[x] for x in w[3])) for k, w in enumerate(want)}


def test_long_texts_are_encoded_in_parts():
    text = prose(5, 90_000)
    parts = list(alignment.text_parts(text))
    assert len(parts) > 1 and " ".join(parts) == text
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    a, b = ([k for part in pair.encode(text) for k in part[side]] for side in (0, 1))
    assert a == pair.encode_a(" " + text) and b == pair.encode_b(text)


def test_texts_aligned_together_equal_texts_aligned_alone(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    texts = [*ODD_TEXTS, "a" * 3000 + "=" * 500, "▁", *(prose(k, 1 + k * 7 % 90) + " " * k + "ꙮ中é" for k in range(60))]
    together = alignment.align_texts(pair, texts)
    monkeypatch.setattr(alignment, "TOGETHER", 0)
    for text, (*counts, links) in zip(texts, together, strict=True):
        (alone,) = alignment.align_texts(pair, [text])
        assert [*alone[:4], alone[4].tolist()] == [*counts, links.tolist()]


def test_merging_by_score_equals_the_models_own_library():
    folder = os.environ["TOKENIZER_DIR"]
    pair = alignment.TokenizerPair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    signs = [chr(k) for k in range(0x3100) if k != 0x2581]
    for text in [" " * 40 + "x" + " " * 17, *(f"the{sign}er {sign}" for sign in signs)]:
        ((_, found),) = pair.encode(text)
        assert found.tolist() == pair.encode_b(text)
