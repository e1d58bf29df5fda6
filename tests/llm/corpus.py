"""Small made-up document tables with odd rows."""

import random

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def documents(spark, texts, **more):
    """Documents with ids from 0 and extra columns whose names clash with those operators add."""
    rows = [(k, t, "en", f"src{k % 3}", len(t or ""), "mine", -1) for k, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, labels string, size int")


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


ODD_TEXTS = [None, "", " \n\t ", "...", "é", "日本語 テキスト", "word", "x" * 50_000, prose(1, 30_000),
             prose(2, 40), prose(2, 40), prose(2, 40), "a\x00b\x1cc", "İΣ ς 🙂", "1 2 3", "A-Z a-z"]
