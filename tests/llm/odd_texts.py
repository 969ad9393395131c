"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in "bdfgklmnprst" for b in ("ado", "eri", "imu", "ola", "uxen")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, label string, score double"


def sentence(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_documents(spark):
    """NULLs in every column, empty, blank and very long texts, copies, near copies, a repeated row, and clashing columns."""
    base = sentence(1, 200)
    near = base.replace(base.split()[100], "changed", 1)
    texts = {
        1: base, 2: base, 3: near.upper(), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "one two", 9: sentence(2, 60_000),
        10: sentence(3, 150), 11: "\n".join(sentence(k, 12) for k in range(20, 30)), 12: "\n".join(sentence(k, 12) for k in range(25, 40)),
        13: "Licensed under the Apache License, Version 2.0.\nÀ l'été\u00a0MIT\tLicense", 14: "x" * 200_000,
    }
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t), 7, "x", 0.5) for i, t in texts.items()]
    rows += [rows[9], (None, base, None, None, None, None, None, None), (15, sentence(4, 90), None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
