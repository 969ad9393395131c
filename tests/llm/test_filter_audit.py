"""The filter audit against a plain walk through every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from aerolake.llm.filter_audit import audit_filters
from tests.llm.odd_texts import odd_documents, sentence

LABELS = "doc_id long, quality int, toxic int, text string"


def failed_filters(doc_id, text, texts):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in texts),
    }
    return {letter for letter, fail in fails.items() if fail}


def audit(documents, labels):
    texts = {(d["doc_id"], d["text"] or "") for d in documents}
    good, toxic = ({r["doc_id"] for r in labels if r[mark] == 1} - {None} for mark in ("quality", "toxic"))
    failed = [(d["lang"] or "", d["doc_id"], failed_filters(d["doc_id"], d["text"] or "", texts)) for d in documents]
    out, shapley = {}, Counter()
    for part in {p for p, *_ in failed}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in failed if p == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                redundant = sum(letter in f for _, f in gone)
                left = [(i, f) for i, f in left if letter not in f]
                gone += removed
                shapley[part, letter] += len(removed)
                only = sum(f == {letter} for p, _, f in failed if p == part)
                lost = [sum(i in marked for i, _ in removed) for marked in (good, toxic)]
                out[part, order, step] = (len(left), len(removed), redundant, only, *lost)
    return {key: (*found, shapley[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def test_every_order_matches_a_plain_walk(spark):
    documents = odd_documents(spark)
    more = [(20 + k, f"{'#' * (k % 2)}{sentence(k % 5, 120)} {'ABC ' * (k % 3 * 40)}", ["en", "de", ""][k % 3], "s", 1, 1, "x", 0.1) for k in range(20)]
    documents = documents.union(spark.createDataFrame(more, documents.schema)).repartition(3)
    labels = spark.createDataFrame(
        [(i, i % 2, int(i % 5 == 0), "x") for i in range(40)] + [(1, 1, 0, "x"), (2, None, 1, "x"), (None, 1, 1, "x")], LABELS
    )
    rows = audit_filters(documents, labels).collect()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    assert found == audit(documents.collect(), labels.collect())


def test_no_documents_give_no_rows(spark):
    documents = odd_documents(spark)
    assert audit_filters(documents.limit(0), spark.createDataFrame([], LABELS)).count() == 0
