"""The secret scan against Python's own patterns.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from aerolake.llm.secrets import find_candidates, running_totals, scan_secrets
from tests.llm.odd_texts import odd_documents, sentence

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    key = lambda letters, n: "".join(rng.choices(letters, k=n))
    letters = "abcdefXYZ0123456789"
    example = "Example0Key1Example2Key"
    pieces = [
        'token = "' + key("0123456789abcdef", 40) + '"', "PassWord: short", "password: 'secret: longvalue123", "api_key==" + key(letters, 12),
        "apikey = \"\"", "AKIA" + key("ABC123", 16), "AKIAKIA1", "xAKIA" + key("ABC123", 12) + "z", key("0123456789abcdef", 31),
        key("0123456789abcdef", 64) + "g", "secret\n=abcdefghij", "\U0001f511 token:é", "\U0001f511 ToKeN:12345678é", "toKen=abcdefghijk",
    ]
    texts = [f"{a} {sentence(i, 3)}{b}{c}" for i, (a, b, c) in enumerate(zip(pieces, pieces[3:] + pieces[:3], pieces[7:] + pieces[:7]))]
    texts += [f"sk {example} {sentence(k, 5)}" for k in range(4)] + [f"sk Own0Key1Own2Key3Own4Key {k}" for k in range(2)]
    texts += [" ".join(f"token={key(letters, 9)}" for _ in range(2_000))]
    odd = odd_documents(spark)
    rows = [(100 + i, text, None, f"owner{i}", None, None, None, None) for i, text in enumerate(texts)]
    return odd.union(spark.createDataFrame(rows, odd.schema)).repartition(3).persist()


def test_base_spans_match_python(documents):
    rows = scan_secrets(documents).collect()
    texts = {}
    for d in documents.collect():
        texts.setdefault(d["doc_id"], d["text"] or "")
    assert len(rows) == documents.count()
    for r in rows:
        expected = base_spans(texts[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex")]
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        spans = r["spans"].split(",") if r["spans"] else []
        assert [s for s in spans if not s.startswith("random")] == expected
        assert r["n_live"] + r["n_examples"] == len(spans)


def test_values_of_many_owners_are_examples(documents):
    spans = {r["doc_id"]: r for r in scan_secrets(documents).where("doc_id between 114 and 119").collect()}
    assert all(spans[i]["spans"] == "" for i in range(114, 118))
    assert all(spans[i]["spans"] == "random:3:26" and spans[i]["n_live"] == 1 for i in (118, 119))
    kept = scan_secrets(documents, example_owners=5).where("doc_id between 114 and 117").collect()
    assert all(r["spans"] == "random:3:26" for r in kept)
    assert scan_secrets(documents.limit(0)).count() == 0


def test_running_totals(spark):
    for n in (0, 1, 511, 512, 513, 2_000):
        row = spark.range(1).select(running_totals(F.slice(F.sequence(F.lit(1), F.lit(n + 1)), 1, n)).alias("sums")).first()
        assert row["sums"] == [k * (k + 1) // 2 for k in range(1, n + 1)]


def test_no_value_is_stored_in_the_clear(documents):
    found = find_candidates(documents, F.col("source"), F.col("doc_id"))
    assert dict(found.dtypes)["candidates"].endswith("value:binary>>") and "text" not in found.columns
