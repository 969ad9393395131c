"""Text operators against plain Python on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import language_model, licenses, line_dedup, mixing, packing, quality
from aerolake.llm.language_model import score_texts
from aerolake.llm.near_duplicates import near_duplicate_groups
from aerolake.llm.ngram_trie import PairTrie
from aerolake.llm.word_hashing import small_batches, word_hashes
from tests.llm.odd_texts import SCHEMA, odd_documents, sentence


@pytest.fixture(scope="module")
def docs(spark):
    return odd_documents(spark).repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


def test_equal_words_have_equal_hashes():
    texts = ["One\ttwo  one", None, "", "é É one\u00a0two", "a" * 300_000 + " one"]
    hashes, begins = word_hashes(pa.array(texts))
    seen = defaultdict(set)
    for text, lo, hi in zip(texts, begins[:-1], begins[1:]):
        assert hi - lo == len(words_of(text))
        for word, value in zip(words_of(text), hashes[lo:hi].tolist()):
            seen[word].add(value)
    assert all(len(v) == 1 for v in seen.values()) and len(set.union(*seen.values())) == len(seen)


def test_hashing_many_texts_takes_little_memory():
    batch = pa.record_batch({"text": pa.array(["some words of a text " * 200] * 2000)})
    tracemalloc.start()
    words = sum(len(word_hashes(part.column("text"))[0]) for part in small_batches([batch], "text"))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 2_000_000 and most < 20_000_000


def test_near_duplicates(docs, empty):
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count() and near_duplicate_groups(empty).count() == 0
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert found[1] == found[2] == found[3] == 1 and found[7] == found[8] == 7
    assert all(found[i] == i for i in (4, 5, 6, 9, 10, 11, 12, 13, 14, 15)) and found[None] is None
    assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in rows)
    assert {r["doc_id"]: r["n_shingles"] for r in rows if r["doc_id"] in (4, 5, 6, 7)} == {4: 0, 5: 0, 6: 0, 7: 1}


def test_near_duplicates_equal_all_pairs(spark):
    # Chains of copies that drift apart, so that components hold pairs which are not linked.
    rng, texts = random.Random(11), []
    for family in range(12):
        words = sentence(100 + family, 60).split()
        for _ in range(12):
            words = [*words]
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    sets = [{tuple(words_of(t)[i : i + 5]) for i in range(56)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))


@pytest.mark.parametrize("turned", [False, True])
def test_rows_that_share_an_id_keep_their_texts(spark, turned):
    near = sentence(3, 60)
    rows = [(1, sentence(2, 60)), (1, near), (2, f"{near} more")]
    found = near_duplicate_groups(spark.createDataFrame(rows[::-1] if turned else rows, "doc_id long, text string").coalesce(1))
    assert {(r["doc_id"], r["component_id"]) for r in found.collect()} == {(1, 1), (2, 1)}


def test_lines_within_one_edit_go(spark, docs, empty):
    first = "the quick brown fox jumps over the lazy dog again today"
    words = first.split()
    lines = {
        1: first, 2: first.upper(), 3: first.replace("fox", "cat"), 4: " ".join(words[1:]), 5: " ".join([*words, "now"]),
        6: first.replace("fox", "cat").replace("dog", "cow"), 7: "too short", 8: "too short",
    }
    made = spark.createDataFrame([(i, f"{t}\nown words of {sentence(i, 9)}") for i, t in lines.items()], "doc_id long, text string")
    gone = {r["doc_id"]: r["lines"] for r in line_dedup.repeated_lines(made).collect()}
    # 6 is two edits from 1 but one from 3, which comes earlier.
    assert gone == {2: [0], 3: [0], 4: [0], 5: [0], 6: [0]}
    kept = line_dedup.remove_repeated_lines(docs)
    assert kept.count() == docs.count() and line_dedup.remove_repeated_lines(empty).count() == 0
    removed = {r["doc_id"]: r["lines_removed"] for r in kept.collect()}
    assert removed[12] == 5 and removed[2] == 1 and removed[10] == 0 and removed[None] == 0


def test_longer_lines_may_differ_by_more_words(spark):
    rng, lines = random.Random(7), []
    for size in (39, 40, 59, 60, 130):
        for edits in range(size // 20 + 2):
            words = [f"{size}x{edits}x{k}" for k in range(size)]
            lines.append((edits == 0, " ".join(words)))
            for place in sorted(rng.sample(range(size), edits), reverse=True):
                words[place : place + 1] = rng.choice([["new"], [words[place], "more"], [words[place], "more"]])
            lines.append((edits <= max(1, size // 20), " ".join(words)))
    rows = [(i, text) for i, (_, text) in enumerate(lines)]
    gone = {r["doc_id"] for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert gone == {i for i, (near, _) in enumerate(lines) if near and i % 2}


def test_lines_meet_beyond_the_earliest_of_a_run(spark):
    # All lines begin alike, and the last is near the second only.
    same, ends = sentence(5, 30), [sentence(k, 20).split() for k in (6, 7)]
    changed = [*ends[1][:4], "one", *ends[1][5:14], "two", *ends[1][15:]]
    rows = [(i, f"{same} {' '.join(end)}") for i, end in enumerate([*ends, changed])]
    gone = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["lines"]) for r in gone] == [(2, [0])]


def test_only_lines_that_may_be_near_are_compared(spark, monkeypatch):
    # Most lines share runs of words with others, but none is near another.
    rng, texts, store = random.Random(11), [], line_dedup.stored
    rows = [(i, "\n".join(" ".join(f"word{rng.randrange(40)}" for _ in range(50)) for _ in range(10))) for i in range(100)]

    def stored(df, job):
        found = store(df, job)
        texts.append(found.count() if "words" in df.columns else 0)
        return found

    monkeypatch.setattr(line_dedup, "stored", stored)
    assert line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(texts) < 100


def test_pages_of_one_template_are_hardly_compared(spark, monkeypatch):
    # Any two of these made-up pages differ in more than the 10 words that near ones may.
    rng, pairs, store = random.Random(13), [], line_dedup.stored
    page = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(60):
        changed = set(rng.sample(range(200), 12))
        rows.append((i, " ".join(f"own{i}x{k}" if k in changed else word for k, word in enumerate(page))))
    rows.append((60, " ".join(rows[30][1].split()[5:])))  # near one page that is not the first

    def stored(df, job):
        found = store(df, job)
        pairs.append(found.count() if df.columns == ["place", "earlier"] else 0)
        return found

    monkeypatch.setattr(line_dedup, "stored", stored)
    gone = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["lines"]) for r in gone] == [(60, [0])]
    assert 0 < sum(pairs) < 100


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and mixing.mix_sources(empty).count() == 0
    sizes = Counter(len(words_of(r["text"])) for r in docs.collect())
    assert Counter(r["size"] for r in rows) == sizes
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert math.isclose(sum(target.values()), sum(r["size"] for r in rows))


def test_pieces_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs.where("doc_id != 10")).collect()
    assert packing.pack_documents(empty).count() == 0
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for r in docs.where("doc_id != 10").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        own = sorted(pieces[r["doc_id"]], key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), np.uint32).tolist() == ids
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= packing.SEQUENCE_TOKENS


def test_windows_cost_as_little_as_any():
    rng = np.random.default_rng(5)
    cuts = np.unique(rng.integers(1, 30_000, 60).tolist() + list(range(4000, 30_001, 2000)))
    cost = rng.integers(0, 200, len(cuts))
    best, places = {0: 0}, [0, *cuts.tolist()]
    for j, p in enumerate(places[1:]):
        best[p] = min(best[q] + packing.SEQUENCE_TOKENS - (p - q) for q in places[: j + 1] if p - q <= packing.SEQUENCE_TOKENS) + cost[j]
    ends, total = packing.best_windows(cuts, cost, True), 0
    for lo, hi in zip([0, *ends], ends):
        total += packing.SEQUENCE_TOKENS - (hi - lo) + cost[np.searchsorted(cuts, hi)]
    assert ends[-1] == cuts[-1] and total == best[cuts[-1]]


def test_quality_on_unseen_rows(spark, empty):
    good = [(i, sentence(i, 80), 1) for i in range(0, 400, 2)]
    bad = [(i, sentence(i, 80).replace(" ", "### "), 0) for i in range(1, 400, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    weights = quality.train_quality_model(rows, rows.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.quality_scores(rows, weights).where("doc_id >= 300").collect()
    assert all((r["score"] >= quality.THRESHOLD) == (r["doc_id"] % 2 == 0) for r in scored)
    assert quality.quality_scores(empty, weights).count() == 0
    unlearnt = quality.train_quality_model(empty, empty.select("doc_id", F.lit(1).alias("quality")))
    odd = quality.quality_scores(odd_documents(spark), unlearnt).collect()
    assert {r["score"] for r in odd} == {0.5}


def test_licenses(docs, empty):
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert licenses.scan_licenses(empty).count() == 0
    r = rows[13]
    # A no-break space is no separator here, so "été MIT" is one word and "MIT License" is not named.
    assert (r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (1, 3, 3, "apache")
    assert r["labels"] == "apache,apache-2.0" and 0.5 <= r["score"] <= 1
    assert (rows[4]["n_words"], rows[4]["n_base"], rows[4]["first_word"], rows[4]["labels"], rows[4]["score"]) == (0, 0, None, "", 0)


def test_base_score_and_held_out_gain(spark, docs, empty):
    held = F.col("doc_id") % 5 == 1
    rows = score_texts(docs, trains=~held).collect()
    assert len(rows) == docs.count() and score_texts(empty, F.lit(True)).count() == 0
    counts, texts = Counter(), {r["doc_id"]: words_of(r["text"]) + [0] for r in docs.collect()}
    for r in docs.where(~held).collect():
        counts.update(words_of(r["text"]) + [0])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    copy = next(r for r in rows if r["doc_id"] == 1)  # held out, but document 2 has the same text
    assert copy["score"] > copy["base_score"]


@pytest.mark.parametrize("broadcast", [400_000, 12, 1])
def test_every_word_has_its_own_probability(spark, monkeypatch, broadcast):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", broadcast)
    monkeypatch.setattr(language_model, "PART_TOKENS", 30)
    counts = {"often": 40, "seldom": 4, "never": 0}
    # No pair of words repeats, so pairs tell next to nothing and each word's own count decides.
    learnt = " ".join(f"{w} {w}{i}" for w, n in counts.items() for i in range(n))
    texts = spark.createDataFrame([("learnt", learnt), *((w, f"new {w}") for w in counts)], "doc_id string, text string")
    scores = {r["doc_id"]: r["score"] for r in score_texts(texts, F.col("doc_id") == "learnt").collect()}
    for w, n in counts.items():
        assert math.isclose(scores[w] - scores["never"], math.log10((n + 0.5) / 0.5), abs_tol=0.1)


def test_trie_finds_pairs_in_their_context():
    rng = np.random.default_rng(3)
    pairs = np.unique(np.stack([rng.integers(0, 50, 2000), rng.integers(0, 500, 2000)]), axis=1)
    values = -rng.random(pairs.shape[1]) * 5
    trie = PairTrie(pairs[0].astype(np.uint64), pairs[1].astype(np.uint32), values)
    found = trie.find(pairs[0].astype(np.uint64), pairs[1].astype(np.uint32))
    assert np.abs(found - values).max() < 0.1
    held = set(zip(*pairs.tolist()))
    asked = np.stack([rng.integers(0, 60, 3000), rng.integers(0, 600, 3000)])
    found = trie.find(asked[0].astype(np.uint64), asked[1].astype(np.uint32))
    assert [not math.isnan(x) for x in found] == [p in held for p in zip(*asked.tolist())]
