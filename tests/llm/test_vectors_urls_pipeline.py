"""Vector operators against brute force, URL rules, and the whole pipeline."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from aerolake.llm.permutation_search import nearest_vectors
from aerolake.llm.url_filter import judge_urls
from aerolake.llm.vector_blocks import search_every_pair
from aerolake.llm.vector_duplicates import near_duplicate_vectors
from tests.llm.odd_texts import odd_documents, sentence

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Three dense groups among random vectors, one repeated vector, and odd ones."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(1500, 16))
    for group in range(3):
        rows[group * 200 : group * 200 + 150] = rows[group * 200] + rng.normal(size=(150, 16)) * 0.05
    rows[1400:1450] = rows[1400]
    made = [(i, v.tolist(), i % 2, 1) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    made += [(2000 + i, v, 1, None) for i, v in enumerate(odd)] + [(3000, rows[1400].tolist(), None, None)]
    return spark.createDataFrame(made, SCHEMA).repartition(3).persist(), rows


def test_nearest_vectors(spark, vectors):
    table, rows = vectors
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), nearest=20).toPandas()
    hits = total = 0
    for i in range(0, 1500, 20):
        scores = np.append(rows @ rows[i], rows[1400] @ rows[i])
        ids = np.append(np.arange(1500), 3000)
        best = [ids[j] for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 21)) and (np.diff(own["score"]) <= 0).all()
        hits, total = hits + len(set(best) & set(own["vec_id"])), total + 20
    assert hits >= 0.9 * total
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), table).count() == 0


def test_search_holds_one_pair_at_a_time(spark):
    shards = spark.createDataFrame([(1, s, s * 10) for s in range(5)], "size int, shard int, index int").coalesce(1)
    blocks = spark.createDataFrame([(1, b, b * 10) for b in range(4)], "size int, block int, rows int").coalesce(1)

    def search(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.num_rows]), batch.column("index").slice(0, 1), batch.column("rows").slice(0, 1)], ["held", "index", "rows"]
            )

    found = search_every_pair(shards, blocks, ["size"], search, "held long, index int, rows int").collect()
    assert sorted(map(tuple, found)) == [(1, s * 10, b * 10) for s in range(5) for b in range(4)]


def test_nearest_vectors_of_any_length(spark):
    table = spark.createDataFrame([(i, [x, -x / 2]) for i, x in enumerate([1.0, 1e170, 3.0, 1e-170])], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3] and [r["score"] for r in found] == pytest.approx([1.25e170, 3.75, 1.25e-170], abs=0)


def test_vector_duplicates(spark, vectors):
    table, rows = vectors
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == table.count() and near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = (units @ units.T >= 0.98) & (np.arange(1500)[:, None] % 2 == np.arange(1500) % 2)
    expected = linked.sum(axis=1) - 1
    assert sum(found[i]["n_links"] for i in range(1500)) >= 0.99 * expected.sum()
    assert all(found[i]["n_links"] <= expected[i] for i in range(1500))
    assert found[1448]["component_id"] == 1400 and found[1449]["component_id"] == 1401
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 2000)


def test_url_rules(spark):
    urls = {
        None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.NET/en/x?a=1": ("a.example.net", "/en/x", "example.net/en/"),
        "http://other.net/": ("other.net", "/", "net/"), "http://net": ("net", "", None), "http://myexample.com/de/": ("myexample.com", "/de/", None),
        "ftp://b.org/fr/\n#x://y": ("b.org", "/fr/\n", "org/fr/"), "://": ("", "", None),
    }
    rows = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    for r in judge_urls(rows).collect():
        assert (r["host"], r["path"], r["rule"]) == urls[r["url"]] and r["verdict"] in ("allow", "block")
    assert judge_urls(rows.limit(0)).count() == 0


def test_pipeline_stages(spark, small_dir):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).columns == docs.columns, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name
    pieces = corpus_pipeline.run(spark, small_dir)
    known = {r["doc_id"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id").collect()}
    assert 0 < pieces.count() and {r["doc_id"] for r in pieces.select("doc_id").collect()} <= known


def test_one_row_of_repeated_documents_stays(spark):
    near, other = sentence(1, 60), sentence(2, 60)
    rows = [(0, near), (0, near), (1, f"{near} more"), (1, other), (None, near), (None, near), (2, None), (2, None), (3, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    wanted = [(0, near), (1, other), (None, near), (None, near), (2, None), (3, None)]
    assert sorted(map(str, left)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in wanted)


def test_a_source_of_one_long_document_stays_in_the_mix(spark):
    rows = [(i, "a" if i < 10 else "b", sentence(i, 100)) for i in range(20)] + [(20, "c", sentence(20, 2000))]
    mixed = corpus_pipeline.mix_to_weights(spark, spark.createDataFrame(rows, "doc_id long, source string, text string"), "")
    # The target of c is 500 words, a quarter of its only document.
    assert {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()} == {"a": 25, "b": 10, "c": 1}
