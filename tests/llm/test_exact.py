"""Operators with exact results against plain versions: manifest, repeated passages, highest scores."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quantpanel.llm.manifest import fold, merkle_manifest, row_digest, siblings
from quantpanel.llm.repeats import find_runs, repeated_passages, run_digest
from quantpanel.llm.top_scores import highest_scores


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def siblings_of(levels, at):
    found = ""
    for level in levels[:-1]:
        first = at // 3 * 3
        found += "".join(h for i, h in enumerate(level[first : first + 3], first) if i != at)
        at //= 3
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4}, {"b": 2200, "": 730, None: 1, "é": 729, "B": 2}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 9001, source) for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string").repartition(5)
    got = merkle_manifest(table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source")))).select(
        "row.*", "subroot", "root", siblings("path").alias("proof"), fold(F.col("row.leaf"), "path").alias("folded")
    ).collect()
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(i for i, s in rows if s == source)
        trees[source] = own, levels_above([digest(written(i) + written(source)) for i in own])
    top = levels_above([levels[-1][0] for _, levels in trees.values()])
    want = [
        (i, source, levels[0][at], levels[-1][0], top[-1][0], siblings_of(levels, at) + siblings_of(top, number), top[-1][0])
        for number, (source, (own, levels)) in enumerate(trees.items()) for at, i in enumerate(own)
    ]
    key = lambda r: (r[0], r[2])
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_manifest_of_odd_rows(odd_docs, no_docs):
    leaves = odd_docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text"))).withColumn("root", F.lit("x"))
    got = merkle_manifest(leaves, source="fingerprint").select("row.*", F.col("root").alias("top"), fold(F.col("row.leaf"), "path").alias("f"))
    assert got.count() == odd_docs.count() and got.where("f = top").count() == odd_docs.count()
    assert got.select("top").distinct().count() == 1
    changed = merkle_manifest(leaves, source="fingerprint").where(fold(F.sha2("row.leaf", 256), "path") == F.col("root"))
    assert changed.count() == 0
    assert merkle_manifest(no_docs.withColumn("leaf", F.lit("")), source="fingerprint").count() == 0


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            known = any(first <= start and end <= first + length for first, length, _ in runs)
            if end - start >= max(6, 4 * period) and not known:
                runs.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    random = np.random.default_rng(8)
    for _ in range(1500):
        words = []
        for _ in range(random.integers(0, 12)):
            passage = random.integers(0, random.integers(1, 4) + 1, random.integers(1, 12)).tolist()
            words += (passage * 8)[: random.integers(1, 7 * len(passage) + 1)]
        assert find_runs(np.array(words, dtype=np.int64)) == plain_runs(words)


def test_repeats_in_odd_texts(spark, odd_docs, no_docs):
    read = {r["row"]["doc_id"]: r for r in repeated_passages(odd_docs).collect() if r["row"]["doc_id"] not in (None, 0)}
    assert read[36]["collapsed"] == "lorem ipsum" and [tuple(r) for r in read[36]["runs"]] == [(0, 6000, 2)]
    assert read[12]["runs"] == [] and read[12]["collapsed"] == ""
    assert repeated_passages(odd_docs).count() == odd_docs.count() and repeated_passages(no_docs).count() == 0
    # A made-up text whose second repeats are too few for a run.
    text = spark.createDataFrame([("x a a a a a a y z b c b c b c z",), (None,)], "text string")
    summed = repeated_passages(text).select(*run_digest()).collect()
    assert tuple(summed[0]) == (1, 1, 6, 1, 6000, digest("1,6,1\n")) and tuple(summed[1]) == (0, None, None, None, None, digest(""))


def test_highest_scores_equal_a_full_search(spark):
    random = np.random.default_rng(9)
    vectors = random.standard_normal((1200, 20)) * random.choice([0.01, 0.2, 1.0], (1200, 1))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1200 + i, vectors[i].tolist(), 0) for i in range(60)] + [(1300, [0.0] * 20, 0)]
    odd = [(2000, None, 1), (2001, [float("nan")] * 20, 1), (2002, [None] * 20, 1), (None, [1.0] * 20, 1), (2050, [1.0, 2.0], 1),
           (2003, [float("inf")] + [0.0] * 19, 1), (2004, [], 1), (7, vectors[7].tolist(), 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score long")
    found = highest_scores(table, table.where("vec_id % 50 = 0"), 5)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    few = table.where("vec_id < 3")
    assert highest_scores(few, few, 5).count() == 6
    assert highest_scores(table.where("vec_id < 0"), table, 5).count() == 0
