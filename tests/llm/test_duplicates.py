"""Fingerprints, near-duplicates and repeated lines against plain versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from quantpanel.llm import fingerprints, near_dedup
from quantpanel.llm.components import connected_components
from quantpanel.llm.fingerprints import as_hex, edited_fingerprints, from_hex, near_pairs, with_near_count
from quantpanel.llm.line_dedup import drop_repeated_lines
from quantpanel.llm.near_dedup import fingerprint, near_duplicates


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_edits_take_the_next_document_and_likeness_follows(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r["doc_id"]: r for r in edited_fingerprints(docs).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    order = sorted(texts, reverse=True)
    bits = lambda a, b: 1 - bin(int(a, 16) ^ int(b, 16)).count("1") / 64
    for doc, following in zip(order, [*order[1:], order[0]]):
        half = len(texts[doc]) // 2
        edited = texts[doc][: len(texts[doc]) - half] + texts[following][:half]
        row = rows[doc]
        assert (row["n_chars"], row["edited_sha256"]) == (len(texts[doc]), digest(edited))
        assert row["near_edited"] == bits(row["fingerprint"], row["edited_fingerprint"])
        assert row["near_next"] == bits(row["fingerprint"], rows[following]["fingerprint"])
        if edited == texts[doc]:
            assert row["near_edited"] == 1
    assert rows[0]["fingerprint"] == rows[100]["fingerprint"]
    assert rows[9]["fingerprint"] == rows[12]["fingerprint"] == "0" * 16
    assert edited_fingerprints(odd_docs).count() == odd_docs.count()
    assert edited_fingerprints(no_docs).count() == 0


def plain_weighted_fingerprint(text):
    """Votes of neighbouring word pairs, each as heavy as its letters; hashes continue from word to word."""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    pairs = list(zip(words, words[1:])) or [(w, "") for w in words]
    votes = [0] * 64
    for a, b in pairs:
        value = xxhash.xxh64_intdigest(a.encode(), 42)
        value = xxhash.xxh64_intdigest(b.encode(), value) if b else value
        for bit in range(64):
            votes[bit] += (len(a) + len(b)) * (1 if value >> bit & 1 else -1)
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def test_fingerprints_equal_a_plain_vote(odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in edited_fingerprints(docs).collect():
        assert int(row["fingerprint"], 16) == plain_weighted_fingerprint(texts[row["doc_id"]])


def test_larger_inputs_get_more_blocks():
    assert [near_dedup.block_count(n, 4) for n in (0, 1 << 20, 1 << 26, 1 << 34)] == [6, 6, 7, 8]


def test_block_tables_find_every_pair_within_the_radius(spark, monkeypatch):
    random = np.random.default_rng(6)
    base = random.integers(-(1 << 63), (1 << 63) - 1, 60)
    prints = {int(b) for b in base}
    for b in base:
        for _ in range(6):
            flips = random.choice(64, random.integers(1, 6), replace=False)
            value = (int(b) & (1 << 64) - 1) ^ sum(1 << int(f) for f in flips)
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint long")
    got = {(r["left"], r["right"]) for r in near_pairs(table, 3).collect()}
    near = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= 3
    assert got == {(a, b) for a in prints for b in prints if a < b and near(a, b)}
    # Small tiles split every shared block; a third of the rows are copies of one fingerprint.
    monkeypatch.setattr(fingerprints, "ROWS_PER_TILE", 2)
    rows = [*prints, *[min(prints)] * (len(prints) // 2)]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate([*rows, None])], "id long, fingerprint long, copies string")
    counts = {r["id"]: r["n_near"] for r in with_near_count(table).collect()}
    assert counts == {i: sum(near(p, q) for q in rows) - 1 for i, p in enumerate(rows)} | {len(rows): None}
    assert table.where(from_hex(as_hex(F.col("fingerprint"))) != F.col("fingerprint")).count() == 0
    assert with_near_count(table.where("false")).count() == 0


def plain_fingerprint(text, size=4):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if bin(prints[a] ^ prints[b]).count("1") <= 4 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    random = np.random.default_rng(7)
    words = [f"w{i}" for i in range(500)]
    texts = {}
    for group in range(12):
        text = random.choice(words, 150)
        for copy in range(9):
            own = text.copy()
            own[random.choice(150, copy // 2, replace=False)] = "changed"
            texts[group * 20 + copy] = " ".join(own)
    texts |= {r["doc_id"] + 1000: r["text"] or "" for r in odd_docs.collect() if r["doc_id"] is not None}
    want = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert all(fingerprint(t) == want[i] for i, t in texts.items())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    roots = plain_components(want)
    for tile in (2048, 2):
        monkeypatch.setattr(near_dedup, "ROWS_PER_TILE", tile)
        got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == roots
        assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == want
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark, no_docs):
    # Made-up texts; ids are missing or repeat.
    one, two, three, four = ("red fox over hill", "cold rain on stone", "many ships at sea", "old clocks tick slowly")
    rows = [(1, one), (None, one), (None, two), (None, two), (2, three), (2, three), (5, one), (5, four), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (2, three), (5, four), (None, "")], key=str)
    assert keep_one_of_each(spark, no_docs, "").columns == no_docs.columns


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(300, 300), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(links, "node long, other long")).collect())
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)}
    assert connected_components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_line_runs_leave_no_tables_behind(spark, odd_docs):
    assert drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run")]


def plain_line_dedup(rows, least=10):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    number = lambda doc: float("inf") if doc is None else doc
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(doc))
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == number(doc)]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_repeated_lines_go_in_every_number_of_batches(spark, odd_docs, no_docs):
    random = np.random.default_rng(8)
    pool = [f"line number {i} of the pool" for i in range(60)] + ["short", "", "  Élève de l'école ", "élève de l'école"]
    made = [(int(i), "\n".join(random.choice(pool, random.integers(1, 6)))) for i in range(200, 300)]
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("lines")).unionByName(
        spark.createDataFrame(made, "doc_id long, text string").withColumn("lines", F.lit(2))
    )
    sort = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[3]))
    want = sort(plain_line_dedup([(r["doc_id"], r["text"]) for r in docs.collect()]))
    for batches in (1, 7):
        got = drop_repeated_lines(docs, batches).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
        assert sort(tuple(r) for r in got) == want
    assert drop_repeated_lines(no_docs).count() == 0
