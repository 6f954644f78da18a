"""Sharding and packing: laws that every placement keeps."""

import os
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantpanel.llm.packing import pack_documents, pack_stream
from quantpanel.llm.sharding import Node, number_within, place, shard_rows, shard_tree, with_new_shards
from quantpanel.llm.word_ids import WordIds

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_row_has_a_shard_and_a_gapless_slot(odd_docs, no_docs):
    rows = shard_rows(odd_docs, 7).toPandas()
    assert len(rows) == odd_docs.count()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert rows.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    text = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    for row in rows.itertuples():
        body = text[None if np.isnan(row.doc_id) else row.doc_id].encode()
        assert (row.size, row.text_crc32) == (len(body) + 16, zlib.crc32(body))
    assert shard_rows(no_docs, 7).count() == 0


def test_a_new_shard_takes_rows_only_into_itself_and_its_share(spark):
    keys = spark.range(60_000).withColumnRenamed("id", "doc_id").withColumn("text", F.lit("t"))
    rows = shard_rows(keys, 40).toPandas()
    moved = rows[rows["shard"] != rows["grown_shard"]]
    assert set(moved["grown_shard"]) == {40}
    assert 0.8 < len(moved) / (60_000 / 41) < 1.2
    sizes = rows["shard"].value_counts()
    assert len(sizes) == 40 and sizes.min() > 0.8 * 1500 and sizes.max() < 1.2 * 1500


def test_growing_shard_by_shard_moves_rows_only_into_the_new_one(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "k")
    for shards in range(40, 46):
        keys = place(keys, "k", shard_tree(shards), f"s{shards}")
    rows = keys.withColumn("text", F.lit(None).cast("string")).toPandas()
    for shards in range(40, 45):
        before, after = rows[f"s{shards}"], rows[f"s{shards + 1}"]
        moved = before != after
        assert set(after[moved]) == {shards} and 0.7 < moved.sum() / (20_000 / (shards + 1)) < 1.3
        grown = shard_rows(keys.select("k", F.lit("t").alias("text")), shards, key="k").toPandas().set_index("k").sort_index()["grown_shard"]
        assert (grown.to_numpy() == rows.set_index("k").sort_index()[f"s{shards + 1}"].to_numpy()).all()


def plain_descent(key, tree, draw):
    """The shard that a key reaches when each node's children are compared one by one."""
    while tree.shard is None:
        tree = max(tree.children, key=lambda child: draw[key, child.name] / child.total)
    return tree.shard


def test_places_equal_a_plain_descent(spark):
    tree = shard_tree(13, founders=11, shards_per_rack=2, racks_per_region=3)
    names, level = [], [tree]
    while level:
        level = [child for node in level for child in node.children]
        names += [node.name for node in level]
    keys = spark.range(300).withColumnRenamed("id", "k")
    bits = F.shiftrightunsigned(F.xxhash64("k", "name"), 12).cast("double")
    draws = keys.crossJoin(spark.createDataFrame([(n,) for n in names], "name string")).select("k", "name", F.ln((bits + 0.5) / 2.0**52).alias("draw"))
    draw = {(r["k"], r["name"]): r["draw"] for r in draws.collect()}
    for row in place(keys, "k", tree, "shard").collect():
        assert row["shard"] == plain_descent(row["k"], tree, draw)


def test_changed_weights_move_rows_only_into_changed_subtrees(spark):
    tree = shard_tree(12, shards_per_rack=2, racks_per_region=2)
    first, *others = tree.children
    rack, *racks = first.children
    heavier = Node(rack.name, (Node("shard0", shard=0, weight=3.0), *rack.children[1:]))
    changed = Node(tree.name, (Node(first.name, (heavier, *racks)), *others))
    keys = spark.range(30_000).withColumnRenamed("id", "k")
    rows = place(place(keys, "k", tree, "before"), "k", changed, "after").toPandas()
    moved = rows[rows["before"] != rows["after"]]
    assert len(moved) and set(moved["after"]) <= {0, 1, 2, 3}
    stayed_out = rows[~rows["after"].isin([0, 1, 2, 3])]
    assert (stayed_out["before"] == stayed_out["after"]).all()
    assert abs((rows["after"] == 0).mean() - 3 / 14) < 0.02


def test_numbering_in_many_slices_has_no_gaps(spark):
    rows = number_within(spark.range(1000).selectExpr("id", "id % 3 as g"), "g", "n", rows_per_slice=50).toPandas()
    assert all(sorted(n) == list(range(len(n))) for _, n in rows.groupby("g")["n"])
    assert list(with_new_shards(shard_tree(2), [2]).children)[-1].children[0].shard == 2


def check_pieces(pieces, ids_of, size):
    """Every id lies in one piece, every sequence is gapless and within its size; returns the padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p[0]].append(p)
        by_sequence[p[5]].append(p)
    assert set(by_doc) == set(ids_of)
    for doc, own in by_doc.items():
        at = 0
        for _, start, length, crc, total, *_ in sorted(own, key=lambda p: p[1]):
            assert start == at and total == len(ids_of[doc]) and length > 0
            assert crc == zlib.crc32(np.array(ids_of[doc][start : start + length], dtype="<u4").tobytes())
            at += length
        assert at == len(ids_of[doc])
    padding = 0
    for own in by_sequence.values():
        at = 0
        for piece in sorted(own, key=lambda p: p[6]):
            assert piece[6] == at
            at += piece[2]
        assert at <= size
        padding += size - at
    return padding


def test_packing_keeps_every_id_and_pads_one_window():
    random = np.random.default_rng(1)
    ids = {i: random.integers(0, 9, n).tolist() for i, n in enumerate(random.integers(1, 90, 800))}
    rows = list(pack_stream(((i, np.array(v, dtype="<u4").tobytes()) for i, v in ids.items()), 32, 5))
    assert check_pieces(rows, ids, 32) < 32


def test_packed_documents_hold_the_ids_of_the_tokenizer(odd_docs, no_docs):
    library = Tokenizer.from_file(TOKENIZER)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    ids = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    check_pieces([tuple(r) for r in pack_documents(docs, TOKENIZER, size=64).collect()], ids, 64)
    assert pack_documents(no_docs, TOKENIZER).count() == 0
    assert pack_documents(odd_docs, TOKENIZER).where("doc_id is null").count() >= 1


def test_word_ids_equal_the_library_on_odd_characters():
    random = np.random.default_rng(2)
    parts = ["a", "B", "é", "é", "İ", "Σ", " ", "  ", "\n", "\t", "\x01", "\0", "'s", "'T", "1", "½", ",", "中",
             "<|endoftext|>", "　", "\xa0", "ſ", "ŉ"]
    texts = ["".join(random.choice(parts, random.integers(0, 12))) for _ in range(3000)]
    words = WordIds(TOKENIZER, remembered=50)
    for text, ids in zip(texts, words.encode(texts)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == words.library.encode(text, add_special_tokens=False).ids
