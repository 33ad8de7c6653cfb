"""Conversation, vector and sharding operators against brute force on small made-up tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerscope.llm import chat, nearest, sharding

MESSAGES = "tree long, node long, parent long, score double, role string, text string"


def test_best_branches_of_reply_trees(spark):
    """Chat turns made up for the test: two branches, a circle, a missing parent and an odd tree id."""
    rows = [
        (1, 1, None, 0.0, "user", "hi"), (1, 2, 1, 1.0, "assistant", "a"), (1, 3, 1, 2.0, "assistant", "b"), (1, 4, 2, 5.0, "user", "c"),
        (1, 5, 3, None, "user", None), (2, 1, 2, 1.0, "user", "round"), (2, 2, 1, 1.0, "user", "and round"), (3, 9, 77, 1.0, None, "lost"),
        (None, 1, None, 1.0, "user", "no tree"), (None, 2, 1, 1.0, "assistant", "still"),
    ]
    paths = chat.chosen_paths(spark.createDataFrame(rows, MESSAGES), branches=2).orderBy("tree", "branch", "place").collect()
    found = {}
    for r in paths:
        found.setdefault((r["tree"], r["branch"], r["score"]), []).append(r["node"])
    assert found == {(None, 1, 2.0): [1, 2], (1, 1, 6.0): [1, 2, 4], (1, 2, 2.0): [1, 3, 5], (3, 1, 1.0): [9]}


def test_formatted_turns_read_back(spark):
    """Texts made up to look like the template."""
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>\n", "", None, "a<|b<\\\\|c\n\n", "<|im_end|>\n<|im_start|>user\n", "ü😀"]
    rows = [(1, k + 1, k or None, 0.0, ["user", "assistant", "odd\nrole%0A"][k % 3], text) for k, text in enumerate(texts)]
    out = chat.format_conversations(spark.createDataFrame(rows, MESSAGES))
    got = out.select(chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss")).alias("learned"), "loss", "formatted").first()
    assert [(t["role"], t["text"]) for t in got["turns"]] == [(r[4], r[5] or "") for r in rows]
    assert got["learned"] == "".join(r[5] or "" for r in rows if r[4] == "assistant")
    assert all("<|" not in got["formatted"][s["start"]:s["start"] + s["length"]] for s in got["loss"])


def test_long_chain(spark):
    rows = [(1, k, k - 1 if k else None, 1.0, "user", str(k)) for k in range(100)]
    out = chat.format_conversations(spark.createDataFrame(rows, MESSAGES)).select("score", chat.read_turns(F.col("formatted")).alias("turns")).first()
    assert out["score"] == 100 and [t["text"] for t in out["turns"]] == [str(k) for k in range(100)]
    assert chat.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


@pytest.mark.parametrize("size", [1, 100_000_000])
def test_top_k_matches_all_scores(spark, monkeypatch, size):
    monkeypatch.setattr(nearest, "PART_ROWS", 60)
    rng = np.random.default_rng(6)
    vectors = rng.integers(-3, 4, (300, 6)) * size
    vectors[50:120] = vectors[50]
    vectors[:, 3] *= rng.random(300) < 0.2
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1]), (302, [2 * size])]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>").repartition(3)
    found = nearest.top_inner_products(table, table.where("vec_id % 20 = 0"), 10).collect()
    full = {k: np.array(x + [0] * (6 - len(x)), dtype=object) for k, x in rows if k is not None and x and None not in x}
    wanted = set()
    for query in range(0, 300, 20):
        best = sorted((-int(full[query] @ x), k) for k, x in full.items() if k != query)[:10]
        wanted |= {(query, n + 1, k, -score) for n, (score, k) in enumerate(best)}
    assert set(map(tuple, found)) == wanted and len(found) == len(wanted)


def test_top_k_of_an_id_in_several_rows(spark):
    rows = [(7, [100 + k]) for k in range(30)] + [(k, [k]) for k in range(10, 60)]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>").coalesce(1)
    found = nearest.top_inner_products(table, table.where("vec_id = 7"), 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(7, n + 1, 59 - n, 100 * (59 - n)) for n in range(5)]


def test_shards_move_only_to_a_new_one(spark):
    docs = spark.createDataFrame([(k,) for k in range(4_000)] + [(5,), (None,), (None,)], "doc_id long").withColumn("slot", F.lit("own"))
    dealt = sharding.assign_shards(docs, 7).withColumn("grown", sharding.jump_shard(F.col("doc_id"), 8)).collect()
    slots = {}
    for r in dealt:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown"] in (r["shard"], 7)
    assert len(dealt) == 4_003 and sorted(slots) == list(range(7))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(450 < len(x) < 700 for x in slots.values())
    assert 400 < sum(r["grown"] == 7 for r in dealt) < 600
    assert len(Counter(r["shard"] for r in dealt if r["doc_id"] is None)) == 1
    assert sharding.assign_shards(docs.where("false"), 7).count() == 0
