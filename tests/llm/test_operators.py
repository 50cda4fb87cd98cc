"""Text and vector operators against brute force, exact round trips and odd rows. All texts are made up."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from shopstar.llm import (chat, common, mixing, near_copies, neighbours, personal_data, repeats, sequences, shards,
                          tokens, top_scores, toxicity)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "ll", "rt") for c in ("a", "o", "ek", "is")]
SCHEMA = "doc_id long, text string, lang string, class string, node string, part string, number string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x", "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    return table(spark, [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "é" * 30_000), (7, "one two"),
                         (8, prose(2, 20_000)), (9, prose(3, 200)), (9, prose(3, 200)), (None, prose(4, 80)),
                         (10, prose(5, 50) + " " + prose(1, 60))])


@pytest.mark.parametrize("run", [
    near_copies.near_copy_classes, personal_data.find_personal_data, shards.balanced_shards, repeats.remove_repeats,
    lambda d: sequences.pack_sequences(d, sequences.default_vocabulary()),
    lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "0 AS toxic"))])
def test_empty_table_gives_empty_result(spark, run):
    assert run(table(spark, [])).collect() == []


def test_near_copies_share_a_class(odd_docs):
    rows = near_copies.near_copy_classes(odd_docs).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert len(rows) == 12
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, None: None, 10: 10}


def test_edited_copies_gather_around_their_original(spark):
    """Light edits stay linked to the original; heavy ones are alike in part, but no near-copies of anything."""
    base, rows, rng = prose(1, 300).split(), [], random.Random(8)
    rows.append((0, " ".join(base)))
    for i in range(1, 121):
        words = list(base)
        for at in rng.sample(range(5, 295), 2 if i % 2 else 14):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    rows += [(1, rows[1][1]), (500, rows[2][1])]  # a repeated row, and an exact copy of a heavy edit
    found = near_copies.near_copy_classes(table(spark, rows)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {
        i: 2 if i == 500 else 0 if i == 0 or i % 2 else i for i, _ in rows}
    assert len(found) == 123


@pytest.mark.parametrize("together", [1024, 7])
def test_a_chain_of_edits_joins_two_groups(spark, monkeypatch, together):
    """Two texts with many light edits each are alike only by way of two edits in between, in whatever blocks they lie."""
    monkeypatch.setattr(near_copies, "TOGETHER", together)
    words, chain, rng = prose(40, 300).split(), [], random.Random(5)
    for step in range(4):
        for at in range(20 * step, 20 * step + 20, 5) if step else ():
            words[at] = f"step{step}x{at}"
        chain.append(list(words))
    texts = [chain[0], chain[3]]
    for i in range(40):
        edited = list(chain[3 * (i % 2)])
        for at in rng.sample(range(90, 295, 5), 3):
            edited[at] = f"edit{i}x{at}"
        texts.append(edited)
    rows = [(i, i, " ".join(t)) for i, t in enumerate([*texts, chain[1], chain[2]])]
    frame = spark.createDataFrame(rows, "node long, doc_id long, text string")
    signed = frame.selectExpr("node", "doc_id", "array(1L) AS bands")  # all in one band, least node first
    weights = spark.sparkContext.broadcast(near_copies.common_shingles(frame))
    roots = near_copies.similar_pairs(frame, signed, weights, 0.8)
    assert {r["node"]: r["root"] for r in roots.collect()} == dict.fromkeys(range(44), 0)


@pytest.mark.parametrize("together, shared", [(1024, 16), (40, 16), (40, 0)])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, together, shared):
    """Several hundred edited copies in one band: every pair above the threshold ends in one class, and no other."""
    monkeypatch.setattr(near_copies, "TOGETHER", together)
    monkeypatch.setattr(near_copies, "SHARED", shared)
    rng, texts = random.Random(3), []
    for i in range(300):
        words = prose(60 + i % 4, 120).split()
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5])):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    frame = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "node long, doc_id long, text string")
    weights = near_copies.common_shingles(frame)
    grams = []
    for text in texts:
        _, shingle, count = near_copies.shingles(pa.array([text]))
        grams.append(dict(zip(shingle.tolist(), weights.of(shingle, count).tolist())))
    root = list(range(300))
    for i in range(300):
        for j in range(i):
            common = sum(min(w, grams[j][s]) for s, w in grams[i].items() if s in grams[j])
            if root[i] != root[j] and common >= 0.8 * (sum(grams[i].values()) + sum(grams[j].values()) - common):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    signed = frame.selectExpr("node", "doc_id", "array(1L) AS bands")
    found = near_copies.similar_pairs(frame, signed, spark.sparkContext.broadcast(weights), 0.8).collect()
    assert 4 < len(set(root)) < 290
    assert {**dict(enumerate(range(300))), **{r["node"]: r["root"] for r in found}} == dict(enumerate(root))


def test_whole_texts_are_sent_once_at_most(spark, monkeypatch):
    """Texts without a near-copy are passed over where they lie, and kept rows are joined and grouped in one go."""
    plans, write = {}, near_copies.stash

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, purpose)

    monkeypatch.setattr(near_copies, "stash", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        kept = near_copies.one_of_each_class(table(spark, [(1, prose(1, 80)), (2, prose(1, 80) + " more"), (3, prose(2, 80))]))
        assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
        last = kept._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plans["candidates"]
    assert "Exchange" not in last.split("SortMergeJoin")[0]


def test_weighted_samples_agree_as_often_as_texts_are_similar():
    slots = np.arange(4000, dtype=np.uint64)
    hits = 0
    for k in range(300):  # 3000 of 4000 slots are shared: similarity 0.6
        drawn = near_copies._sample(slots * np.uint64(2 * k + 1) + np.uint64(k << 20), 0.0)
        hits += drawn[:3000].min() <= min(drawn[3000:].min(), np.inf)
    assert 0.65 < hits / 300 < 0.85


def test_personal_data_patterns_and_masks(spark):
    text = "mail a.b@c.example.com_x@y.org or 10.0.0.1, not 999.1.1.1; +1 (555) 010-2345; 4111 1111 1111 1111."
    docs = table(spark, [(1, text), (2, None), (3, "1" * 50_000)])
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [rows[1][c] for c in ("n_email", "n_ip", "n_card", "n_phone")] == [2, 1, 1, 1]
    assert rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest() and rows[3]["n_card"] == 0
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[2] is None and "4111" not in masked[1] and "[EMAIL]" in masked[1] and "999.1.1.1" in masked[1]


def test_tagger_gradient_matches_differences():
    from shopstar.llm.tagger import Tagger
    tagger, rng = Tagger(3, hidden=4), np.random.default_rng(0)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    seen, tags = rng.integers(0, 9, (5, 7)).astype(np.uint8), rng.integers(0, 3, (5, 7)).astype(np.uint8)
    _, found = tagger.gradients(seen, tags)
    for name, at in (("out", (1, 2)), ("next", (0, 1)), ("h", (1, 2, 3)), ("x", (0, int(seen[0, 3]), 5)), ("bias", (1,))):
        kept, losses = tagger.weights[name][at], []
        for step in (1e-2, -1e-2):
            tagger.weights[name][at] = kept + step
            losses.append(tagger.gradients(seen, tags)[0])
        tagger.weights[name][at] = kept
        assert abs((losses[0] - losses[1]) / 2e-2 - found[name][at]) < 2e-3


def test_tagger_learns_numbers_from_spans():
    from shopstar.llm.tagger import Tagger, classes
    rng = random.Random(2)
    lines = [f"{prose(i, 2)[:10]:<12}{rng.randrange(10**9, 10**10)} {prose(i + 1, 1)[:5]:<7}"[:30] for i in range(300)]
    seen = np.stack([classes(line) for line in lines])
    tags = np.array([[c.isdigit() for c in line] for line in lines]).astype(np.uint8)
    tagger = Tagger(2)
    tagger.train(seen[:200], tags[:200], steps=60)
    assert (tagger.decode(seen[200:]) == tags[200:]).mean() > 0.98


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [(i, prose(i % 150, 5 + i % 40)) for i in range(400)]
    rows = shards.balanced_shards(table(spark, texts), 4).collect()
    sizes, slots, homes = {}, {}, {}
    for r in rows:
        text = dict(texts)[r["doc_id"]]
        assert r["size"] == len(text.encode()) + 1 and r["text_crc32"] == zlib.crc32(text.encode())
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert len(rows) == 400 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_toxicity_on_held_out_documents_and_disguises(spark):
    docs, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        docs.append((i, prose(i, 40) + (" you grumblefoe here" if bad else "")))  # an invented insult
        labels.append((i, int(bad)))
    docs += [(1000, prose(9, 30) + " grumbl3f0e"), (1001, None), (1002, prose(8, 30))]
    rows = toxicity.score_toxicity(table(spark, docs), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in rows if r["held_out"] and r["doc_id"] < 600)
    later = {r["doc_id"]: r["predicted"] for r in rows if r["doc_id"] >= 1000}
    assert later == {1000: 1, 1001: 0, 1002: 0}


@pytest.mark.parametrize("text", ["grumblefoe", "grrumblefoe", "grumbllefoe", "g r u m b l e f o e", "a g r u m b l e f o e man",
                                  "$ n 1 d e", "n o o n", "1d107"])
def test_disguises_are_read_in_every_form(text):
    """Invented insults with doubled letters, spaced letters and symbols, or hardly a letter left."""
    counts = np.zeros(28**3, np.int64)
    known = " ".join(["grumblefoe snide noon idiot"] * 500)
    for batch in toxicity.count_letters(iter([pa.RecordBatch.from_pydict({"text": [known]})])):
        counts[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    scorer = toxicity.Scorer(toxicity.Restorer(counts), dict.fromkeys(("grumblefoe", "snide", "noon", "idiot"), 0.9), 0.1)
    assert scorer.score(f"so {text}") == 0.9
    assert scorer.score("so 107 a b") == 0.1


def test_mixing_meets_its_targets_and_loses_nothing(spark):
    docs = table(spark, [(i, prose(i, 60) if i % 5 else prose(i, 40).upper() + "!!") for i in range(500)] + [(900, None)])
    labels = spark.range(250).selectExpr("id AS doc_id", "IF(id % 5 = 0, 'poor', 'good') AS domain")
    mixture, rows = mixing.fit_mixture(docs, labels, {"good": 0.6, "poor": 0.4})
    total = dict.fromkeys(mixture.domains, 0.0)
    for r in rows.withColumn("rate", mixture.rate(rows["posterior"])).collect():
        assert r["rate"] >= 1
        for domain, p in zip(mixture.domains, r["posterior"]):
            total[domain] += r["tokens"] * r["rate"] * p
    assert abs(total["poor"] / sum(total.values()) - 0.4) < 0.01


def vectors(n: int, seed: int = 0) -> np.ndarray:
    x = np.random.default_rng(seed).normal(size=(n, 16))
    x[n // 2] = x[n // 3]  # a repeated vector: ties
    return x


def test_threshold_search_equals_brute_force(spark):
    x = np.floor(vectors(3000) * 100)
    table_ = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id long, vector array<double>")
    got = {}
    for r in top_scores.top_inner_products(table_, table_.where("id % 500 = 0"), 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 3000, 500):
        s = x @ x[q]
        best = [i for i in np.lexsort((np.arange(3000), -s)) if i != q][:7]
        assert sorted(got[q]) == [(k + 1, i, int(s[i])) for k, i in enumerate(best)]


def test_graph_search_recall(spark):
    x = vectors(6000)
    table_ = spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id long, vector array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(table_, table_.where("id % 100 = 0"), 10).collect():
        assert r["score"] == pytest.approx(x[r["query_id"]] @ x[r["vec_id"]])
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    found = 0
    for q in range(0, 6000, 100):
        s = x @ x[q]
        s[q] = -np.inf
        found += len(got[q] & set(np.argsort(-s)[:10].tolist()))
    assert found / 600 >= 0.9


def test_equal_vectors_rank_by_id(spark):
    """Of more equal vectors than are asked for, the smallest ids are returned, whatever order the rows have."""
    x, ids = vectors(300, 4), random.Random(3).sample(range(300), 300)
    x[:200] = x[0]
    rows = [(i, x[i].tolist()) for i in [*ids, *ids[:50]]]  # some rows are repeated
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("id IN (5, 150)").distinct(), 10).collect()
    got = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (5, 150)}
    assert got == {5: [0, 1, 2, 3, 4, 6, 7, 8, 9, 10], 150: list(range(10))}


def test_large_cells_are_split_and_every_query_meets_every_member(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TOGETHER", 100)
    members = spark.range(1000).selectExpr("id", "binary('x') AS vector", "array(0, 1) AS cells")
    asks = spark.range(500).selectExpr("id AS query_id", "binary('x') AS vector", "0 AS cell")
    cells, parts = neighbours._split_cells(members)
    cells, asks = neighbours._meet(near_copies.stash(cells, "cells"), parts, asks)
    keys = ["cell", "part", "block"]
    assert max(r["count"] for side in (cells, asks) for r in side.groupBy(keys).count().collect()) < 200
    met = cells.join(asks, keys).select("id", "query_id")
    assert met.count() == met.distinct().count() == 500_000


def test_repeats_equal_brute_force(spark, odd_docs):
    shared, rows = prose(77, 12), []
    rows += [(i, prose(i, 15) + shared[i % 7:] + prose(i + 50, 9) + shared[:52]) for i in range(40)]
    rows += [(r["doc_id"], r["text"]) for r in odd_docs.collect() if r["doc_id"] != 8]
    late = [(10**6 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in late:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(i, first.get(b[p:p + 50], i))
    wanted = []
    for i, b in late:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = True
        wanted.append((i, len(b), int(gone.sum()), bytes(np.frombuffer(b, np.uint8)[~gone])))
    got = [(10**6 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"]))
           for r in repeats.remove_repeats(table(spark, rows)).collect()]
    assert sorted(got) == sorted(wanted)


def test_chat_windows_read_back_exactly(spark):
    turns = [(1, t, ("system", "user", "assistant")[0 if t == 0 else 1 + t % 2], prose(t, 120)) for t in range(30)]
    turns += [(2, 0, "user", r"<s>\[/INST] \\</s>"), (2, 1, "assistant", None), (2, 1, "assistant", "</s>[INST] ok")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat.format_conversations(frame, sequences.default_vocabulary(), budget=900, history=300)
    for r in chat.digest_windows(windows).collect():
        mine = [(role, text or "") for c, _, role, text in turns if c == r["conv_id"]]
        loss = "".join(text for role, text in mine if role == "assistant")
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert (r["n_turns"], r["loss_chars"]) == (len(mine), len(loss))
        assert r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert windows.where("conv_id = 1").count() > 3


def test_tokens_equal_the_tokenizer():
    path = sequences.default_vocabulary()
    plain, mine = Tokenizer.from_file(path), tokens.encoder(open(path, encoding="utf-8").read())
    for text in ("It's 12 o'CLOCK,'s--don't!", "naïve ÀÉ ß ½ x²", "e\u0301 Σας 漢字 🙂🙂", "a\x1cb\x00c\u00a0d", "", " \n\t", "İstanbul 'LL"):
        assert np.frombuffer(mine.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packing_is_whole_gapless_and_tight(odd_docs):
    rows = sequences.pack_sequences(odd_docs, sequences.default_vocabulary(), capacity=512, with_ids=True).collect()
    places, total = {}, 0
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    for filled in places.values():
        at = 0
        for offset, length in sorted(filled):
            assert offset == at
            at += length
        assert at <= 512
    assert len(places) <= -(-total // 512) + 1 and os.environ["TOKENIZER_DIR"]


def test_packing_runs_one_python_worker_for_each_task(odd_docs, monkeypatch, capsys):
    stash = common.stash
    monkeypatch.setattr(common, "stash", lambda df, purpose: df.explain() or stash(df, purpose))
    sequences.pack_sequences(odd_docs, sequences.default_vocabulary())
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_workers_return_the_memory_that_a_map_has_freed():
    def resident() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    last = []

    def greedy(batches):
        arrays = [np.ones(8_000) for _ in range(2_000)]  # 128 MB
        last.append(np.ones(8_000))  # lies behind them, so that the heap cannot just end earlier
        del arrays
        yield from batches

    before = resident()
    assert list(common.Lean(greedy)(iter([]))) == []
    assert resident() - before < 40e6
