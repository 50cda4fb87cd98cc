"""Spelling variants, shared beginnings and token files, each against a plain reading of small made-up rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopstar.llm import spellings, token_files
from shopstar.llm.prefix_tree import NO_ENDS, prefix_tree
from shopstar.llm.simple8b import COUNTS, pack, unpack


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain_spellings(counts: dict[str, int], ratio: int = 5) -> set[tuple]:
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


@pytest.mark.parametrize("group, letters", [(50_000, "ab"), (1, "ab"), (6, "abé")])
def test_spellings_equal_a_comparison_of_all_pairs(spark, monkeypatch, group, letters):
    monkeypatch.setattr(spellings, "GROUP", group)  # small groups are halved again and again
    draw = random.Random(group)
    counts = {"".join(draw.choices(letters, k=draw.randint(1, 7))): int(5 ** (6 * draw.random())) for _ in range(250)}
    rows = spark.createDataFrame([(w, n, 0) for w, n in counts.items()], "word string, n long, root int")
    assert {tuple(r) for r in spellings.group_spellings(rows, 1, 1).collect()} == plain_spellings(counts)


def test_spellings_follow_forms_to_the_last_and_keep_equal_words_apart(spark):
    counts = {"letter": 5, "lettter": 25, "lettterr": 125, "lettterrs": 700, "garden": 9, "gardan": 9}
    rows = {r.word: (r.form, r.root) for r in spellings.group_spellings(
        spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows["letter"] == ("lettter", "lettterrs") and rows["lettterrs"] == (None, "lettterrs")
    assert rows["garden"] == (None, "garden") and rows["gardan"] == (None, "gardan")


def test_spellings_take_very_long_and_odd_words(spark):
    long = "ab" * 20_000
    rows = [(long, 5), (long[:7] + long[8:], 50), (None, 9), ("short", 3), ("short", 4)]
    got = {r.word: r for r in spellings.group_spellings(spark.createDataFrame(rows, "word string, n long"), 5).collect()}
    assert set(got) == {long, rows[1][0], "short"} and got[long].form == rows[1][0] and got["short"].n == 7
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Éa éa ÉA x1x"), (2, None), (2, ""), (None, "x\nX" * 1000)], "doc_id long, text string")
    assert {tuple(r) for r in spellings.count_words(docs).collect()} == {("Éa", 2), ("éa", 1), ("x", 4), ("xx", 999)}


def plain_tree(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = {}
    for node, inside in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [o for o in below if not any(len(x) == len(o) + 1 and x[:len(o)] == o for x in below)]
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        rows[min(inside), len(node)] = (
            min(members[node[:-1]]) if node else None, len(inside), sum(len(o) == len(node) + 1 for o in below), len(leaves),
            sum((len(members[o]) - 1) * len(o[-1][1].encode().split()) for o in below if o),
            hashlib.sha256(ends.encode()).hexdigest())
    return rows


@pytest.mark.parametrize("batch, partitions", [(1, 8), (3, 5), (1000, 1)])
def test_tree_equals_all_beginnings_counted_one_by_one(spark, batch, partitions):
    draw = random.Random(batch)
    chats = {c: draw.choice([[("user", "a b")] * 3,  # one conversation that many repeat
                             [(draw.choice(["user", "bot"]), draw.choice(["a b", "", "c d  e"])) for _ in range(draw.randint(0, 5))]])
             for c in draw.sample(range(1000), 90)}
    turns = spark.createDataFrame([(c, i, *turn, 0) for c, of in chats.items() for i, turn in enumerate(of)],
                                  "conv_id long, turn long, role string, text string, depth int")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch), "spark.sql.shuffle.partitions": str(partitions),
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = prefix_tree(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {(r[0], r[1]): tuple(r[2:]) for r in rows} == plain_tree(chats) and len(rows) == len(plain_tree(chats))


def test_tree_of_odd_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, 5, "", ""), (2, 6, "user", "x"), (None, 0, "user", "y")]
    got = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 2}
    assert prefix_tree(spark.createDataFrame([], schema)).count() == 0
    long = prefix_tree(spark.range(40_000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "'a b' AS text"))
    assert long.count() == 20_001 and long.where(f"depth = 0 AND saved_tokens = 40000 AND ends_sha256 = '{NO_ENDS}'").count() == 1


def test_packed_numbers_come_back():
    draw = np.random.default_rng(1)
    for count in (0, 1, 59, 60, 61, 5000):
        for limit in (1, 2, 50_257, 1 << 60, (1 << 64) - 1):
            numbers = (draw.random(count) ** 4 * limit).astype(np.uint64)
            assert (unpack(pack(numbers), count) == numbers).all()
    escaped = np.array([3, 1 << 60, (1 << 64) - 1, 0, (1 << 60) - 1], np.uint64)
    assert (unpack(pack(escaped), 5) == escaped).all()
    assert len(pack(np.ones(COUNTS[0] * 10, np.uint64))) == 11  # 60 small numbers share a word


def test_token_files_hold_every_document_in_order(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a plain text, it's 10 o'clock", None, "", " two  spaces \n here ", "línea\nnueva\n", "日本 語 🙂 ok", "x<|endoftext|> y",
             "word " * 50_000, "tab\t here  there", "a\x1c b", "\n", "same", "same"]
    rows = [(i - 3 if i != 5 else None, text, "de") for i, text in enumerate(texts)] + [(4, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = [tuple(r) for r in token_files.read_token_files(token_files.write_token_files(docs, path, 2)).orderBy("start").collect()]
    tokenizer, at, expected = Tokenizer.from_file(path), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, at, len(ids), ids.tobytes()))
        at += len(ids)
    assert [(*r[:3], zlib.crc32(r[3])) for r in got] == [(*r[:3], zlib.crc32(r[3])) for r in expected]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, 2)).count() == 0


def test_token_file_lists_start_behind_the_files_before(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "TASK_BYTES", 2000)
    docs = spark.range(300).selectExpr("id AS doc_id", "repeat('some words ', CAST(id % 7 AS int)) AS text")
    files = token_files.write_token_files(docs, path, 2)
    got = token_files.read_token_files(files).orderBy("doc_id").collect()
    assert files.count() > 3 and [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]


def test_chunks_are_encoded_as_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, tokenizer = token_files.ChunkEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices(["a", "The", " ", " ", " ", "\n", "'s", "1", "é", "ß", "…", "\t", "<|endoftext|>", "—", "　", "."], k=12))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
