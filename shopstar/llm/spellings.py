"""Words that are probably other words misspelt: one letter inserted, dropped or replaced, and much rarer.

Two words one edit apart share the first or the second half of their letters, so each word joins the groups of its
halves. A group holds minimal acceptors of what its words have besides the shared half: one of the words of a length, one
of those a letter longer. Composing the first with a one-edit transducer and with either acceptor, from the group's
initial state on, yields the near pairs. Beginnings that words share are walked once, and ends that two states share
are found once. Groups of too many words are halved again, so that no task holds an unbounded one.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.llm.common import start, stash, whole_texts

#: Latin letters; words are runs of them.
LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Different words counted in a task before their counts are passed on.
COUNTED = 300_000
#: Words in a group before it is halved again.
GROUP = 50_000

_GROUPED = ["key", "size", "longer", "cut_end", "rest", "word", "n"]
_NEAR = pa.schema([("word", pa.string()), ("near", pa.int64()), ("near_n", pa.int64()), ("near_word", pa.string())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map from texts to partial counts of their words."""
    schema, counts = pa.schema([("word", pa.string()), ("n", pa.int64())]), Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(LETTERS.findall(text.encode().lower().decode()))  # bytes: only A to Z become lower case
        if len(counts) > COUNTED:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys()), pa.array(counts.values())], schema=schema)
            counts = Counter()
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                     schema=schema)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all whole texts. A to Z count as lower case; null texts have no words."""
    start(docs.sparkSession)
    counts = whole_texts(docs).select("text").mapInArrow(_count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class _Acceptors:
    """Minimal acceptors of words of one length each; equal states are one, also across acceptors."""

    def __init__(self):
        self.edges: list[dict[str, int]] = [{}]  # state 0 ends a word
        self._states: dict[tuple, int] = {(): 0}
        self._common: dict[tuple[int, int], list[str]] = {(0, 0): [""]}

    def add(self, words: list[str]) -> int:
        """The initial state for sorted different words of equal length."""
        open_states, last = [{}], ""
        for word in [*words, ""]:
            shared = 0
            while shared < len(word) and shared < len(last) and word[shared] == last[shared]:
                shared += 1
            for letter in reversed(last[shared:]):
                state = self._state(open_states.pop())
                open_states[-1][letter] = state
            open_states.extend({} for _ in word[shared:])
            last = word
        return self._state(open_states[0])

    def _state(self, edges: dict[str, int]) -> int:
        key = tuple(edges.items())
        if key not in self._states:
            self._states[key] = len(self.edges)
            self.edges.append(edges)
        return self._states[key]

    def common(self, p: int, q: int) -> list[str]:
        """What both states accept."""
        key = (p, q)
        if key not in self._common:
            head = []
            while True:
                ahead, other = self.edges[p], self.edges[q]
                shared = list(ahead) if p == q else [letter for letter in ahead if letter in other]
                if len(shared) != 1:
                    break
                head.append(shared[0])
                p, q = ahead[shared[0]], other[shared[0]]
            start_of = "".join(head)
            tails = [""] if p == q == 0 else [letter + tail for letter in shared
                                              for tail in self.common(ahead[letter], other[letter])]
            self._common[key] = [start_of + tail for tail in tails]
        return self._common[key]


def near_pairs(words: list[str], longer: list[str], cut_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart: two of ``words``, or one of them and one of ``longer``, which have one letter more.

    Both lists are sorted. With ``cut_end``, letters that all words share were cut off behind these; a letter inserted
    just before the cut is left out then, because such a pair also shares the other half.
    """
    acceptors = _Acceptors()
    edges, common = acceptors.edges, acceptors.common
    waiting = [(acceptors.add(words), acceptors.add(longer) if longer else None, "")]
    while waiting:
        p, q, head = waiting.pop()
        after = list(edges[p].items())
        for i, (letter, state) in enumerate(after):
            for other, other_state in after[i + 1:]:
                for tail in common(state, other_state):
                    yield head + letter + tail, head + other + tail
        inserted = edges[q] if q is not None else {}
        for letter, state in inserted.items():
            for tail in common(p, state):
                if tail[:1] != letter and (tail or not cut_end):  # of equal letters, the last one is the inserted one
                    yield head + tail, head + letter + tail
        waiting += [(state, inserted.get(letter), head + letter) for letter, state in after]


def _summarise(rows: list[tuple]) -> list[dict]:
    """For each word of a group that has near words there: how many, and the most frequent of them."""
    words = {rest: (word, n) for longer, _, rest, word, n in rows if not longer}
    longer = {rest: (word, n) for longer, _, rest, word, n in rows if longer}
    found: dict[str, list] = {}
    if words and len(rows) > 1:
        for a, b in near_pairs(list(words), list(longer), rows[0][1]):
            one, two = words[a], words.get(b) or longer[b]
            for (word, _), (near, n) in ((one, two), (two, one)):
                best = found.setdefault(word, [0, 0, near])
                best[0] += 1
                if (-n, near) < (-best[1], best[2]):
                    best[1:] = n, near
    return [{"word": word, "near": near, "near_n": n, "near_word": best} for word, (near, n, best) in found.items()]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map from sorted groups to summaries of their near words."""
    sys.setrecursionlimit(10 * GROUP)  # for ends that part at every letter of very long words
    key, rows, out = None, [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "longer", "cut_end", "rest", "word", "n")]
        for of, *row in zip(*columns):
            if of != key:
                out += _summarise(rows)
                key, rows = of, []
            rows.append(row)
        yield pa.RecordBatch.from_pylist(out, _NEAR)
        out = []
    yield pa.RecordBatch.from_pylist(_summarise(rows), _NEAR)


def _halves(rows: DataFrame) -> DataFrame:
    """Each row once for either half of its letters, which moves from ``rest`` to ``key``.

    ``size`` is the length of the group's shorter words; it decides where both they and the longer ones are cut.
    """
    front = F.floor(F.col("size") / 2).cast("int")
    back = F.col("size") - front
    letters = F.length("rest")
    sides = F.array(
        F.struct(F.concat("key", F.lit("<"), F.substring("rest", F.lit(1), front)).alias("key"), back.alias("size"),
                 F.col("cut_end").alias("cut_end"), F.substring("rest", front + 1, letters).alias("rest")),
        F.struct(F.concat("key", F.lit(">"), F.substring("rest", letters - back + 1, back)).alias("key"),
                 front.alias("size"), F.lit(True).alias("cut_end"),
                 F.substring("rest", F.lit(1), letters - back).alias("rest")))
    return rows.select("longer", "word", "n", F.explode(sides).alias("side")).select(
        "side.key", "side.size", "longer", "side.cut_end", "side.rest", "word", "n")


def _groups(words: DataFrame) -> DataFrame:
    """Words in groups of those that share half their letters, as one of the shorter and as one of the longer words."""
    roles = F.array(F.struct(F.length("word").alias("size"), F.lit(False).alias("longer")),
                    F.struct((F.length("word") - 1).alias("size"), F.lit(True).alias("longer")))
    rows = _halves(words.select("word", "n", F.explode(roles).alias("role")).where("role.size > 0").select(
        F.col("role.size").cast("string").alias("key"), "role.size", "role.longer", F.lit(False).alias("cut_end"),
        F.col("word").alias("rest"), "word", "n"))
    while True:
        large = rows.where("size > 1").groupBy("key").count().where(F.col("count") > GROUP).select("key", F.lit(True).alias("large"))
        if large.isEmpty():
            return rows
        marked = stash(rows.join(large, "key", "left"), "spelling_groups")
        rows = (marked.where("large IS NULL").select(*_GROUPED)
                .unionByName(_halves(marked.where("large").select(*_GROUPED))))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word, root`` from ``word, form``: where following forms ends, in as many rounds as ``steps`` has binary digits."""
    roots = stash(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    for _ in range(steps.bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stash(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")),
                      "spelling_roots")
    return roots


def group_spellings(counts: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The word that each word is probably a misspelling of: ``word, form, root, n, n_near, form_n``.

    ``counts`` has ``word`` and ``n`` (more than one row for a word are added up; null words are left out). Words of
    fewer letters or occurrences than asked for take no part. Words are near if one letter inserted, dropped or replaced
    turns one into the other; ``n_near`` counts them. ``form`` is the most frequent near word (of equals, the first in
    code-point order), if it occurs at least ``ratio`` (2 or more) times as often, else null, with its ``form_n``.
    ``root`` is where forms lead in the end, or the word itself. An empty table gives an empty result.
    """
    start(counts.sparkSession)
    words = stash(counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                  .where((F.col("n") >= min_count) & (F.length("word") >= min_letters)), "words")
    grouped = _groups(words).repartition("key").sortWithinPartitions("key", "rest")
    near = (grouped.mapInArrow(_compare, "word string, near long, near_n long, near_word string").groupBy("word")
            .agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near_word")).alias("best")))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = stash(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near_word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "spellings")
    steps, most = 1, (words.agg(F.max("n")).first()[0] or 0) // min_count
    while most >= ratio:  # each form is so many times as frequent as the word before, which bounds the chain
        steps, most = steps + 1, most // ratio
    roots = _roots(formed.where("form IS NOT NULL"), steps)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")
