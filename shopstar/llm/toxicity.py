"""Toxicity of texts whose writers may have disguised their words.

A noisy channel turns letters into look-alikes, spaces words out and repeats letters. Viterbi decoding finds the most
likely original of a disguised word under a character model of the whole corpus. Restored words and their stems are
then weighed by how often labelled documents that have them are toxic.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.common import Lean, start, stash, text_slices, whole_texts
from shopstar.sources.tables import read_table

#: Characters that stand in for letters.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
               "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log probabilities of the channel: a look-alike, a character put between letters, a letter repeated.
SWAPPED, INSERTED, REPEATED = -1.0, -5.0, -4.0
#: Labelled documents to learn from, at most; a feature needs so many toxic ones; weight of the prior.
TRAINING_ROWS, LEAST_TOXIC, PRIOR_ROWS = 12_000, 3, 3.0
#: A clean document with a feature speaks against it as much as so many toxic ones speak for it: words that a few
#: toxic documents share by chance, or by being copies, must not reject clean ones.
CLEAN_COST = 4
#: Scores from here on count as toxic.
TOXIC = 0.7
#: Remembered words per worker; the memory is emptied when full, which changes the speed only.
WORDS = 400_000

_EDGE = re.compile(r"^[^\w@$!|+(€£]+|[^\w@$|+€£]+$")
_DISGUISED = re.compile(r"[^\W\d_]*[\W\d_]|(.)\1\1")
_TWICE = re.compile(r"(.)\1")
_ONE = r"[^\W_]|[@$!|+(€£]"  # a letter, a digit or another look-alike
_SPACED = re.compile(rf"(?<!\S)(?:(?:{_ONE})[ .*_-]+){{3,}}(?:{_ONE})(?!\w)")
_SYMBOLS = np.full(256, 27, np.uint8)  # bytes of letters beyond a to z
_SYMBOLS[:128] = 0
for _letter in range(26):
    _SYMBOLS[[97 + _letter, 65 + _letter]] = _letter + 1


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map: how often each three symbols (letters, others, word edges) follow each other in the texts."""
    counts = np.zeros(28**3, np.int64)
    for batch in batches:
        raw, _ = text_slices(batch, "text")
        for at in range(0, len(raw), 1 << 20):
            symbols = _SYMBOLS[raw[at:at + (1 << 20) + 2]].astype(np.int32)
            counts += np.bincount(symbols[:-2] * 784 + symbols[1:-1] * 28 + symbols[2:], minlength=28**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["three", "n"])


class Restorer:
    """Finds the likely original of disguised words; ``counts`` are those of :func:`count_letters`."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(28, 28, 28) + 0.1
        self.model = np.log(table / table.sum(axis=2, keepdims=True)).tolist()

    @staticmethod
    def _symbol(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def word(self, word: str, inserted: float = INSERTED) -> str:
        """Viterbi path through the lattice of what each character may stand for; states are the last two letters."""
        paths = {(0, 0, ""): (0.0, "")}
        for char in word:
            letters = [(char, 0.0)] if char.isalpha() else [(x, SWAPPED) for x in LOOK_ALIKES.get(char, "")]
            better: dict = {}

            def offer(state, score, text):
                if state not in better or score > better[state][0]:
                    better[state] = (score, text)

            for (a, b, last), (score, text) in paths.items():
                for letter, channel in letters:
                    symbol = self._symbol(letter)
                    offer((b, symbol, letter), score + channel + self.model[a][b][symbol], text + letter)
                    if letter == last:
                        offer((a, b, last), score + REPEATED, text)
                if not char.isalpha():
                    offer((a, b, last), score + inserted, text)
            paths = better
        return max((score + self.model[a][b][0], text) for (a, b, _), (score, text) in paths.items())[1]

    def chunk(self, chunk: str) -> str:
        """A lower-case chunk without the punctuation around it, restored if it looks disguised."""
        word = _EDGE.sub("", chunk)
        plain = word.rstrip("!(+|")
        if plain.isalpha() and not _DISGUISED.search(plain):
            return plain
        return self.word(word) if sum(c.isalpha() for c in word) > 1 else word

    def readings(self, chunk: str) -> set[str]:
        """What a lower-case chunk may say.

        A letter that stands twice can belong there or be repeated. With one letter among look-alikes, all of them may
        stand for letters.
        """
        word = self.chunk(chunk)
        if word.isalpha():
            return {word, self.word(word)} if _TWICE.search(word) else {word}
        return {word, self.word(word, 4 * INSERTED)} if any(map(str.isalpha, word)) else {word}

    def spaced(self, text: str) -> list[str]:
        """Words written letter by letter in a lower-case text, each also without its first letter.

        That one can be a word of its own, as in "a b i r d".
        """
        runs = (re.sub(r"[\s.*_-]", "", m[0]) for m in _SPACED.finditer(text))
        return [word for run in runs if any(map(str.isalpha, run)) for part in (run, run[1:])
                for word in (part, self.word(part))]

    def text(self, text: str) -> str:
        """The whole text, lower case, with disguised words restored."""
        joined = _SPACED.sub(lambda m: self.word(re.sub(r"[\s.*_-]", "", m[0])), text.lower())
        return " ".join(map(self.chunk, joined.split()))


def features(word: str) -> tuple[str, ...]:
    """A word, and its first letters where they can be a stem."""
    return (word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n))


_SINGLE = frozenset("abcdefghijklmnopqrstuvwxyz").union(LOOK_ALIKES)


class Scorer:
    """Scores texts by their most telling word; remembers what each chunk is worth."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], base: float):
        self.restorer, self.weights, self.base = restorer, weights, base
        self.known: dict[str, float] = {}

    def _learn(self, chunk: str) -> float:
        return max(map(self._worth, self.restorer.readings(chunk)))

    def _worth(self, word: str) -> float:
        return max((self.weights.get(f, 0.0) for f in features(word)), default=0.0)

    def score(self, text: str) -> float:
        lower = text.lower()
        chunks = set(lower.split())
        known = self.known
        if len(known) > WORDS:
            known.clear()
        for chunk in chunks.difference(known):
            known[chunk] = self._learn(chunk)
        best = max(map(known.__getitem__, chunks), default=0.0)
        if len(chunks & _SINGLE) > 1 or "." in lower or "-" in lower or "*" in lower:
            best = max([best, *map(self._worth, self.restorer.spaced(lower))])
        return max(best, self.base)


class _CountFeatures:
    """Arrow map: in how many of the texts each feature occurs; only ``among`` these, if given."""

    def __init__(self, restorer, among=None):
        self.restorer, self.among = restorer, among

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, found, known = Restorer(self.restorer.value), Counter(), {}
        among = self.among and self.among.value
        for batch in batches:
            for text in batch.column("text").to_pylist():
                lower, has = text.lower(), set()
                for chunk in set(lower.split()):
                    if chunk not in known:
                        every = features(restorer.chunk(chunk))
                        known[chunk] = every if among is None else tuple(f for f in every if f in among)
                    has.update(known[chunk])
                found.update(has)
                if len(known) > WORDS:
                    known.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                         names=["feature", "n"])


class _Score:
    def __init__(self, model):
        self.model = model

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [self.model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])


def held_out(doc_id) -> F.Column:
    """True for the third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


class Model:
    """What a fitted scorer needs on the executors."""

    def __init__(self, counts, weights, base: float):
        self.counts, self.weights, self.base = counts, weights, base
        self._scorer: Scorer | None = None

    def __getstate__(self) -> dict:
        return {"counts": self.counts, "weights": self.weights, "base": self.base, "_scorer": None}

    def score(self, text: str) -> float:
        if self._scorer is None:
            self._scorer = Scorer(Restorer(self.counts.value), self.weights.value, self.base)
        return self._scorer.score(text)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns the character model from all texts and the telling words from labelled ones.

    ``labels`` has ``doc_id, toxic``; at most ``TRAINING_ROWS`` labelled documents outside the held-out third are
    learned from. Null labels are ignored; if no label is 1, every text gets the lowest score.
    """
    spark = docs.sparkSession
    start(spark)
    texts = whole_texts(docs)
    counts = np.zeros(28**3, np.int64)
    for row in texts.select("text").mapInArrow(Lean(count_letters), "three int, n long").groupBy("three").sum("n").collect():
        counts[row[0]] = row[1]
    model = spark.sparkContext.broadcast(counts)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    training = stash(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct(), "training")
    toxic, clean = training.where("toxic = 1"), training.where("toxic = 0")
    prior = toxic.count() / max(1, training.count())
    count = "feature string, n long"
    often = {r["feature"]: r["n"] for r in toxic.select("text").mapInArrow(Lean(_CountFeatures(model)), count)
             .groupBy("feature").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TOXIC).collect()}
    among = spark.sparkContext.broadcast(frozenset(often))
    other = {r["feature"]: r["n"] for r in clean.select("text").mapInArrow(Lean(_CountFeatures(model, among)), count)
             .groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    weights = {f: (n + PRIOR_ROWS * prior) / (n + CLEAN_COST * other.get(f, 0) + PRIOR_ROWS) for f, n in often.items()}
    telling = spark.sparkContext.broadcast({f: w for f, w in weights.items() if w > prior / 4})
    return Model(model, telling, prior / 4)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; see :func:`fit` for ``labels``.

    A null text is empty and gets the lowest score, as every text without telling words does. Repeated rows are scored
    each. Only ``doc_id`` and ``text`` of ``docs`` are read. An empty table gives an empty result.
    """
    scored = whole_texts(docs).mapInArrow(Lean(_Score(fit(docs, labels))), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


class _KeepClean:
    """Arrow map that drops the rows of toxic texts."""

    def __init__(self, model: Model):
        self.model = model

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([self.model.score(text.as_py() or "") < TOXIC for text in batch.column("text")],
                                        pa.bool_()))


def clean_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``TOXIC``, with all their columns; null texts count as empty."""
    return docs.mapInArrow(Lean(_KeepClean(fit(docs, labels))), docs.schema)


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
