"""Formatting conversations as training windows of a token budget.

A turn reads ``<s>[INST]role[/INST]text</s>``; control strings inside roles and texts are escaped and come back
exactly. A conversation longer than the budget continues in further windows. Each of these keeps the system turn and
repeats some of the latest turns as context, and only text that is new in a window counts for the loss.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shopstar.llm.common import start
from shopstar.llm.tokens import encoder

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_ESCAPE = re.compile(r"\\(\\?)")

WINDOWS = "conv_id long, window int, text string, repeated_turns int, loss_starts array<int>, loss_ends array<int>"
_WINDOWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                      ("repeated_turns", pa.int32()), ("loss_starts", pa.list_(pa.int32())),
                      ("loss_ends", pa.list_(pa.int32()))])
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_windows long")
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                      ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                      ("n_windows", pa.int64())])


def escape(text: str) -> str:
    """``text`` without control strings: a backslash breaks each one up, and backslashes are doubled."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


class _Conversation:
    """Cuts one conversation into windows as its turns come in; holds no more than one window and its context."""

    def __init__(self, conv_id, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple | None = None
        self.turns: list[tuple[str, tuple[int, int] | None]] = []  # formatted turn, span of its target
        self.ends: list[int] = [0]  # prefix sums of the turns' tokens
        self.repeated, self.window, self.first = 0, 0, True

    def add(self, role: str, text: str, count) -> Iterator[dict]:
        head = f"<s>[INST]{escape(role)}[/INST]"
        body = escape(text)
        turn = f"{head}{body}</s>"
        tokens = count(turn)
        if len(self.turns) > self.repeated and self.ends[-1] + tokens > self.budget:
            yield self.close()
            self._carry_over(tokens)
        self._append((turn, (len(head), len(head) + len(body)) if role == "assistant" else None), tokens)
        if self.first and role == "system":
            self.system = (turn, tokens)
        self.first = False

    def _append(self, turn: tuple, tokens: int) -> None:
        self.turns.append(turn)
        self.ends.append(self.ends[-1] + tokens)

    def _carry_over(self, coming: int) -> None:
        """Starts the next window with the system turn and as many of the last turns as history and budget allow."""
        turns, ends = self.turns, self.ends
        kept = self.system[1] if self.system else 0
        room = max(0, min(self.history, self.budget - kept - coming))
        since = max(bisect_left(ends, ends[-1] - room), 1 if self.system else 0)
        self.turns, self.ends = [], [0]
        if self.system:
            self._append((self.system[0], None), self.system[1])
        for i in range(since, len(turns)):
            self._append((turns[i][0], None), ends[i + 1] - ends[i])
        self.repeated = len(self.turns)

    def close(self) -> dict:
        starts, ends, at = [], [], 0
        for turn, target in self.turns:
            if target:
                starts.append(at + target[0])
                ends.append(at + target[1])
            at += len(turn)
        self.window += 1
        return {"conv_id": self.conv_id, "window": self.window - 1, "text": "".join(t for t, _ in self.turns),
                "repeated_turns": self.repeated, "loss_starts": starts, "loss_ends": ends}


class _Format:
    def __init__(self, vocabulary, budget: int, history: int):
        self.vocabulary, self.budget, self.history = vocabulary, budget, history

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(self.vocabulary.value).encode
        open_one, rows, size = None, [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if open_one is None or open_one.conv_id != conv_id:
                    rows += [open_one.close()] if open_one else []
                    open_one = _Conversation(conv_id, self.budget, self.history)
                for row in open_one.add(role or "", text or "", lambda turn: len(encode(turn)) // 4):
                    rows.append(row)
                    size += len(row["text"])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, _WINDOWS)
                    rows, size = [], 0
        rows += [open_one.close()] if open_one else []
        yield pa.RecordBatch.from_pylist(rows, _WINDOWS)


def format_conversations(turns: DataFrame, vocabulary_file: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """Training windows of all conversations: ``conv_id, window, text, repeated_turns, loss_starts, loss_ends``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns go by ``turn``, then role and text,
    so that ties have one order; repeated rows are repeated turns. A null role or text is empty, and a null
    ``conv_id`` is a conversation of its own. Turns are never cut: one above the budget gets a window with no history.
    ``loss_starts`` and ``loss_ends`` are code points of ``text``. Windows of a conversation follow each other in one
    partition. Turns are streamed in order, so a conversation of any length needs the memory of one window. An empty
    table gives an empty result.
    """
    start(turns.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(_Format(vocabulary, budget, history), WINDOWS)


def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow map from windows, as :func:`format_conversations` orders them, to one digest row per conversation."""
    state, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if state is None or state["conv_id"] != row["conv_id"]:
                rows += [_digest(state)] if state else []
                state = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                         "loss": hashlib.sha256(), "formatted_chars": 0, "n_windows": 0}
            text = row["text"]
            for turn in list(_TURN.finditer(text))[row["repeated_turns"]:]:
                state["n_turns"] += 1
                state["turns"].update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
            for a, b in zip(row["loss_starts"], row["loss_ends"]):
                target = unescape(text[a:b])
                state["loss_chars"] += len(target)
                state["loss"].update(target.encode())
            state["formatted_chars"] += len(text)
            state["n_windows"] += 1
        yield pa.RecordBatch.from_pylist(rows, _DIGESTS)
        rows = []
    if state:
        yield pa.RecordBatch.from_pylist([_digest(state)], _DIGESTS)


def _digest(state: dict) -> dict:
    return {**{k: v for k, v in state.items() if k not in ("turns", "loss")},
            "turns_sha256": state["turns"].hexdigest(), "loss_sha256": state["loss"].hexdigest()}


def digest_windows(windows: DataFrame) -> DataFrame:
    """What training would read: turns, text under the loss mask and sizes of each conversation, from its windows."""
    return windows.mapInArrow(read_windows, DIGESTS)
