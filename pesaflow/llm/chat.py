"""Chat formatting with shared prefixes: conversations that begin with the same turns become
one tree, whose tokens are written once, depth first.

Conversations are range-partitioned and sorted by the hashes of their growing prefixes, so
those that share turns lie side by side. A task walks its rows once and keeps only the current
path and sequence. Sequences are closed at a fixed size, after which the shared turns are
written again; a first turn that a third of all conversations share therefore spreads over
many tasks and sequences.

Each turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside texts and roles, ``<|`` gets a
backslash, so that no text can close its turn, and unescape() takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StructField, StructType,
)

from pesaflow.llm.tokens import default_path, encode, tokenizer

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """As escape(), on one line."""
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
TREE = [
    StructField("sequence_id", LongType()),
    StructField("ids", ArrayType(IntegerType())),
    StructField("positions", ArrayType(IntegerType())),
    StructField("turns", ArrayType(StructType([
        *SPAN.fields, StructField("parent", IntegerType()), StructField("learned", SPAN), StructField("attends", ArrayType(SPAN))]))),
]


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, and a hash of each of its prefixes.

    Null roles and texts count as empty. Rows that repeat a turn number all stay, ordered by
    role and text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    grow = F.aggregate("turns", F.array().cast("array<bigint>"), lambda path, t: F.concat(
        path, F.array(F.xxhash64(F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(0)), t.role, t.text))))
    return grouped.withColumn("path", grow)


class Sequence:
    """The tree being written: its tokens, positions and turns, and who ends where."""

    def __init__(self, sequence_id: int):
        self.id, self.ids, self.positions, self.turns, self.leaves = sequence_id, [], [], [], []
        self.size = 0

    def add(self, parent: int, head: np.ndarray, text: np.ndarray, tail: np.ndarray, learned: bool) -> int:
        start, length = self.size, len(head) + len(text) + len(tail)
        above = self.turns[parent] if parent >= 0 else None
        first = above["next"] if above else 0
        attends = list(above["attends"]) if above else []
        if above:
            if attends and attends[-1][1] == above["start"]:
                attends[-1] = (attends[-1][0], above["end"])
            else:
                attends.append((above["start"], above["end"]))
        self.ids += [head, text, tail]
        self.positions.append(np.arange(first, first + length, dtype=np.int32))
        self.size += length
        mask = (start + len(head), start + len(head) + len(text)) if learned else None
        self.turns.append({"start": start, "end": self.size, "parent": parent, "learned": mask, "attends": attends, "next": first + length})
        return len(self.turns) - 1

    def row(self) -> dict:
        span = lambda pair: pair and {"start": pair[0], "end": pair[1]}
        turns = [{"start": t["start"], "end": t["end"], "parent": t["parent"], "learned": span(t["learned"]),
                  "attends": [span(a) for a in t["attends"]]} for t in self.turns]
        return {"sequence_id": self.id, "ids": np.concatenate(self.ids).astype(np.int32) if self.ids else [],
                "positions": np.concatenate(self.positions) if self.positions else [], "turns": turns,
                "conversations": [{"conv_id": c, "last_turn": t} for c, t in self.leaves]}


def format_chats(conversations: DataFrame, tokenizer_path: str | None = None, learn: tuple[str, ...] = ("assistant",),
                 most_tokens: int = 16_384, most_conversations: int = 512) -> DataFrame:
    """Training sequences in which shared turns stand once.

    Each row holds a tree: ``ids``; ``positions``, which count along each conversation;
    ``turns`` with their token span, parent turn, the span to learn from (the text of roles in
    ``learn``) and the spans of earlier turns they attend to; and ``conversations`` with the
    turn each ends in. A sequence has at most ``most_tokens`` tokens, unless one conversation
    alone is longer, and as many conversations as ``most_conversations``. An empty table gives
    no sequences.
    """
    path = tokenizer_path or default_path()
    paths = conversation_paths(conversations)
    leaf = StructType([paths.schema["conv_id"], StructField("last_turn", IntegerType())])
    schema = StructType([*TREE, StructField("conversations", ArrayType(leaf))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        sequence = Sequence(TaskContext.get().partitionId() << 40)
        trail: list[tuple[tuple[str, str], int]] = []
        known: dict[str, np.ndarray] = {}

        def marks(text: str) -> np.ndarray:
            if text not in known:
                known.clear() if len(known) > 1000 else None
                known[text] = encode(path, [text])[0]
            return known[text]

        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                said = [(t["role"], t["text"]) for t in turns]
                shared = 0
                while shared < min(len(said), len(trail)) and said[shared] == trail[shared][0]:
                    shared += 1
                texts = encode(path, [escape(text) for _, text in said[shared:]])
                heads = [marks(f"{START}{escape_role(role)}\n") for role, _ in said]
                if sequence.leaves and (sequence.size + sum(map(len, texts)) + sum(map(len, heads[shared:])) > most_tokens
                                        or len(sequence.leaves) >= most_conversations):
                    yield pa.RecordBatch.from_pylist([sequence.row()], arrow)
                    sequence, trail = Sequence(sequence.id + 1), []
                    texts = encode(path, [escape(text) for _, text in said[:shared]]) + texts
                    shared = 0
                del trail[shared:]
                for turn, head, text in zip(said[shared:], heads[shared:], texts):
                    node = sequence.add(trail[-1][1] if trail else -1, head, text, marks(f"{END}\n"), turn[0] in learn)
                    trail.append((turn, node))
                sequence.leaves.append((conv_id, trail[-1][1]))
        if sequence.leaves:
            yield pa.RecordBatch.from_pylist([sequence.row()], arrow)

    # The id splits equal conversations, however many there are.
    dealt = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return dealt.select("conv_id", "turns").mapInArrow(run, schema)


def read_back(sequence: dict, tokenizer_path: str | None = None) -> Iterator[tuple[object, str, list[tuple[str, str]], str]]:
    """What a model sees of each conversation of a sequence.

    Yields the conversation's id, its formatted text, its turns as (role, text), and the text
    to learn from.
    """
    coder = tokenizer(tokenizer_path or default_path())
    ids = sequence["ids"]
    read = lambda span: coder.decode_bytes(ids[span["start"]:span["end"]]).decode()
    nodes = [(read(turn), unescape(read(turn["learned"])) if turn["learned"] else "") for turn in sequence["turns"]]
    for leaf in sequence["conversations"]:
        chain, at = [], leaf["last_turn"]
        while at >= 0:
            chain.append(at)
            at = sequence["turns"][at]["parent"]
        chain.reverse()
        text = "".join(nodes[at][0] for at in chain)
        turns = []
        for part in text.split(START)[1:]:
            role, _, said = part.partition("\n")
            turns.append((unescape_role(role), unescape(said.removesuffix(f"{END}\n"))))
        yield leaf["conv_id"], text, turns, "".join(nodes[at][1] for at in chain)
