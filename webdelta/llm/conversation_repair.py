"""Repair of damaged conversations with the fewest edits.

A good conversation may open with a system turn, and then users and assistants
take turns, the assistant last.  Blank and repeated turns must go.  Turns can be
kept, deleted or given the other role, and empty turns inserted; among the
cheapest ways the one whose edit letters sort first is taken.

The edits are found by divide and conquer in linear space: costs over the four
states (nothing yet, after a system, user or assistant turn) run forward from
the start and backward from the end and meet in the middle, where the cheapest
crossing is chosen; both halves are then solved alike.

Turns are sorted over all tasks and packed into blocks first, so a conversation
with a large share of all rows is read, checked and packed by many tasks.  What
meets in one task is one byte per turn; texts stream past it for the checksum.

Null roles and texts count as one space.  Turns without a number come first;
turns with equal numbers are ordered by role and text.  Rows without a
conversation id are one conversation.  Texts of any length are compared and
kept whole.  An empty table gives no rows.  Other columns are not used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, DELETE, INSERT, REROLE = "K", "D", "I", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
BLOCK_TURNS = 2000
BLOCK_CHARACTERS = 1 << 20

STATES = range(4)  # nothing yet, after a system, user or assistant turn
ROLES = {2: "user", 3: "assistant"}
FOLLOWING = {0: 2, 1: 2, 2: 3, 3: 2}  # the state after a turn that is given the role wanted there
LEGAL_PAIRS = ("su", "ua", "au")
UNREACHABLE = 1 << 60

# A turn is one number: its role (0 system, 1 user, 2 assistant, 3 other) plus 4 if it must go or 8 if it is truncated.
MUST_GO, TRUNCATED = 4, 8


def turn_code(role: str, must_go: bool, truncated: bool) -> int:
    return "sua".find(role[:1] or "-") % 4 + (MUST_GO if must_go else TRUNCATED if truncated else 0)


def _edits_of(code: int, state: int) -> Iterator[tuple[int, str, int]]:
    """Ways to take one turn in ``state``: (cost, letter, next state)."""
    yield DELETE_COST, DELETE, state
    if not code & MUST_GO:
        flaw = TRUNCATED_COST if code & TRUNCATED else 0
        if code % 4 == FOLLOWING[state] - 1 or (code % 4, state) == (0, 0):
            yield flaw, KEEP, code % 4 + 1
        yield REROLE_COST + flaw, REROLE, FOLLOWING[state]


def _steps(code: int) -> list[tuple[int, int, int, str]]:
    """The best (state, next state, cost, letters) for one turn, with up to two turns inserted before it."""
    best = {}
    for start in STATES:
        state = start
        for inserted in range(3):
            for cost, letter, end in _edits_of(code, state):
                step = (cost + inserted * INSERT_COST, INSERT * inserted + letter)
                best[start, end] = min(step, best.get((start, end), step))
            state = FOLLOWING[state]
    return [(start, end, *step) for (start, end), step in best.items()]


STEPS = {code: _steps(code) for code in range(12)}
LETTERS = {code: {(start, end): letters for start, end, _, letters in steps} for code, steps in STEPS.items()}
ENDINGS = {0: (0, ""), 1: (2 * INSERT_COST, INSERT * 2), 2: (INSERT_COST, INSERT), 3: (0, "")}


def _forward(codes: bytes, low: int, high: int, state: int) -> tuple[list[int], list[int]]:
    """Least costs from ``state`` to each state over the turns, and how the edit letters of these ways sort."""
    costs, ranks = [UNREACHABLE] * 4, [0] * 4
    costs[state] = 0
    for at in range(low, high):
        best = {}
        for start, end, cost, letters in STEPS[codes[at]]:
            if costs[start] < UNREACHABLE:
                way = (costs[start] + cost, ranks[start], letters)
                if end not in best or way < best[end]:
                    best[end] = way
        costs, ranks = [UNREACHABLE] * 4, [0] * 4
        for rank, end in enumerate(sorted(best, key=lambda end: best[end][1:])):
            costs[end], ranks[end] = best[end][0], rank
    return costs, ranks


def _backward(codes: bytes, low: int, high: int, state: int) -> list[int]:
    """Least costs from each state to ``state`` over the turns."""
    costs = [UNREACHABLE] * 4
    costs[state] = 0
    for at in range(high - 1, low - 1, -1):
        before = [UNREACHABLE] * 4
        for start, end, cost, _ in STEPS[codes[at]]:
            before[start] = min(before[start], cost + costs[end])
        costs = before
    return costs


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation; of equal costs the letters that sort first."""
    costs, ranks = _forward(codes, 0, len(codes), 0)
    last = min(STATES, key=lambda state: (costs[state] + ENDINGS[state][0], ranks[state]))
    letters, open_parts = [], [(0, len(codes), 0, last)]
    while open_parts:
        low, high, first, end = open_parts.pop()
        if high - low == 1:
            letters.append(LETTERS[codes[low]][first, end])
        elif high > low:
            middle = (low + high) // 2
            ahead, order = _forward(codes, low, middle, first)
            behind = _backward(codes, middle, high, end)
            crossing = min(STATES, key=lambda state: (ahead[state] + behind[state], order[state]))
            open_parts += [(middle, high, crossing, end), (low, middle, first, crossing)]
    return costs[last] + ENDINGS[last][0], "".join(letters) + ENDINGS[last][1]


class _Repair:
    """Applies edit letters to turns that arrive in pieces."""

    def __init__(self, letters: str):
        self.letters, self.at, self.state = letters, 0, 0

    def _next(self) -> str:
        self.at += 1
        return self.letters[self.at - 1]

    def _given(self, text: str) -> tuple[str, str]:
        self.state = FOLLOWING[self.state]
        return ROLES[self.state], text

    def turns(self, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str]]:
        for role, text in zip(roles, texts):
            while (letter := self._next()) == INSERT:
                yield self._given("")
            if letter == REROLE:
                yield self._given(text)
            elif letter == KEEP:
                self.state = "sua".index(role[0]) + 1
                yield role, text

    def rest(self) -> Iterator[tuple[str, str]]:
        while self.at < len(self.letters):
            self._next()
            yield self._given("")


def _checked(turns: DataFrame) -> DataFrame:
    """The turns with their faults ``blank``, ``repeats`` (an earlier turn) and ``truncated``."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text")).withColumn("digest", F.md5("text"))
    repeated = (rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("conv_id").alias("of"), F.col("role").alias("as"), F.col("digest").alias("same"), "first"))
    found = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("as"))
                      & (F.col("digest") == F.col("same")), "left")
    return found.select(
        "conv_id", "turn", "role", "digest", "text", (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeats"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))


COUNTS = ("blank", "duplicate", "truncated", "illegal", "turns")
BLOCK = ("conv_id {id}, is_text boolean, block long, codes binary, roles array<string>, texts array<string>, "
         "first_turn {turn}, last_turn {turn}, first_role string, last_role string, " + ", ".join(f"{name} long" for name in COUNTS))


def _blocks(rows: Iterator[dict], number: int, most_turns: int) -> Iterator[dict]:
    """Pack sorted turns into blocks of one conversation each: its codes and counts, and apart from them its texts."""
    block, size, last = None, 0, None

    def closed() -> Iterator[dict]:
        texts = {"conv_id": block["conv_id"], "block": block["block"]}
        yield {**block, "is_text": False, "codes": bytes(block["codes"]), "roles": None, "texts": None}
        yield {**texts, "is_text": True, "roles": block["roles"], "texts": block["texts"]}

    for row in rows:
        if block and (row["conv_id"] != block["conv_id"] or size >= BLOCK_CHARACTERS or len(block["codes"]) >= most_turns):
            yield from closed()
            block = None
        if not block:
            number, size = number + 1, 0
            block = dict.fromkeys(COUNTS, 0) | {
                "conv_id": row["conv_id"], "block": number, "codes": bytearray(), "roles": [], "texts": [],
                "first_turn": None, "last_turn": None, "first_role": row["role"][:1], "last_role": None}
        key = (row["conv_id"], row["turn"], row["role"], row["digest"])
        duplicate = not row["blank"] and (row["repeats"] or key == last)
        truncated = row["truncated"] and not row["blank"] and not duplicate
        last = key
        if row["turn"] is not None:
            block["turns"] += row["turn"] != block["last_turn"]
            block["first_turn"] = row["turn"] if block["first_turn"] is None else block["first_turn"]
            block["last_turn"] = row["turn"]
        if block["last_role"] is not None:
            block["illegal"] += block["last_role"] + row["role"][:1] not in LEGAL_PAIRS
        block["last_role"] = row["role"][:1]
        block["blank"] += row["blank"]
        block["duplicate"] += duplicate
        block["truncated"] += truncated
        block["codes"].append(turn_code(row["role"], row["blank"] or duplicate, truncated))
        block["roles"].append(row["role"])
        block["texts"].append(row["text"])
        size += len(row["text"])
    if block:
        yield from closed()


def _joined(blocks: list[dict]) -> tuple[dict, str]:
    """Counts, cost and edit letters of a conversation from the blocks of its codes."""
    found = {name: sum(b[name] for b in blocks) for name in COUNTS}
    for before, after in zip(blocks, blocks[1:]):
        found["illegal"] += before["last_role"] + after["first_role"] not in LEGAL_PAIRS
        found["turns"] -= before["last_turn"] is not None and before["last_turn"] == after["first_turn"]
    first = next((b["first_turn"] for b in blocks if b["first_turn"] is not None), None)
    turns = found.pop("turns")
    cost, letters = cheapest_edits(b"".join(b["codes"] for b in blocks))
    gaps = 0 if first is None else blocks[-1]["last_turn"] - first + 1 - turns
    return {"conv_id": blocks[0]["conv_id"], "gaps": gaps, **found, "cost": cost, "audit": letters}, letters


def _repaired(blocks: Iterator[dict]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """Each conversation's findings with its repaired turns, which must be read before the next conversation."""
    block = next(blocks, None)

    def turns(repair: _Repair, conversation) -> Iterator[tuple[str, str]]:
        nonlocal block
        while block and block["is_text"] and block["conv_id"] == conversation:
            yield from repair.turns(block["roles"], block["texts"])
            block = next(blocks, None)
        yield from repair.rest()

    while block:
        held = []
        while not block["is_text"]:
            held.append(block)
            block = next(blocks)
        found, letters = _joined(held)
        yield found, turns(_Repair(letters), found["conv_id"])


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            yield from batch.slice(start, 100).to_pylist()


def _batches_of(rows: Iterator[dict], schema: pa.Schema, most: int = 1000, most_characters: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(map(len, row.get("texts") or ())) + len(row.get("text") or "")
        if len(held) >= most or size >= most_characters:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """``df`` mapped row by row through a generator over dicts, so that ids beside nulls stay exact."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _batches_of(function(_rows_of(batches)), arrow), schema)


def _packed(turns: DataFrame, block_turns: int) -> DataFrame:
    order = ["conv_id", "turn", "role", "digest"]
    types = {"id": turns.schema["conv_id"].dataType.simpleString(), "turn": turns.schema["turn"].dataType.simpleString()}
    packed = _mapped(_checked(turns).repartitionByRange(*order).sortWithinPartitions(*order),
                     lambda rows: _blocks(rows, TaskContext.get().partitionId() << 40, block_turns), BLOCK.format(**types))
    return packed.repartition("conv_id").sortWithinPartitions("conv_id", "is_text", "block")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None,
                         block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` neighbours that may
    not follow each other.  ``audit`` has one letter per edit (K, D, I, R) and
    ``repaired_sha256`` is the checksum of the repaired ``role:text`` lines.
    Ids in ``conversations`` without any turn get a row of zeros.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def summaries(blocks: Iterator[dict]) -> Iterator[dict]:
        for found, repaired in _repaired(blocks):
            checksum, between = hashlib.sha256(), ""
            for role, text in repaired:
                checksum.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield {**found, "repaired_sha256": checksum.hexdigest()}

    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    result = _mapped(_packed(turns, block_turns), summaries, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
    if conversations is None:
        return result
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(result, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in result.columns[1:-2]],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def repaired_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The repaired conversations themselves: conv_id, turn (from 0), role and text."""
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def rows(blocks: Iterator[dict]) -> Iterator[dict]:
        for found, repaired in _repaired(blocks):
            for turn, (role, text) in enumerate(repaired):
                yield {"conv_id": found["conv_id"], "turn": turn, "role": role, "text": text}

    return _mapped(_packed(turns, block_turns), rows, f"conv_id {id_type}, turn long, role string, text string")
