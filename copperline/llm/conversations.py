"""Repair of damaged conversations with the fewest changes.

A good conversation is empty, or an optional system turn and then user and
assistant turns by turns, ending with the assistant. Turns can be kept, given
another role or deleted, and empty turns inserted, each at a price. The
cheapest repair is found by iterative-deepening A*: a depth-first search that
tries the changes in a fixed order and gives up where the price so far and the
least that the remaining turns must cost exceed a bound, which is then raised.
A table keeps what each state was proven to cost at least, so that no search
goes twice into a state that failed.

Each conversation is read in order in one task, which keeps a few bytes for
each turn; longer conversations' texts wait on disk.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order that they are tried
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")
# What stands before: nothing, a system turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
GOOD_ENDS = (START, ASSISTANT)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Turns whose repair is searched before that of the turns ahead of them.
BLOCK = 32
BYTES_IN_MEMORY = 8 << 20
REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
            "cost bigint, audit string, repaired_sha256 string")


def fault_of(text: str, seen_before: bool) -> str:
    """The first fault of a turn, or nothing."""
    ending = text.rstrip(BLANKS)[-1:]
    return "blank" if not ending else "duplicate" if seen_before else "" if ending in ".!?" else "truncated"


def cheapest_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Price and initials of the cheapest changes to turns, given as the
    initial of their role and their fault; of equally cheap ones, those that
    come first in the alphabet. Blank and repeated turns must be deleted,
    truncated ones cost extra unless they are."""
    must_go = [fault in ("blank", "duplicate") for _, fault in turns]
    extra = [TRUNCATED_COST * (fault == "truncated") for _, fault in turns]
    least = [0]
    for gone, more in zip(reversed(must_go), reversed(extra)):
        least.append(least[-1] + (DELETE_COST if gone else more))
    # The least that is left to pay in a state: turns done * 4 + what stands before.
    owed = [cost for cost in reversed(least) for _ in range(4)]

    def changes(state: int) -> list[tuple[str, int, int]]:
        """Each possible change with its price and the state it leads to."""
        at, before = divmod(state, 4)
        found = [(INSERT, INSERT_COST, at * 4 + EXPECTED[before])]
        if at < len(turns):
            found.insert(0, (DELETE, DELETE_COST, state + 4))
            if not must_go[at]:
                kept = NEXT.get((before, turns[at][0]))
                if kept is not None:
                    found.append((KEEP, extra[at], (at + 1) * 4 + kept))
                found.append((REROLE, REROLE_COST + extra[at], (at + 1) * 4 + EXPECTED[before]))
        return found

    # For solved states, their first changes and the solved state or good end these lead to.
    solved: dict[int, tuple[str, int]] = {}

    def search(state: int, bound: int) -> tuple[str, int] | None:
        """The first changes that lead to a good end within the bound, or to a
        solved state. States without any have their least price raised above
        what was left to spend."""
        path = [(state, bound, "", iter(options := changes(state)), options)]
        while path:
            state, left, _, untried, options = path[-1]
            if state in solved or state // 4 == len(turns) and state % 4 in GOOD_ENDS:
                return "".join(step[2] for step in path), state
            for name, price, following in untried:
                if price + owed[following] <= left:
                    path.append((following, left - price, name, iter(more := changes(following)), more))
                    break
            else:
                owed[state] = max(owed[state], min(price + owed[following] for _, price, following in options))
                path.pop()
        return None

    # From the last turns on, so that each search soon meets solved states. What
    # those cost at least above the first estimate, the turns before them do too.
    end = len(turns)
    for at in range(end - end % BLOCK, -1, -BLOCK):
        more = min(owed[end * 4:end * 4 + 4]) - least[len(turns) - end]
        owed[at * 4:end * 4] = [cost + more for cost in owed[at * 4:end * 4]]
        end = at
        for state in range(at * 4, at * 4 + 4) if at else [START]:
            while (found := search(state, owed[state])) is None:
                pass  # the failed search has raised the bound
            solved[state] = found
    audit, state = solved[START]
    while state in solved and solved[state][0]:
        more, state = solved[state]
        audit += more
    return owed[START], audit


def repaired_turns(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns after the changes."""
    before = START
    for change in audit:
        role, text = ("", "") if change == INSERT else next(turns)
        if change != DELETE:
            before = NEXT[before, role[:1]] if change == KEEP else EXPECTED[before]
            yield (role if change == KEEP else ROLE[before]), text


class _Conversation:
    """One conversation while its turns come in."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.texts = tempfile.SpooledTemporaryFile(BYTES_IN_MEMORY)
        self.numbers: list[int] = []  # first and last turn number, and how many differ
        self.seen: set[bytes] = set()
        self.turns: list[tuple[str, str]] = []

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            if not self.numbers:
                self.numbers = [turn, turn, 1]
            elif turn != self.numbers[1]:
                self.numbers[1:] = turn, self.numbers[2] + 1
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        self.turns.append((role[:1], fault_of(text, key in self.seen)))
        self.seen.add(key)
        pickle.dump((role, text), self.texts)

    def repair(self) -> tuple[tuple, Iterator[tuple[str, str]]]:
        """The figures of the conversation and its repaired turns."""
        faults = Counter(fault for _, fault in self.turns)
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(self.turns, self.turns[1:]))
        first, last, different = self.numbers or (0, 0, 1)
        cost, audit = cheapest_repair(self.turns)
        self.texts.seek(0)
        stored = (pickle.load(self.texts) for _ in self.turns)
        figures = (self.conv_id, last - first + 1 - different, *(faults[f] for f in FAULTS), illegal, cost, audit)
        return figures, repaired_turns(stored, audit)


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in single tasks, turn after turn."""
    columns = ["conv_id", "turn", "role", "text"]
    return turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = _Conversation(conv_id)
            current.add(turn, role or "", text or "")
    if current is not None:
        yield current


def _batches(rows: Iterator[tuple], schema: list[tuple[str, pa.DataType]], most: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in schema], r)) for r in held], pa.schema(schema))
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip([n for n, _ in schema], r)) for r in held], pa.schema(schema))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``conv_id, turn, role, text``: missing
    turn numbers (``gaps``), turns by their first fault (``blank``,
    ``duplicate``, ``truncated``), neighbours whose roles cannot follow each
    other (``illegal``), the ``cost`` and initials (``audit``) of the cheapest
    repair, and ``repaired_sha256`` of the repaired ``role:text`` lines.

    Turns count in order of ``turn``, those without a number first; equal
    numbers are ordered by role and text. Only a role's initial decides where
    it can stand. A null role is an unknown one, a null text is blank. Rows
    without ``conv_id`` are one conversation; no rows give no conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for conversation in _conversations(batches):
                figures, repaired = conversation.repair()
                digest = hashlib.sha256()
                for i, (role, text) in enumerate(repaired):
                    digest.update(("\n" * (i > 0) + f"{role}:{text}").encode())
                yield *figures, digest.hexdigest()
        names = [column.split()[0] for column in REPAIRED.split(", ")]
        kinds = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]
        yield from _batches(rows(), list(zip(names, kinds)))
    return _in_order(turns).mapInArrow(run, REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` of the repaired conversations, their turns
    numbered from 0. See :func:`audit_conversations`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c.conv_id, i, role, text) for c in _conversations(batches)
                for i, (role, text) in enumerate(c.repair()[1]))
        yield from _batches(rows, [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                                   ("text", pa.string())])
    return _in_order(turns).mapInArrow(run, "conv_id bigint, turn bigint, role string, text string")
