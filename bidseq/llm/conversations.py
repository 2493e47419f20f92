"""Repairing the turn structure of conversations by their cheapest edits.

A sound conversation is empty, or an optional system message followed by user
and assistant in turn, ending with the assistant. Its messages are not blank,
not repeated, and end in a full stop, question or exclamation mark.

Each message is kept, given the role that fits (rerole), or deleted; empty
messages can be inserted. The cheapest edits follow from the least cost of
finishing from each of four states, worked out from the last message back. Only
the costs at checkpoints are stored, in blocks that grow from the end, so that n
messages need about the square root of n of them. A second pass, from the first
message on, works out the costs within one block at a time and takes the edits
that keep to the least cost.

Both passes stream over sorted rows: a task holds a block's codes, one letter
per message, and never a conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of each edit by its initial: delete, insert, keep, rerole.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
#: Added for every truncated message that stays.
TRUNCATED_COST = 3
#: Messages in the last block; every block before it has as many more.
BLOCK = 64

#: What the conversation has ended with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a message with a role's initial, where it may follow.
TAKES = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after an inserted or reroled message, which is always the user's or the assistant's.
ADDS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}
#: Costs after the last message.
END = (0, 6, 3, 0)

#: Codes of messages that must go; all others have their role's initial, as a capital letter if truncated.
BLANK, REPEATED = "b", "d"
SPACE = r"\x20\x09-\x0D"


class Edit(NamedTuple):
    """One edit; ``code``, ``turn`` and ``old_role`` describe the message it applies to, if any."""

    conversation: object
    kind: str
    code: str | None
    turn: int | None
    old_role: str | None
    role: str
    text: str


def _options(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a message in a state, by initial: the edit, its cost and the state after it."""
    yield "D", COSTS["D"], state
    if code not in (BLANK, REPEATED):
        more = TRUNCATED_COST if code.isupper() else 0
        if (state, code.lower()) in TAKES:
            yield "K", COSTS["K"] + more, TAKES[state, code.lower()]
        yield "R", COSTS["R"] + more, ADDS[state]


def _costs(code: str, after: tuple[int, ...]) -> list[int]:
    """Least cost from each state for a message and all after it, whose costs are ``after``."""
    costs = [min(cost + after[to] for _, cost, to in _options(code, state)) for state in range(4)]
    for _ in range(2):  # a third insertion in a row only leads back
        costs = [min(c, COSTS["I"] + costs[ADDS[state]]) for state, c in enumerate(costs)]
    return costs


@cache
def costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """As ``_costs``, less the smallest: few different results exist, and only differences matter."""
    costs = _costs(code, after)
    return tuple(c - min(costs) for c in costs)


@cache
def cheapest(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits up to and including a message, ASCII-least among the cheapest, and the state after them."""
    costs, done = _costs(code, after), ""
    while True:
        ways = [(kind, to) for kind, cost, to in _options(code, state) if cost + after[to] == costs[state]]
        if COSTS["I"] + costs[ADDS[state]] == costs[state]:
            ways.append(("I", ADDS[state]))
        kind, state = min(ways)
        done += kind
        if kind != "I":
            return done, state


def plan_block(codes: str, after: tuple[int, ...], state: int) -> list[str]:
    """The edits for each message of a block that is entered in ``state`` and left at the costs ``after``."""
    costs = [after]
    for code in reversed(codes[1:]):
        costs.append(costs_before(code, costs[-1]))
    plan = []
    for code in codes:
        done, state = cheapest(code, costs.pop(), state)
        plan.append(done)
    return plan


def _checkpoints(rows: Iterable[dict]) -> Iterator[dict]:
    """Blocks of messages that arrive last first: the first message's place, all codes and the costs after them."""
    for _, messages in groupby(rows, lambda row: row["conv_id"]):
        number, codes, after, costs, first = 1, [], END, END, {}
        for row in messages:
            if len(codes) == BLOCK * number:
                yield first | {"part": -number, "codes": "".join(reversed(codes)), "after": after}
                number, codes, after = number + 1, [], costs
            codes.append(row["code"])
            costs = costs_before(row["code"], costs)
            first = {name: row[name] for name in PLACE}
        yield first | {"part": -number, "codes": "".join(reversed(codes)), "after": after}


def _edits(rows: Iterable[dict]) -> Iterator[Edit]:
    """Edits of all conversations, from their messages in order with each block's checkpoint before its messages."""
    for conversation, messages in groupby(rows, lambda row: row["conv_id"]):
        state, blocks, plan = NOTHING, deque(), deque()
        for row in messages:
            if row["codes"] is not None:
                blocks.append((row["codes"], tuple(row["after"])))
                continue
            if not plan:
                codes, after = blocks.popleft()
                plan.extend(zip(codes, plan_block(codes, after, state)))
            code, kinds = plan.popleft()
            for kind in kinds[:-1]:
                state = ADDS[state]
                yield Edit(conversation, kind, None, None, None, ROLES[state], "")
            kind, role = kinds[-1], row["role"]
            if kind == "K":
                state = TAKES[state, code.lower()]
            elif kind == "R":
                state = ADDS[state]
                role = ROLES[state]
            yield Edit(conversation, kind, code, row["turn"], row["role"], role, row["text"])
        while END[state]:
            state = ADDS[state]
            yield Edit(conversation, "I", None, None, None, ROLES[state], "")


def _describe(edits: Iterable[Edit]) -> dict:
    """Faults and edits of one conversation, and the digest of what they leave."""
    faults, kinds, digest = {BLANK: 0, REPEATED: 0, "truncated": 0}, [], hashlib.sha256()
    illegal = cost = distinct = 0
    first = last = before = None
    line = ""
    for edit in edits:
        kinds.append(edit.kind)
        cost += COSTS[edit.kind]
        if edit.code:
            truncated = edit.code.isupper()
            if truncated or edit.code in faults:
                faults["truncated" if truncated else edit.code] += 1
            cost += TRUNCATED_COST * (truncated and edit.kind != "D")
            illegal += before is not None and before + edit.old_role[:1] not in LEGAL
            before = edit.old_role[:1]
            if edit.turn is not None and edit.turn != last:
                first, last, distinct = edit.turn if first is None else first, edit.turn, distinct + 1
        if edit.kind != "D":
            digest.update(f"{line}{edit.role}:{edit.text}".encode())
            line = "\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    counts = {"blank": faults[BLANK], "duplicate": faults[REPEATED], "truncated": faults["truncated"], "illegal": illegal}
    return {"gaps": gaps, **counts, "cost": cost, "audit": "".join(kinds), "repaired_sha256": digest.hexdigest()}


def _streamed(work, kind: str):
    """A ``mapInArrow`` function for ``work`` on a stream of rows, and its schema."""

    def run(batches):
        import pyarrow as pa

        types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
        schema = pa.schema([(name, types[t]) for name, t in map(str.split, kind.split(", "))])
        results = work(row for batch in batches for row in batch.to_pylist())
        while rows := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run, kind


#: Where a message stands. Messages of one turn go by role, then by text.
PLACE = ["conv_id", "turn", "role", "opening", "digest"]


def _messages(conversations: DataFrame) -> DataFrame:
    """The given messages without nulls but in ``conv_id`` and ``turn``, and their places."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    return rows.select("*", F.left("text", F.lit(32)).alias("opening"), F.unhex(F.sha2("text", 256)).alias("digest"))


def _edited(conversations: DataFrame) -> DataFrame:
    """Messages in order in one partition per conversation, each block's checkpoint before its messages."""
    messages = _messages(conversations)
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), code).otherwise(F.upper(code))
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    codes = (
        messages.select(*PLACE, code.alias("code"), blank.alias("blank"))
        .repartition("conv_id")
        .withColumn("seen", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), *[F.col(c).desc() for c in [*PLACE[2:], "seen"]])
        .select(*PLACE, F.when(F.col("blank"), BLANK).when(F.col("seen"), REPEATED).otherwise(F.col("code")).alias("code"))
    )
    place = "conv_id long, turn long, role string, opening string, digest string"
    checkpoints = codes.withColumn("digest", F.hex("digest")).mapInArrow(*_streamed(_checkpoints, f"{place}, part int, codes string, after array<int>"))
    checkpoints = checkpoints.withColumn("digest", F.unhex("digest"))
    return (
        messages.withColumn("part", F.lit(1))
        .unionByName(checkpoints, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), *PLACE[2:], "part")
        .select("conv_id", "turn", "role", "text", "codes", "after")
    )


def repair(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, turn, role, text, edit`` of every message that the cheapest edits leave or add.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are
    ignored. ``edit`` is K (kept), R (role changed) or I (inserted, without a
    turn); ``position`` counts from 1. Null turns come first, null roles and texts count as
    one space, a null ``conv_id`` is a conversation of its own. Repeated rows are
    repeated messages. A conversation whose messages all go has no rows.
    """

    def work(rows):
        for conversation, edits in groupby(_edits(rows), lambda e: e.conversation):
            left = (e for e in edits if e.kind != "D")
            for position, e in enumerate(left, 1):
                yield {"conv_id": conversation, "position": position, "turn": e.turn, "role": e.role, "text": e.text, "edit": e.kind}

    kind = "conv_id long, position long, turn long, role string, text string, edit string"
    return _edited(conversations).mapInArrow(*_streamed(work, kind))


def describe_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired messages, one row per ``conv_id``; input as for :func:`repair`.

    ``gaps`` counts turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count messages by their first fault,
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has the
    initials of all edits in order and ``cost`` their sum. ``repaired_sha256`` is over
    ``role:text`` of the repaired messages, joined by newlines.
    """

    def work(rows):
        for conversation, edits in groupby(_edits(rows), lambda e: e.conversation):
            yield {"conv_id": conversation, **_describe(edits)}

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return _edited(conversations).mapInArrow(*_streamed(work, f"conv_id long, {counts}, audit string, repaired_sha256 string"))
