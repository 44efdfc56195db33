"""Repair of conversations whose turns are lost, empty, repeated, cut off or given
to the wrong speaker.

A sound conversation is empty, or has an optional system message and then pairs of
user and assistant messages. The cheapest edits that get there are found by
depth-first branch and bound over the messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# What stands before the next message: nothing, the system message, a user's or an
# assistant's message; and which speakers may follow, with what then stands there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_LAST_CHARACTER = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
_PLACEHOLDER = " "

REPAIRED_SCHEMA = (
    "messages array<struct<role: string, text: string>>, gaps long, blank long, duplicate long, "
    "truncated long, illegal long, cost long, audit string"
)


def _edits(code: str, before: int) -> list[tuple[str, int, int, int]]:
    """Possible edits at a message, as (edit, cost, messages passed, what then stands
    before): ``code`` is the speaker's initial, capital when the text is cut off, ``x``
    when the message must go, and empty at the end."""
    options = []
    if code:
        options.append((DELETE, DELETE_COST, 1, before))
    following = USER if "u" in FOLLOWS[before] else ASSISTANT
    options.append((INSERT, INSERT_COST, 0, following))
    if code and code != "x":
        extra = TRUNCATED_COST if code.isupper() else 0
        if code.lower() in FOLLOWS[before]:
            options.append((KEEP, extra, 1, FOLLOWS[before][code.lower()]))
        options.append((REROLE, REROLE_COST + extra, 1, following))
    return options


_OPTIONS = {(code, before): _edits(code, before) for code in ["", *"xsuaoSUAO"] for before in FOLLOWS}


def _suffix_bounds(codes: str) -> list[list[int]]:
    """For every message and what stands before it, what the rest costs at least."""
    never = DELETE_COST * (len(codes) + 4)
    bounds = [[0 if before in COMPLETE else never for before in FOLLOWS]]
    for code in ["", *reversed(codes)]:
        ahead = bounds[-1] if code else None
        least = [never] * len(FOLLOWS) if code else bounds.pop()
        for _ in range(3):  # two messages may have to be inserted in a row
            for before in FOLLOWS:
                for _edit, cost, passed, after in _OPTIONS[code, before]:
                    least[before] = min(least[before], cost + (ahead[after] if passed else least[after]))
        bounds.append(least)
    return bounds[::-1]


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound; of
    equally cheap ones, those whose initials come first in the alphabet. ``codes`` has
    a letter for each message, as in ``_edits`` (``o`` for any other speaker).

    Open branches wait on a stack, the most promising on top and equally promising
    ones in alphabetical order. A branch ends when its cost with the bound for the rest
    does not beat the best solution so far, or when its place was reached as cheaply
    before: what comes later then loses the tie as well. The solution is proved best
    when the stack is empty.
    """
    bounds = _suffix_bounds(codes)
    best_cost, best_path = None, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, 0, NOTHING, None)]
    while stack:
        cost, place, before, path = stack.pop()
        if best_cost is not None and cost + bounds[place][before] >= best_cost:
            continue
        if reached.get((place, before), cost + 1) <= cost:
            continue
        reached[place, before] = cost
        if place == len(codes) and before in COMPLETE:
            best_cost, best_path = cost, path
            continue
        branches = []
        for edit, extra, passed, after in _OPTIONS[codes[place : place + 1], before]:
            branches.append((cost + extra + bounds[place + passed][after], edit, (cost + extra, place + passed, after, (path, edit))))
        branches.sort(key=itemgetter(0, 1), reverse=True)
        stack.extend(branch for _total, _edit, branch in branches)
    edits = []
    while best_path:
        best_path, edit = best_path
        edits.append(edit)
    return best_cost, "".join(reversed(edits))


def faults(messages: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier message,
    or truncated, which is a text that does not end with ``.``, ``!`` or ``?``."""
    seen = set()
    found = []
    for message in messages:
        last = _LAST_CHARACTER.search(message[1])
        fault = BLANK if not last else DUPLICATE if message in seen else TRUNCATED if last[1] not in ".!?" else None
        seen.add(message)
        found.append(fault)
    return found


def repair_messages(messages: list[tuple[str, str]]) -> dict:
    """The repaired messages of one conversation, its faults, and the edits."""
    found = faults(messages)
    codes = []
    for (role, _text), fault in zip(messages, found, strict=True):
        speaker = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes.append("x" if fault in (BLANK, DUPLICATE) else speaker.upper() if fault else speaker)
    cost, audit = cheapest_edits("".join(codes))
    repaired = []
    rest = iter(messages)
    before = NOTHING
    for edit in audit:
        role, text = next(rest) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        before = FOLLOWS[before][role[:1]] if edit == KEEP else USER if "u" in FOLLOWS[before] else ASSISTANT
        repaired.append({"role": role if edit == KEEP else ROLES[before], "text": text})
    pairs = {"su", "ua", "au"}
    return {
        "messages": repaired,
        BLANK: found.count(BLANK),
        DUPLICATE: found.count(DUPLICATE),
        TRUNCATED: found.count(TRUNCATED),
        "illegal": sum(a[0][:1] + b[0][:1] not in pairs for a, b in pairwise(messages)),
        "cost": cost,
        "audit": audit,
    }


def _missing_turns(turns: tuple[int | None, ...]) -> int:
    known = {turn for turn in turns if turn is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def repaired(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its repaired ``messages``, made from the rows in the
    order of ``turn`` (nulls first; then role and text).

    Also returned are the missing turns (``gaps``), the messages that are ``blank``,
    ``duplicate`` or ``truncated``, neighbours that may not follow each other
    (``illegal``), the ``cost`` of the repair and its edits (``audit``: D delete,
    I insert, K keep, R give to the other speaker). A null role or text counts as one
    space; rows with a null ``conv_id`` are one conversation. A conversation becomes
    one row, so one task holds one whole conversation at a time, never more.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(_PLACEHOLDER)).alias(c) for c in ("role", "text")]
    )
    names = ["messages", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit"]
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = [pa.list_(message), *[pa.int64()] * 6, pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        id_type = first.schema.field("conv_id").type

        def packed(ids: list, found: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([row[name] for row in found], kind) for name, kind in zip(names, types, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *columns], ["conv_id", *names])

        in_order = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        ids, found, edits = [], [], 0
        for conv_id, group in groupby(in_order, key=itemgetter(0)):
            _ids, turns, roles, texts = zip(*group, strict=True)
            ids.append(conv_id)
            found.append(repair_messages(list(zip(roles, texts, strict=True))) | {"gaps": _missing_turns(turns)})
            edits += len(found[-1]["audit"])
            if edits >= 5000:
                yield packed(ids, found)
                ids, found, edits = [], [], 0
        if found:
            yield packed(ids, found)

    id_name = conversations.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair, f"conv_id {id_name}, {REPAIRED_SCHEMA}")
