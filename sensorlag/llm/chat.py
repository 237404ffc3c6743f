"""Chat formatting: repair the order of roles at the least cost, then render the turns.

A legal conversation may open with a system turn; then user and assistant alternate, the
user first.  Dynamic programming over this automaton chooses for every turn to keep it, to
merge it into the message before, to change its role, or to put an empty message before it.

Turns are handled in ranges of ``RANGE_TURNS`` rows, whatever their numbers, so a conversation
of any length is spread over tasks.  Each range first gives the least cost between any two states
at its ends; these small tables are chained per conversation to find the states the whole
optimum passes through; then every range settles its own turns between them.

Defined cases: turns without a number come last; turns with equal numbers are ordered by
role and text; a null or unknown role takes whichever is cheapest; a null text is empty;
a null conversation id is one conversation; ids may be numbers or text.

A text may hold the markers that set off messages, by chance or to forge a turn.  They are
escaped by a backslash (``<\\|user|>``), which :func:`unescaped` takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sensorlag.llm.streams import sorted_groups
from sensorlag.plans.common import write_table

RANGE_TURNS = 512
ROLES = ("start", "system", "user", "assistant")  # the state after a turn; "start" before any
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
SAME_ROLE, EMPTY_MESSAGE, OTHER_ROLE, OTHER_ROLE_MERGED, NO_ROLE, NO_ROLE_MERGED = 1, 2, 3, 4, 1, 2
ALIASES = {"human": 2, "prompter": 2, "gpt": 3, "bot": 3, "model": 3, "ai": 3}
UNREACHABLE = 1 << 40


def _choices() -> tuple[np.ndarray, np.ndarray]:
    """Cost and action for each role of a turn (0: none known), state before and state after."""
    cost, action = np.full((4, 4, 4), UNREACHABLE), np.full((4, 4, 4), "", object)

    def offer(role: int, before: int, after: int, price: int, name: str) -> None:
        if price < cost[role, before, after]:
            cost[role, before, after], action[role, before, after] = price, name

    for role in range(4):
        for before in range(4):
            for after in NEXT[before]:
                offer(role, before, after, 0 if role == after else OTHER_ROLE if role else NO_ROLE, "keep" if role == after else "relabel")
            if before:
                offer(role, before, before, SAME_ROLE if role == before else OTHER_ROLE_MERGED if role else NO_ROLE_MERGED, "merge")
            for between in NEXT[before]:
                if role in NEXT[between]:
                    offer(role, before, role, EMPTY_MESSAGE, f"insert {ROLES[between]}")
    return cost, action


COST, ACTION = _choices()


def range_costs(roles: np.ndarray) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    total = np.where(np.eye(4, dtype=bool), 0, UNREACHABLE)
    for role in roles:
        total = np.minimum((total[:, :, None] + COST[role]).min(axis=1), UNREACHABLE)
    return total


def settle(steps: list[np.ndarray], before: int, after: int | None = None) -> list[int]:
    """States on the cheapest way through the steps' cost tables, both ends included."""
    costs = [np.where(np.arange(4) == before, 0, UNREACHABLE)]
    for step in steps:
        costs.append(np.minimum((costs[-1][:, None] + step).min(axis=0), UNREACHABLE))
    states = [int(costs[-1].argmin()) if after is None else after]
    for step, cost in zip(reversed(steps), reversed(costs[:-1])):
        states.append(int((cost + step[:, states[-1]]).argmin()))
    return states[::-1]


def escaped(text: str) -> str:
    """The text with one more backslash in everything that could be read as the start of a marker."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


KEYS = ["no_id", "conversation", "range"]


def _in_ranges(turns: DataFrame, range_turns: int) -> DataFrame:
    """Add ``range`` and ``place``, which follow the order of turns within each conversation.

    Rows are dealt out in order and written; counts of each conversation's rows in each
    partition then give every row its number.  Equal rows may change places.
    """
    order = ["no_id", "conversation", F.col("turn").asc_nulls_last(), "role", "text"]
    dealt = turns.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order, "tie").sortWithinPartitions(*order)
    rows = write_table(turns.sparkSession, dealt.drop("tie").withColumn("place", F.monotonically_increasing_id())
                       .withColumn("part", F.shiftright("place", 33)), "chat_turns")
    parts = rows.groupBy("no_id", "conversation", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("no_id", "conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    number = F.col("place") - F.col("first") + F.col("before")
    return (rows.join(parts, ["no_id", "conversation", "part"]).withColumn("range", F.floor(number / range_turns).cast("long"))
            .select(*KEYS, "place", "turn", "role", "text"))


def repair_and_render(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                      range_turns: int = RANGE_TURNS) -> DataFrame:
    """``(conv_id, range, step, turn, role, action, rendered)``: every turn, and every empty
    message put in.  A conversation's ``rendered`` parts, in order of range and step, make up
    its text."""
    known = F.lower(F.trim(role))
    kind, id_type = ("long", pa.int64()) if isinstance(turns.schema[conv_id].dataType, IntegralType) else ("string", pa.string())
    number = F.coalesce(*[F.when(known == name, F.lit(k)) for name, k in [*zip(ROLES[1:], (1, 2, 3)), *ALIASES.items()]], F.lit(0))
    rows = _in_ranges(turns.select(
        F.col(conv_id).isNull().cast("int").alias("no_id"), F.coalesce(F.col(conv_id).cast(kind), F.lit(0).cast(kind)).alias("conversation"),
        F.col(turn).cast("long").alias("turn"), number.alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")), range_turns)
    order = [*KEYS, "place"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            keys = [group[k].slice(0, 1).combine_chunks() for k in KEYS]
            yield pa.RecordBatch.from_arrays([*keys, pa.array([range_costs(group["role"].to_numpy()).ravel().tolist()])], [*KEYS, "costs"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            states = settle([np.array(c).reshape(4, 4) for c in group["costs"].to_pylist()], 0)
            last = [False] * (len(group) - 1) + [True]
            yield from group.select(KEYS).append_column("before", pa.array(states[:-1], pa.int32())).append_column(
                "after", pa.array(states[1:], pa.int32())).append_column("last", pa.array(last)).combine_chunks().to_batches()

    keys = f"no_id int, conversation {kind}, range long"
    ranges = (rows.select(*KEYS, "place", "role").repartition(*KEYS).sortWithinPartitions(*order).select(*KEYS, "role")
              .mapInArrow(measure, f"{keys}, costs array<long>"))
    ends = (ranges.repartition("no_id", "conversation").sortWithinPartitions(*KEYS)
            .mapInArrow(chain, f"{keys}, before int, after int, last boolean"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            first = group.slice(0, 1).to_pylist()[0]
            roles = group["role"].to_pylist()
            states = settle([COST[r] for r in roles], first["before"], first["after"])
            out: list[tuple] = []
            for r, number_, content, before, after in zip(roles, group["turn"].to_pylist(), group["text"].to_pylist(), states, states[1:]):
                action = ACTION[r, before, after]
                close = "<|end|>\n" if before else ""
                if action.startswith("insert"):
                    out.append((None, action[7:], "insert", f"{close}<|{action[7:]}|>\n"))
                    action, close = "keep", "<|end|>\n"
                opening = "\n\n" if action == "merge" else f"{close}<|{ROLES[after]}|>\n"
                out.append((number_, ROLES[after], action, opening + escaped(content)))
            if first["last"]:
                out[-1] = (*out[-1][:3], out[-1][3] + "<|end|>\n")
            count = len(out)
            columns = [pa.array([None if first["no_id"] else first["conversation"]] * count, id_type), pa.array([first["range"]] * count),
                       pa.array(range(count), pa.int64())]
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(columns + [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                             ["conv_id", "range", "step", "turn", "role", "action", "rendered"])

    return (rows.join(ends, KEYS).select(*KEYS, "place", "turn", "role", "text", "before", "after", "last").repartition(*KEYS).sortWithinPartitions(*order)
            .mapInArrow(render, f"conv_id {kind}, range long, step long, turn long, role string, action string, rendered string"))
