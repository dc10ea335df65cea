"""Repair of damaged conversations with the fewest edits, by a square-root checkpointed dynamic program.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted; :data:`PRICES` says at
what cost. The dynamic program asks, before each turn and for each state the repaired part may
be in, what the rest costs at least.

These costs are stored only at checkpoints, about the square root of all turns apart. Each block
between two checkpoints first tells what it costs to get from any state before it to any state
behind it; going backwards over these small tables gives the costs at the checkpoints. Then each
block computes its own costs again and walks forward along the cheapest edits. So all tasks share
a very long conversation, and none holds more than a block of it.
"""

from __future__ import annotations

from functools import lru_cache
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import cut_lineage
from txnrisk.llm.conversations import WHITE, joined_digests, placed_turns
from txnrisk.operators.joins import join_lookup

#: Cost of each edit. A turn that stays although its text breaks off adds one.
PRICES = {"Keep": 0, "Rerole": 2, "Insert": 2, "Delete": 3}
BROKEN_OFF = 1

#: Blocks have at least so many turns.
MIN_BLOCK = 64

# States of the repaired part: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a kept turn leads to, by its role's initial and the state before it.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state behind an inserted turn or one with a new role: the only role that may stand there, but for system.
NEXT = (USER, USER, ASSISTANT, USER)
#: What a complete conversation still costs behind its last turn.
END = (0, 4, 2, 0)
FAR = 1 << 40

# Steps of a walk: inserted user or assistant turn, deleted, kept, or made user or assistant. Their edits' initials:
STEPS, INITIALS = "UAdkua", "IIDKRR"


def costs_before(letter: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of the rest by state before a turn, from that by state ``after`` it."""
    cost = [PRICES["Delete"] + c for c in after]
    if fault not in "bd":
        more, kept = BROKEN_OFF * (fault == "t"), KEPT.get(letter, {})
        for s in range(4):
            cost[s] = min(cost[s], PRICES["Rerole"] + more + after[NEXT[s]], more + after[kept[s]] if s in kept else FAR)
    user, assistant = cost[USER], cost[ASSISTANT]
    cost[USER], cost[ASSISTANT] = min(user, PRICES["Insert"] + assistant), min(assistant, PRICES["Insert"] + user)
    return (*(min(c, PRICES["Insert"] + cost[USER]) for c in cost[:USER]), *cost[USER:])


@lru_cache(100_000)
def crossing_costs(letters: str, faults: str) -> list[int]:
    """Least cost of a block for each state behind it (outer) and before it (inner), 16 numbers."""
    found = []
    for end in range(4):
        cost = tuple(0 if s == end else FAR for s in range(4))
        for letter, fault in zip(reversed(letters), reversed(faults), strict=True):
            cost = costs_before(letter, fault, cost)
        found += cost
    return found


def checkpoint_costs(blocks: list[list[int]]) -> list[list[int]]:
    """Least cost of the rest behind each block of a conversation, by state, from the blocks' crossing costs."""
    found = [list(END)]
    for crossing in reversed(blocks[1:]):
        found.append([min(crossing[4 * end + s] + found[-1][end] for end in range(4)) for s in range(4)])
    return found[::-1]


@lru_cache(100_000)
def walks(letters: str, faults: str, after: tuple[int, ...], last: bool) -> list[tuple[int, int, list[str]]]:
    """For each state before a block: the state behind it, the cost of all that follows, and the steps at each turn.

    Of the cheapest edits, those whose initials come first in ASCII are taken: Delete, Insert, Keep, Rerole.
    """
    costs = [after]
    for letter, fault in zip(reversed(letters), reversed(faults), strict=True):
        costs.append(costs_before(letter, fault, costs[-1]))
    costs.reverse()
    found = []
    for entry in range(4):
        state, steps = entry, []
        for i, (letter, fault) in enumerate(zip(letters, faults, strict=True)):
            here, then, more, step = costs[i], costs[i + 1], BROKEN_OFF * (fault == "t"), ""
            while True:
                goal = KEPT.get(letter, {}).get(state)
                if here[state] == PRICES["Delete"] + then[state]:
                    step += "d"
                elif here[state] == PRICES["Insert"] + here[NEXT[state]]:
                    state = NEXT[state]
                    step += "U" if state == USER else "A"
                    continue
                elif goal is not None and here[state] == more + then[goal]:
                    state = goal
                    step += "k"
                else:
                    state = NEXT[state]
                    step += "u" if state == USER else "a"
                break
            steps.append(step)
        while last and END[state]:
            state = NEXT[state]
            steps[-1] += "U" if state == USER else "A"
        found.append((state, costs[0][entry], steps))
    return found


def entry_states(exits: list[list[int]]) -> list[int]:
    """The state before each block of a conversation, from the states behind it for each state before it."""
    found = [START]
    for block in exits[:-1]:
        found.append(block[found[-1]])
    return found


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of ``turns``: ``(conv_id, block, first, letters, faults, blank, duplicate, truncated, illegal, last)``.

    ``letters`` has the initial of each turn's role, ``faults`` its first fault: b, d, t or a blank.
    """
    length = max(MIN_BLOCK, isqrt(turns.count()))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    light = turns.select("conv_id", "place", "role", F.sha2("text", 256).alias("digest"), end.alias("end"))
    earliest = light.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("earliest"))
    letter = F.when(F.substring("role", 1, 1).isin(*KEPT), F.substring("role", 1, 1)).otherwise("x")
    fault = (F.when(F.col("end") == "", "b").when(F.col("place") > F.col("earliest"), "d")
             .when(F.col("end").isin(*".!?"), " ").otherwise("t"))
    marked = join_lookup(light, earliest, ["conv_id", "role", "digest"], "inner").select(
        "conv_id", "place", F.floor(F.col("place") / length).alias("block"), letter.alias("letter"), fault.alias("fault"))
    blocks = (marked.groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("place", "letter", "fault"))).alias("turns"), F.min("place").alias("first"),
                   *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
              .withColumns({"letters": F.array_join("turns.letter", ""), "faults": F.array_join("turns.fault", "")}).drop("turns"))
    along = Window.partitionBy("conv_id").orderBy("block")
    pairs = F.concat(F.coalesce(F.lag(F.right("letters", F.lit(1))).over(along), F.lit("")), "letters")
    return blocks.withColumns({
        "illegal": F.length(pairs) - 1 - F.regexp_count(pairs, F.lit("(?=su|ua|au)")),
        "last": F.lead("block").over(along).isNull()})


def planned_blocks(turns: DataFrame) -> DataFrame:
    """:func:`turn_blocks` with ``cost``, that of the conversation from there on, and ``steps``, an item for each turn."""
    crossing = F.udf(crossing_costs, "array<long>", useArrow=True)
    behind = F.udf(checkpoint_costs, "array<array<long>>", useArrow=True)
    walk = F.udf(lambda letters, faults, after, last: walks(letters, faults, tuple(after), last),
                 "array<struct<exit: int, cost: long, steps: array<string>>>", useArrow=True)
    entries = F.udf(entry_states, "array<int>", useArrow=True)

    def along(rows: DataFrame, value: str, fold, name: str) -> DataFrame:
        """Each block with its item of what ``fold`` makes of a conversation's values, one for each block."""
        listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", value))).alias("all"))
        made = listed.select("conv_id", F.explode(F.arrays_zip(F.col("all.block").alias("block"), fold(F.col(f"all.{value}")).alias(name))).alias("x"))
        return rows.join(made.select("conv_id", "x.*"), ["conv_id", "block"])

    blocks = cut_lineage(turn_blocks(turns).withColumn("crossing", crossing("letters", "faults")))
    walked = cut_lineage(along(blocks, "crossing", behind, "after").withColumn("walks", walk("letters", "faults", "after", "last"))
                         .withColumn("exits", F.col("walks.exit")).drop("crossing", "after"))
    chosen = F.element_at("walks", F.col("entry") + 1)
    return along(walked, "exits", entries, "entry").withColumns({"cost": chosen["cost"], "steps": chosen["steps"]}).drop("walks", "exits", "entry")


def edited_turns(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every edit: ``(conv_id, place, step, edit, turn, role, text)``, in order of place and step.

    ``role`` and ``text`` are those of the repaired turn, and of the lost one for a deletion;
    inserted turns have an empty text and no ``turn``.
    """
    steps = blocks.select(F.posexplode("steps").alias("i", "steps"), "first").select((F.col("first") + F.col("i")).alias("place"), "steps")
    each = turns.join(steps, "place").select("*", F.posexplode(F.split("steps", "")).alias("step", "what")).filter("what <> ''")
    new = F.col("what").isin("U", "A")
    role = F.when(F.lower("what") == "u", "user").when(F.lower("what") == "a", "assistant").otherwise(F.col("role"))
    return each.select("conv_id", "place", "step", F.translate("what", STEPS, INITIALS).alias("edit"),
                       F.when(~new, F.col("turn")).alias("turn"), role.alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"))


def repair(conversations: DataFrame) -> DataFrame:
    """Edits that repair each conversation at the least cost, as :func:`edited_turns` lists them.

    Blank turns and repeats of an earlier turn of the conversation are always deleted. For nulls
    and equal turn numbers see :func:`~txnrisk.llm.conversations.placed_turns`; other columns are ignored.
    """
    turns = placed_turns(conversations)
    return edited_turns(turns, planned_blocks(turns))


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, cost, edits and digest of the repaired text for each conversation.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault, ``illegal`` neighbours whose roles may not follow each other. ``audit`` has the
    edits' initials; ``repaired_sha256`` is of the repaired turns as ``role:text`` lines. ``ids``
    may list conversations (``conv_id``) that have lost all their turns; they get zeros.
    """
    turns = placed_turns(conversations)
    blocks = cut_lineage(planned_blocks(turns))
    audit = F.translate(F.array_join("steps", ""), STEPS, INITIALS)
    planned = blocks.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")), F.min_by("cost", "block").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("block", audit.alias("edits"))))["edits"], "").alias("audit"))
    numbers = turns.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    lines = edited_turns(turns, blocks).filter("edit <> 'D'").withColumn("text", F.concat_ws(":", "role", "text"))
    digests = joined_digests(lines, ["conv_id"], ["place", "step"], "\n").withColumnRenamed("sha256", "repaired_sha256")
    all_ids = (conversations if ids is None else ids).select("conv_id").filter("conv_id is not null").distinct()
    report = all_ids.join(numbers, "conv_id", "left").join(planned, "conv_id", "left").join(digests, "conv_id", "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return report.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                         F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
