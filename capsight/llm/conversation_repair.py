"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system turn and then pairs of user and assistant turns, none
of them blank, repeated or cut off. ``Keep`` costs nothing, ``Rerole`` 1, ``Delete`` 2, ``Insert``
of an empty turn 5, and a kept turn that is cut off 5. The cheapest edits are a shortest path over
the four states of a conversation (nothing yet, after a system, user or assistant turn).

The path is found by a Viterbi pass that runs backward over chunks of turns in parallel. Each chunk
starts from a speculative vector of costs, that of a conversation's end. Fix-up passes then run the
chunks again from the vector that the next chunk really starts with, and stop inside a chunk where
both vectors differ by a constant only: all that lies before keeps its result. With the costs to the
end known everywhere, the edits are traced forward, the alphabetically least among equals first.

Edge cases: null roles and texts count as one blank, rows without a turn come first, and rows of one
turn go by role, then by the text's checksum. Conversations may be of any length: their turns are
dealt to tasks in ranges. Rows without a conversation are left out. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.frames import written

#: Turns of a conversation that are repaired as one chunk.
CHUNK = 8192
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: Costs from each state to a sound end, without any turns left.
END = (0, 2 * INSERT, INSERT, 0)
#: The state after an inserted or reroled turn, and the role it gets.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_BLANKS = " \t\n\v\f\r"


def _kept(state: int, initial: str) -> int | None:
    """The state after a kept turn; None if its role doesn't fit there."""
    if initial == "e":  # an empty role has no initial
        return state
    if initial == "s":
        return SYSTEM if state == START else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


@lru_cache(maxsize=None)
def _options(turn: str, state: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a turn in alphabetical order: letter, cost and next state.

    ``turn`` is the role's initial, upper case if the text is cut off, or ``x`` if it has to go.
    """
    out = [("D", DELETE, state)]
    if turn != "x":
        extra = CUT_OFF if turn.isupper() else 0
        kept = _kept(state, turn.lower())
        out += [("K", extra, kept)] if kept is not None else []
        out.append(("R", REROLE + extra, _NEXT[state]))
    return tuple(out)


@lru_cache(maxsize=100_000)
def _before(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs before a turn, less their least, from those after it; and that least."""
    costs = [min(cost + after[to] for _, cost, to in _options(turn, s)) for s in range(4)]
    for _ in range(2):  # at most two turns are inserted in one place
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=100_000)
def _edits(turn: str, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The cheapest edits from ``state`` up to and with a turn: letters, cost and next state."""
    before, least = _before(turn, after)
    letters, cost = "", 0
    while True:
        left = before[state] + least
        for letter, price, to in _options(turn, state):
            if letter > "I" and INSERT + before[_NEXT[state]] == before[state]:
                break
            if price + after[to] == left:
                return letters + letter, cost + price, to
        letters, cost, state = letters + "I", cost + INSERT, _NEXT[state]


def costs_before(turns: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a chunk of turns, up to a constant, from those after it."""
    for turn in reversed(turns):
        after = _before(turn, after)[0]
    return after


def corrected(turns: str, before: tuple[int, ...], guess: tuple[int, ...],
              after: tuple[int, ...]) -> tuple[int, ...]:
    """``costs_before`` for ``after``, when that for ``guess`` is known to be ``before``."""
    for turn in reversed(turns):
        if guess == after:
            return before
        guess, after = _before(turn, guess)[0], _before(turn, after)[0]
    return after


def trace(turns: str, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The cheapest edits of a chunk that starts in ``state``: letters, cost and last state."""
    vectors = [after]
    for turn in reversed(turns[1:]):
        vectors.append(_before(turn, vectors[-1])[0])
    letters, total = [], 0
    for turn, vector in zip(turns, reversed(vectors), strict=True):
        new, cost, state = _edits(turn, vector, state)
        letters.append(new)
        total += cost
    return "".join(letters), total, state


def _text_key() -> Column:
    return F.md5(F.col("text").cast("binary"))


def filled(rows: DataFrame) -> DataFrame:
    """The columns used here, with one blank for a null role or text."""
    return rows.where("conv_id is not null").select("conv_id", F.col("turn").cast("long"),
                       *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])


def coded_turns(rows: DataFrame) -> DataFrame:
    """Turns in order with their codes and faults: ``conv_id, place, code, fault``.

    ``place`` grows with the order. ``fault`` is ``b`` blank, ``d`` seen before with the same role,
    ``t`` cut off, or ``-``.
    """
    last = F.substring(F.rtrim("text", F.lit(_BLANKS)), -1, 1)
    initial = F.substring("role", 1, 1)
    code = F.when(initial == "", "e").when(initial.isin("s", "u", "a"), initial).otherwise("o")
    seen = written(
        rows.select("conv_id", "turn", "role", _text_key().alias("key"), code.alias("code"), last.alias("last"))
        .repartitionByRange("conv_id", F.asc_nulls_first("turn"), "role", "key")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "key")
        .select("conv_id", "code", "last", F.xxhash64("role").alias("role_key"), "key",
                F.monotonically_increasing_id().alias("place")), "turns")
    first = (seen.where("last != ''").groupBy("conv_id", "role_key", "key").agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("is_first")))
    fault = (F.when(F.col("last") == "", "b").when(F.col("is_first").isNull(), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    return (seen.join(first, "place", "left").withColumn("fault", fault)
            .select("conv_id", "place", "fault",
                    F.when(F.col("fault").isin("b", "d"), "x").when(F.col("fault") == "t", F.upper("code"))
                    .otherwise(F.col("code")).alias("code")))


def _chunks(turns: DataFrame) -> DataFrame:
    """Chunks of consecutive turns: ``conv_id, chunk, codes, faults, next``; ``next`` is null for the last."""
    def joined(name: str) -> Column:
        return F.array_join(F.transform("turns", lambda t: t[name]), "").alias(name + "s")

    grouped = (turns.groupBy("conv_id", F.floor(F.col("place") / CHUNK).alias("chunk"))
               .agg(F.array_sort(F.collect_list(F.struct("place", "code", "fault"))).alias("turns"))
               .select("conv_id", "chunk", joined("code"), joined("fault")))
    following = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk"))
    chunks = written(grouped, "chunks")
    order = chunks.select("conv_id", "chunk", following.alias("next"))
    return written(chunks.join(order, ["conv_id", "chunk"]), "ordered-chunks")


def _per_row(df: DataFrame, names: dict[str, str], compute: Callable) -> DataFrame:
    """Add columns (name: type) that ``compute`` returns for each row."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [compute(r) for r in frame.itertuples(index=False)]
            yield pd.concat([frame.drop(columns=[n for n in names if n in frame]),
                             pd.DataFrame(rows, columns=list(names))], axis=1)

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in names]
    return df.mapInPandas(run, ", ".join(kept + [f"{n} {t}" for n, t in names.items()]))


def _with_costs(chunks: DataFrame) -> DataFrame:
    """Add the costs ``after`` each chunk, by speculation and fix-up passes."""
    vectors = {"before": "array<int>", "after": "array<int>"}
    done = written(_per_row(chunks, vectors, lambda r: (costs_before(r.codes, END), END)), "costs")
    while True:
        real = done.select("conv_id", F.col("chunk").alias("next"), F.col("before").alias("real"))
        wrong = done.join(real, ["conv_id", "next"]).where("real != after")
        fixed = written(_per_row(wrong, vectors, lambda r: (
            corrected(r.codes, tuple(r.before), tuple(r.after), tuple(r.real)), tuple(r.real))), "corrected")
        if fixed.isEmpty():
            return done
        done = written(done.join(fixed, ["conv_id", "chunk"], "left_anti")
                       .unionByName(fixed.drop("real")), "costs")


def _first_states(chunks: DataFrame) -> DataFrame:
    """The state in which each chunk of a longer conversation starts: ``conv_id, chunk, state``."""
    exits = _per_row(chunks, {"exits": "array<int>"},
                     lambda r: ([trace(r.codes, tuple(r.after), s)[2] for s in range(4)],))

    def follow(found: pd.DataFrame) -> pd.DataFrame:
        found, state, states = found.sort_values("chunk"), START, []
        for to in found["exits"]:
            states.append(state)
            state = to[state]
        return found[["conv_id", "chunk"]].assign(state=states)

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return (exits.select("conv_id", "chunk", "exits").groupBy("conv_id")
            .applyInPandas(follow, f"conv_id {kind}, chunk long, state int"))


def least_edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits of ``coded_turns``: ``conv_id, chunk, faults, edits, cost``.

    ``edits`` has the initials of all edits of a chunk in order, inserted turns included.
    """
    chunks = _with_costs(_chunks(turns))
    later = chunks.where("next is not null").select("conv_id").distinct()
    states = _first_states(chunks.join(later, "conv_id", "left_semi"))

    def finish(r):
        edits, cost, state = trace(r.codes, tuple(r.after), int(r.state))
        missing = END[state] // INSERT if pd.isna(r.next) else 0
        return edits + "I" * missing, cost + INSERT * missing

    started = (chunks.join(states, ["conv_id", "chunk"], "left")
               .withColumn("state", F.coalesce("state", F.lit(START))))
    return (_per_row(started, {"edits": "string", "cost": "long"}, finish)
            .select("conv_id", "chunk", "faults", "edits", "cost"))


def _replayed(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Replay edits over the turns that follow them in a sorted stream.

    Yields ``(row, edit, role)`` for each edit, ``row`` being None for an inserted turn and
    ``role`` None for a deleted one, and ``(header, None, None)`` where a conversation starts.
    """
    conv, edits, at, state = None, "", 0, START

    def inserted():
        nonlocal at, state
        while at < len(edits) and edits[at] == "I":
            at, state = at + 1, _NEXT[state]
            yield None, "I", _ROLE[state]

    for frame in frames:
        for row in frame.itertuples(index=False):
            if isinstance(row.edits, str):
                yield from inserted()
                conv, edits, at, state = row.conv_id, row.edits, 0, START
                yield row, None, None
                continue
            yield from inserted()
            edit, role = edits[at], None
            at += 1
            if edit == "K":
                role, state = row.role, _kept(state, row.role[:1] or "e")
            elif edit == "R":
                state = _NEXT[state]
                role = _ROLE[state]
            yield row, edit, role
    yield from inserted()


def _stream(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's edits and then its turns in order, one conversation after the other."""
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "faults", "edits")))
    heads = (edits.groupBy("conv_id").agg(in_order.alias("c"), F.sum("cost").alias("cost"))
             .select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                     F.lit("").alias("text"), F.lit("").alias("key"),
                     *[F.array_join(F.col(f"c.{n}"), "").alias(n) for n in ("faults", "edits")], "cost"))
    turns = rows.select("conv_id", "turn", "role", "text", _text_key().alias("key"),
                        *[F.lit(None).cast(t).alias(n) for n, t in
                          (("faults", "string"), ("edits", "string"), ("cost", "long"))])
    return (heads.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("edits").isNull(), F.asc_nulls_first("turn"), "role", "key"))


def repair(rows: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text, edit``; deleted turns are left out.

    ``rows`` have ``conv_id, turn, role, text``. Inserted turns have an empty text.
    """
    rows = filled(rows)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(frames):
        conv, place, out = None, 0, []
        for row, edit, role in _replayed(frames):
            if edit is None:
                conv, place = row.conv_id, 0
            elif role is not None:
                out.append((conv, place, role, row.text if row else "", edit))
                place += 1
            if len(out) >= 10_000:
                yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])
                out = []
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text", "edit"])

    return _stream(rows, least_edits(coded_turns(rows))).mapInPandas(
        run, f"conv_id {kind}, place long, role string, text string, edit string")


AUDIT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "repaired_sha256 string")


def audit(rows: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest edits and the checksum of what they lead to.

    ``gaps`` counts missing turn numbers between the first and the last, ``illegal`` neighbouring
    turns whose roles can't follow each other, ``repaired_sha256`` is that of the repaired
    ``role:text`` lines.
    """
    rows = filled(rows)
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id"] + [c.split()[0] for c in AUDIT.split(", ")]

    def run(frames):
        head, out = None, []

        def finished():
            faults = head.faults
            return (head.conv_id, last - first + 1 - turns if turns else 0, faults.count("b"), faults.count("d"),
                    faults.count("t"), illegal, int(head.cost), head.edits, sha.hexdigest())

        for row, edit, role in _replayed(frames):
            if edit is None:
                if head is not None:
                    out.append(finished())
                head, sha, first, last, turns, illegal, before, lines = row, hashlib.sha256(), 0, None, 0, 0, None, 0
                if len(out) >= 10_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
                continue
            if row is not None:
                if not pd.isna(row.turn) and row.turn != last:
                    first, last, turns = (int(row.turn) if last is None else first), int(row.turn), turns + 1
                initial = row.role[:1]
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
            if role is not None:
                sha.update((("\n" if lines else "") + f"{role}:{row.text if row else ''}").encode())
                lines += 1
        if head is not None:
            out.append(finished())
        yield pd.DataFrame(out, columns=names)

    return _stream(rows, least_edits(coded_turns(rows))).mapInPandas(run, f"conv_id {kind}, {AUDIT}")
