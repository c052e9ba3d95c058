"""Repair of chats whose turns were lost, doubled, cut off or given the wrong role.

A sound chat is an optional system turn, then user and assistant in turn, ending
with the assistant; a chat without turns is sound too. Repair looks for the
cheapest edits that lead there:

| Edit | Cost |
| --- | --- |
| K, keep a turn | 0 |
| R, give it the role user or assistant | 3 |
| D, delete it; blank and repeated turns must go | 4 |
| I, insert an empty user or assistant turn | 3 |

A turn that is cut off costs 3 more if it stays. Of equally cheap ways, the one
whose letters sort first is taken.

**Alignment.** For a given number of turns there is one sound chat that starts at a
given point of the pattern. The turns are aligned to the one of each length by
dynamic programming over both (Wagner and Fischer). The cheapest result so far
bounds how far the two may drift apart (Ukkonen), which leaves a narrow band of
the table, and rules out most lengths. The letters read back from the tables
decide between equal costs.

**Long chats.** Turns are aligned in blocks, for each point of the pattern at which a
block may start and end, and the cheapest chain of blocks is taken. Insertions go
in front of a turn, or at the end of the chat, so each way belongs to one chain.
While a chat is aligned, each turn is one letter; its text stays in the table.

Turns go by ``turn`` (null first), then role and text; each row counts. A null role
or text is unlike any other role and text, has no initial, and is blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.common import joined_digests, stored

SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
NEVER = 10**9
#: Turns aligned at once.
BLOCK = 32
#: Points of the pattern: nothing yet; only a system turn; a user turn is next, and the chat may end; an assistant turn is next.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What ends a chat at each point, with its cost.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (0, ""), ASSISTANT: (INSERT, "I")}
EDITS = "conv_id bigint, step bigint, at bigint, edit string, new_role string"


def drift(turns: int) -> int:
    """The least cost of having so many turns too many (or, if negative, too few)."""
    return turns * DELETE if turns > 0 else -turns * INSERT


@lru_cache
def stay(turn: str, role: str) -> tuple[int, str]:
    """Cost and letter of leaving a turn in the place of `role`."""
    cut_off = 0 if turn in "sua?" else CUT_OFF
    if turn == "x" or turn.lower() != role and role == "s":
        return NEVER, ""
    return (cut_off, "K") if turn.lower() == role else (cut_off + RENAME, "R")


def alignment(turns: str, roles: str, limit: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest way from `turns` to `roles`, unless it costs more than `limit`.

    Nothing is inserted after the last turn.
    """
    n, m = len(turns), len(roles)
    band = [ahead for ahead in range(-m, n + 1) if drift(ahead) + drift(n - m - ahead) <= limit]
    rest = [[NEVER] * (m + 2) for _ in range(n + 1)]
    rest[n][m] = 0
    for i in range(n - 1, -1, -1):
        row, below = rest[i], rest[i + 1]
        for j in range(min(m, i - band[0]), max(0, i - band[-1]) - 1, -1):
            kept = stay(turns[i], roles[j])[0] + below[j + 1] if j < m else NEVER
            row[j] = min(below[j] + DELETE, row[j + 1] + (INSERT if roles[j : j + 1] in ROLES else NEVER), kept)
    if rest[0][0] > min(limit, NEVER - 1):
        return None
    i = j = 0
    letters = ""
    while i < n:
        left = rest[i][j]
        if left == rest[i + 1][j] + DELETE:
            letters, i = letters + "D", i + 1
        elif j < m and roles[j] in ROLES and left == rest[i][j + 1] + INSERT:
            letters, j = letters + "I", j + 1
        else:
            letters, i, j = letters + stay(turns[i], roles[j])[1], i + 1, j + 1
    return rest[0][0], letters


def patterns(start: int, length: int) -> Iterator[tuple[str, int]]:
    """The roles of so many turns from a point of the pattern on, and the point where they end."""
    if not length:
        yield "", start
        return
    first = "a" if start == ASSISTANT else "u"
    roles = (("ua" if first == "u" else "au") * length)[:length]
    yield roles, ASSISTANT if roles[-1] == "u" else USER
    if start == START:
        roles = "s" + roles[:-1]
        yield roles, {"s": SYSTEM, "u": ASSISTANT, "a": USER}[roles[-1]]


@lru_cache(1 << 16)
def block_edits(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """Cost and letters of the best edits of one block, for each point where it may end."""
    best: dict[int, tuple[int, str]] = {}
    n = len(turns)
    for length in sorted(range(2 * n + 1), key=lambda length: drift(n - length)):
        for roles, end in patterns(start, length):
            limit = best[end][0] if end in best else NEVER
            if drift(n - length) <= limit and (found := alignment(turns, roles, limit)):
                best[end] = min(found, best.get(end, found))
    return best


def cheapest_edits(turns: str) -> str:
    """Letters of the best edits of a whole chat, given a letter for each turn."""
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    ahead = {point: (cost, letters, None) for point, (cost, letters) in ENDINGS.items()}
    chain = [ahead]
    for i, block in reversed(list(enumerate(blocks))):
        ahead = {
            start: min((cost + ahead[end][0], letters, end) for end, (cost, letters) in block_edits(block, start).items())
            for start in (ENDINGS if i else [START])
        }
        chain.append(ahead)
    point, edits = START, []
    while chain:
        _, letters, point = chain.pop()[point]
        edits.append(letters)
    return "".join(edits)


def edit_rows(conv_id: int | None, turns: str) -> Iterator[tuple]:
    """One row of EDITS for each edit of a chat."""
    edits = cheapest_edits(turns)
    left = len(edits) - edits.count("D")
    at = 0
    for step, edit in enumerate(edits):
        at += edit != "I"
        # Counted from its end, a sound chat has assistant, user, assistant and so on.
        role = ("assistant" if left % 2 else "user") if edit in "RI" else None
        left -= edit != "D"
        yield conv_id, step, None if edit == "I" else at, edit, role


def turn_faults(turns: DataFrame) -> DataFrame:
    """`turns` (``conv_id, turn, role, text``) by position ``at``, with the first ``fault`` of each.

    Faults are blank, duplicate (role and text came before) and truncated (the last
    character isn't one of ``.!?``). ``follows_wrongly`` marks a turn whose role can't
    follow the one before, ``new_turn`` the first row of each turn number.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    # One shuffle by chat serves both windows.
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .withColumn("seen", F.row_number().over(same) > 1)
        .select(
            "*",
            F.row_number().over(order).cast("bigint").alias("at"),
            (~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")).alias("follows_wrongly"),
            F.coalesce(F.col("turn") != F.lag("turn").over(order), F.col("turn").isNotNull()).alias("new_turn"),
            F.when(said == "", "blank")
            .when(F.col("seen"), "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
            .alias("fault"),
        )
        .drop("seen")
    )


def letter(fault: Column, role: Column) -> Column:
    """A turn as one letter: its initial, in upper case if cut off; ``x`` if it must go."""
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial)
    return (
        F.when(fault.isin("blank", "duplicate"), "x")
        .when(fault == "truncated", F.coalesce(F.upper(known), F.lit("!")))
        .otherwise(F.coalesce(known, F.lit("?")))
    )


def repair_turns(faults: DataFrame) -> DataFrame:
    """The edits of each chat in order of ``step``, each with the turn that it leaves or deletes.

    `faults` comes from `turn_faults`, stored. Without the rows where ``edit`` is D,
    the result is the repaired chats (``conv_id, step, role, text``).
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["conv_id", "step", "at", "edit", "new_role"])

        held: list[str] = []
        now = None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, turn in zip(batch["conv_id"].to_pylist(), batch["letter"].to_pylist()):
                if held and conv_id != now:
                    done += edit_rows(now, "".join(held))
                    held = []
                now = conv_id
                held.append(turn)
            yield table(done)
        if held:
            yield table(list(edit_rows(now, "".join(held))))

    letters = faults.select("conv_id", "at", letter(F.col("fault"), F.col("role")).alias("letter"))
    edits = letters.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(plan, EDITS)
    turns = faults.select(F.col("conv_id").alias("of"), F.col("at").alias("place"), "turn", "role", "text", "fault")
    return edits.join(turns, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("at") == F.col("place")), "left").select(
        "conv_id",
        "step",
        "edit",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        "fault",
    )


def repair_report(turns: DataFrame) -> DataFrame:
    """Per chat, its faults, the cost and letters of its repair, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` roles that can't follow the one
    before. The digest is SHA-256 of ``role:text`` of each turn, joined by newlines.
    """
    faults = stored(turn_faults(turns), "turn-faults")
    repaired = stored(repair_turns(faults), "repaired-turns")

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, True))

    found = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).cast("bigint").alias("gaps"),
        *(count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        count(F.col("follows_wrongly")).alias("illegal"),
    )
    edit = F.col("edit")
    price = F.when(edit == "D", DELETE).when(edit == "I", INSERT).when(edit == "R", RENAME).otherwise(0)
    price += F.when((edit != "D") & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0)
    audits = repaired.groupBy("conv_id").agg(
        F.sum(price).cast("bigint").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("step", "edit"))), lambda one: one["edit"]), "").alias("audit"),
    )
    written = repaired.where("edit <> 'D'").withColumn("line", F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))
    digests = joined_digests(written, "conv_id", "step", "line", "\n").withColumnRenamed("sha256", "repaired_sha256")
    key = F.struct("conv_id")  # a struct is never null, so chats without an id are joined too
    found, audits, digests = (df.withColumn("key", key).drop(*drop) for df, drop in ((found, []), (audits, ["conv_id"]), (digests, ["conv_id"])))
    return found.join(audits, "key").join(digests, "key", "left").select(
        *(c for c in found.columns if c != "key"), "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
