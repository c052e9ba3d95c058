"""Chat repair against a search over every way to edit a chat. All chats are made up for the tests."""

import hashlib
import random
from functools import lru_cache

from claimflow.llm import turn_repair
from tests.conftest import spark


def best_edits(turns: str) -> tuple[int, str]:
    """Cheapest edits of a chat by trying all of them, one turn after another."""
    moves = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def search(i: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []
        for role in "sua":
            after = moves.get((last, role))
            if after and role != "s" and inserted < 3:
                cost, letters = search(i, after, inserted + 1)
                options.append((cost + 3, "I" + letters))
            if after and i < len(turns) and turns[i] != "x" and (role != "s" or turns[i] in "sS"):
                cost, letters = search(i + 1, after, 0)
                kept = turns[i].lower() == role
                options.append((cost + 3 * (not kept) + 3 * (turns[i] in "SUA!"), ("K" if kept else "R") + letters))
        if i < len(turns):
            cost, letters = search(i + 1, last, 0 if inserted < 3 else inserted)
            options.append((cost + 4, "D" + letters))
        return min(options, default=(10**9, ""))

    return search(0, "", 0)


def test_edits_are_the_cheapest(monkeypatch):
    rng = random.Random(2)
    chats = ["", "s", "a", "x", "su", "ua", "sua?", "UUUU"] + ["".join(rng.choices("ssuuuuaaaaSUA!?x", k=rng.randint(1, 11))) for _ in range(1500)]
    for block in (32, 3, 1):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        for chat in chats:
            assert turn_repair.cheapest_edits(chat) == best_edits(chat)[1], chat


def test_long_chats():
    rng = random.Random(4)
    chat = "".join(rng.choices("uaUAx", (40, 40, 5, 5, 3), k=150))
    assert turn_repair.cheapest_edits(chat) == best_edits(chat)[1]
    assert turn_repair.cheapest_edits("ua" * 20_000 + "u") == "K" * 40_001 + "I"


def report(rows: list[tuple]) -> tuple:
    """The report of one chat, row by row."""
    rows = sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))
    seen, letters, faults = set(), "", []
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        letter = (role or "")[:1] if (role or "")[:1] in set("sua") else "?"
        letters += {"blank": "x", "duplicate": "x", "truncated": "!" if letter == "?" else letter.upper()}.get(fault, letter)
        faults.append(fault)
    cost, audit = best_edits(letters)
    size, left, lines = len(audit) - audit.count("D"), iter(rows), []
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else (None, "")
        if edit != "D":
            role = role if edit == "K" else ("user", "assistant")[(size - len(lines)) % 2]
            lines.append(f"{role or ''}:{text or ''}")
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_reports(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Well", "So? \n", " ", "", None, "é…", "x" * 50_000 + "."]
    rows = [
        (chat, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]), rng.choice(texts), "extra")
        for chat in (None, 1, 2, 3, 4, 5, 6)
        for _ in range(rng.randint(1, 9))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    found = {row["conv_id"]: tuple(row)[1:] for row in turn_repair.repair_report(turns).collect()}
    assert found == {chat: report([row[1:4] for row in rows if row[0] == chat]) for chat in {row[0] for row in rows}}
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
