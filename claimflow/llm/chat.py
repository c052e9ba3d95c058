"""Chat turns as training text, with a loss mask, and back.

A turn is written as

    <turn>
    role
    </role>
    text
    </turn>

and a conversation is its turns in order. A deterministic parser reads this back:
it looks for the three markers, and takes one backslash off any marker that has
some in front, which then is content. Each turn is written plainly first and
parsed; where that doesn't give back exactly the role and text that went in, every
marker in the content (with the backslashes before it) gets another backslash, and
the turn is parsed again. So ordinary text is left as it is.

Turns are written one by one, so a conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"\\*(?:<turn>|</role>|</turn>)")
#: The role whose text the model learns to write.
LEARNED_ROLE = "assistant"
DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_turns(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and where the text stands, of each turn; None if this isn't a row of whole turns."""
    turns, wanted, at, parts = [], "<turn>", 0, []
    for found in MARKER.finditer(formatted):
        if found[0].startswith("\\"):
            continue
        if found[0] != wanted or wanted == "<turn>" and found.start() != at:
            return None
        if wanted != "<turn>":
            content = formatted[at : found.start()]
            if len(content) < 2 or content[0] != "\n" or content[-1] != "\n":
                return None
            parts.append((at + 1, found.start() - 1))
        at = found.end()
        if wanted == "</turn>":
            role, text = (unescape(formatted[i:j]) for i, j in parts)
            turns.append((role, text, *parts[1]))
            parts = []
            if formatted[at : at + 1] != "\n":
                return None
            at += 1
        wanted = {"<turn>": "</role>", "</role>": "</turn>", "</turn>": "<turn>"}[wanted]
    return turns if wanted == "<turn>" and at == len(formatted) else None


def write_turn(role: str, text: str) -> str:
    """One turn, with markers in its content escaped if it can't be read back otherwise."""
    plain = f"<turn>\n{role}\n</role>\n{text}\n</turn>\n"
    if "<turn>" not in role + text and "</" not in role + text:
        return plain
    read = read_turns(plain)
    if read is not None and [turn[:2] for turn in read] == [(role, text)]:
        return plain
    role, text = (MARKER.sub(lambda m: "\\" + m[0], part) for part in (role, text))
    return f"<turn>\n{role}\n</role>\n{text}\n</turn>\n"


def format_turns(turns: DataFrame) -> DataFrame:
    """`turns` (``conv_id, turn, role, text``) with ``formatted``, ``loss_start`` and ``loss_end``.

    The loss span is where the assistant's text stands in ``formatted``, in code
    points from 0, end exclusive; other roles have none. Null roles and texts count
    as empty.
    """

    @F.arrow_udf("formatted string, loss_start int, loss_end int")
    def write(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for roles, texts in batches:
            rows = []
            for role, text in zip(roles.to_pylist(), texts.to_pylist()):
                formatted = write_turn(role or "", text or "")
                _, _, start, end = read_turns(formatted)[0]
                learned = role == LEARNED_ROLE
                rows.append({"formatted": formatted, "loss_start": start if learned else None, "loss_end": end if learned else None})
            yield pa.array(rows, pa.struct([("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())]))

    written = turns.withColumn("formatted", write("role", "text"))
    return written.withColumns({name: F.col("formatted")[name] for name in ("loss_start", "loss_end", "formatted")})


def unescape(content: str) -> str:
    return MARKER.sub(lambda m: m[0].removeprefix("\\"), content)


class Reading:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def read(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for role, text, _, _ in read_turns(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if loss_start is not None:
            learned = unescape(formatted[loss_start:loss_end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def result(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted text says when it is read back.

    Number of turns, a digest of all roles and texts, and length and digest of the
    text under the loss mask. Turns go by ``turn`` (null first), then by their
    formatted text; each row counts. Rows stream by in order, so a conversation
    is never held as a whole.
    """

    names, kinds = zip(*((name, {"bigint": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, DIGESTS.split(","))))

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([one[i] for one in done], kind) for i, kind in enumerate(kinds)], list(names))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Reading | None = None
        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch[name].to_pylist() for name in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if now is None or now.conv_id != conv:
                    done += [now.result()] if now else []
                    now = Reading(conv)
                now.read(text, start, end)
            yield table(done)
        if now:
            yield table([now.result()])

    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, DIGESTS)
