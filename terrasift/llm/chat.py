r"""Chat conversations as training text, checked by parsing it back.

A turn is written as `<|im_start|>role\ntext<|im_end|>\n`. Every turn is parsed again with a
deterministic parser that takes every unescaped control string for a mark of the template;
if the turn doesn't come back as it was, conflicting places are escaped with a backslash, and
the result is checked once more. So a formatted text holds one mark of each kind per turn,
whatever its texts say. Texts without control strings stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.batches import slices

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
#: No role or text runs over a control string.
_PLAIN = r"[^<{0}]*+(?:<(?!\|im_(?:start|end)\|>)[^<{0}]*+)*+"
_TURN = re.compile(rf"<\|im_start\|>({_PLAIN.format(r'\n')})\n({_PLAIN.format('')})<\|im_end\|>\n")


class Turn(NamedTuple):
    role: str
    text: str
    #: Where the text lies, still escaped, in the parsed string.
    start: int
    end: int


def escape(text: str) -> str:
    r"""Part `<` from `|` by one more backslash: `<|` becomes `<\|`, `<\|` becomes `<\\|`."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    r"""Like `escape`, and on one line: `\` becomes `\\`, a line end `\n`."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; anything outside the grammar is an error."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        turns.append(Turn(unescape_role(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def _recovers(formatted: str, role: str, text: str) -> bool:
    try:
        return [(t.role, t.text) for t in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn, escaped only as far as parsing it back requires."""
    for own_role, own_text in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        formatted = f"{START}{own_role}\n{own_text}{END}\n"
        if _recovers(formatted, role, text):
            return formatted
    raise AssertionError("escaped turns parse back")


def format_turns(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turn_no, formatted, loss_start, loss_end), a row per turn.

    A conversation's text is its rows' `formatted` in the order of `turn_no` (from 0), with
    nothing between. Loss spans count code points inside the row's string and cover the
    trained role's texts, escaped; they are null for other turns. Null roles and texts
    are empty; turns with one number follow by role and text; repeated rows are repeated
    turns; null IDs form one conversation.
    """
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(order).alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, n = object(), 0
        for part in slices(batches, "text"):
            found = []
            for conv_id, own_role, own_text in zip(*[part.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                last, n = conv_id, n + 1 if conv_id == last else 0
                formatted = render(own_role, own_text)
                [turn] = parse(formatted)
                trained = turn.role == TRAINED_ROLE
                found.append((n, formatted, turn.start if trained else None, turn.end if trained else None))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *columns], ["conv_id", "turn_no", "formatted", "loss_start", "loss_end"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"conv_id {kind}, turn_no long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: what parsing its formatted text gives back.

    n_turns, turns_sha256 (role, line end, text, line end per turn), loss_chars and
    loss_sha256 (all text under the loss spans, unescaped), formatted_chars. Turns stream
    through digests, so a conversation may have any number of them.
    """
    dealt = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn_no")
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None

        def closed(rows: list) -> pa.RecordBatch:
            rows = [(r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]) for r in rows]
            kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for part in batches:
            kind, done = part.column("conv_id").type, []
            for conv_id, text, start, end in zip(*[part.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")]):
                if now is None or now[0] != conv_id:
                    done += [now] if now else []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for turn in parse(text):
                    now[1] += 1
                    now[2].update(f"{turn.role}\n{turn.text}\n".encode())
                if start is not None:
                    trained = unescape(text[start:end])
                    now[3] += len(trained)
                    now[4].update(trained.encode())
                now[5] += len(text)
            if done:
                yield closed(done)
        if now:
            yield closed([now])

    kind_name = formatted.schema["conv_id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"conv_id {kind_name}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
