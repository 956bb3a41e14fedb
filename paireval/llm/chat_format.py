"""Chat conversations as training text: checked turn order, and segments that say what is learnt.

A template declares how a turn is written, whose texts count in the loss, and which
role may speak after which. The latter is a finite-state machine: its
states are the start and the role that spoke last, and a conversation may end in some of them.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "(start)"
TURNS_PER_BLOCK = 1000


class Piece(NamedTuple):
    """Part of a written turn; `{role}` and `{text}` stand for the turn's own."""

    text: str
    learnt: bool = False  # counts in the loss if the role's texts do


class Template(NamedTuple):
    """How turns are written and ordered. Control strings start with `<|`."""

    turn: tuple[Piece, ...]
    learnt_roles: tuple[str, ...]
    speaks_after: dict[str, tuple[str, ...]]
    ends_after: tuple[str, ...]


CHAT_MARKUP = Template(
    turn=(Piece("<|im_start|>{role}\n"), Piece("{text}", learnt=True), Piece("<|im_end|>\n")),
    learnt_roles=("assistant",),
    speaks_after={
        "system": (START,),
        "user": (START, "system", "assistant"),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    ends_after=("assistant",),
)


def escape(text: Column) -> Column:
    r"""`text` without any `<|`: each `<|`, `<\|`, `<\\|` ... gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_order_problems(conversations: DataFrame, template: Template = CHAT_MARKUP) -> DataFrame:
    """Turns at which the template's machine has no move, and last turns after which it may not end.

    Rows (conv_id, turn, role, previous, problem), `problem` being 'misplaced' or 'unfinished'. After a
    misplaced turn the machine goes on from that turn's role. Turns are ordered by number, then role;
    turns without a number come first, and an unknown or missing role is always misplaced. Only ids, numbers and
    roles are shuffled, and long conversations in blocks of turns: each block also gets the last turn before it.
    """
    turns = conversations.select(
        "conv_id",
        F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.lit(True).alias("own"),
    )
    lasts = turns.groupBy("conv_id", "block").agg(F.max(F.struct("turn", "role")).alias("last"))
    lasts = lasts.withColumn("next", F.lead(F.struct("block")).over(Window.partitionBy("conv_id").orderBy("block")))
    carried = lasts.where("next is not null").select("conv_id", "next.block", "last.*", F.lit(False).alias("own"))
    in_order = Window.partitionBy("conv_id", "block").orderBy("own", "turn", "role")
    followed = turns.unionByName(carried).withColumn("previous", F.coalesce(F.lag("role").over(in_order), F.lit(START)))
    allowed = F.lit(False)
    for role, before in template.speaks_after.items():
        allowed |= (F.col("role") == role) & F.col("previous").isin(*before)
    misplaced = followed.where(F.col("own") & ~allowed).select("conv_id", "turn", "role", "previous", F.lit("misplaced").alias("problem"))
    unfinished = lasts.where(F.col("next").isNull() & ~F.col("last.role").isin(*template.ends_after))
    return misplaced.unionByName(
        unfinished.select("conv_id", "last.*", F.lit(None).cast("string").alias("previous"), F.lit("unfinished").alias("problem"))
    )


def format_turns(conversations: DataFrame, template: Template = CHAT_MARKUP) -> DataFrame:
    """Each turn as segments: rows (conv_id, turn, segments), segments being an array of (text, learnt).

    A conversation's training text is the segments of its turns in order, and its loss mask
    covers the learnt ones. Texts are escaped, so that nothing a speaker says reads as a control string;
    roles are URL-encoded. A null text or role counts as empty. Every turn is
    written, misplaced ones too; rows aren't shuffled.
    """
    role = F.coalesce("role", F.lit(""))
    fields = {"{role}": F.url_encode(role), "{text}": escape(F.coalesce("text", F.lit("")))}
    segments = [
        F.struct(
            F.concat(*[fields.get(bit, F.lit(bit)) for bit in re.split(r"(\{role\}|\{text\})", piece.text) if bit]).alias("text"),
            (F.lit(piece.learnt) & role.isin(*template.learnt_roles)).alias("learnt"),
        )
        for piece in template.turn
    ]
    return conversations.select("conv_id", "turn", F.array(*segments).alias("segments"))


def read_turns(formatted: DataFrame, template: Template = CHAT_MARKUP) -> DataFrame:
    """Roles and texts read back from the segments of `format_turns`.

    Rows (conv_id, turn, role, text, learnt, formatted_chars): `learnt` is the text under the loss mask.
    """
    written = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    pattern = "".join(re.sub(r"([^\w\s{}])", r"\\\1", piece.text) for piece in template.turn)
    pattern = "(?s)^" + pattern.replace("{role}", "(?<role>[^<|]*?)").replace("{text}", "(?<text>.*)") + "$"
    groups = re.findall(r"\?<(role|text)>", pattern)
    field = lambda name: F.regexp_extract("written", pattern, groups.index(name) + 1)
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["learnt"]), lambda s: s["text"]), "")
    return formatted.select("conv_id", "turn", written.alias("written"), unescape(learnt).alias("learnt")).select(
        "conv_id",
        "turn",
        F.url_decode(field("role")).alias("role"),
        unescape(field("text")).alias("text"),
        "learnt",
        F.char_length("written").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns, digests and sizes of each conversation that `read_turns` gives.

    Turns are taken in the order of number, role and text. Texts pass one by one, so a conversation of any
    length takes little memory. A null conv_id counts as one conversation.
    """
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def run(batches):
        current, state = None, None

        def finished(rows):
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        result = lambda: (current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])
        for batch in batches:
            done = []
            for conv_id, role, text, learnt, chars in zip(*(batch.column(c).to_pylist() for c in columns)):
                if state is None or conv_id != current:
                    if state:
                        done.append(result())
                    current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += chars
            yield finished(done)
        if state:
            yield finished([result()])

    columns = ["conv_id", "role", "text", "learnt", "formatted_chars"]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(*columns).mapInArrow(run, schema)


def round_trip(conversations: DataFrame, template: Template = CHAT_MARKUP) -> DataFrame:
    """Formats all conversations, reads them back, and gives `conversation_digests` with each one's `turn_problems`."""
    digests = conversation_digests(read_turns(format_turns(conversations, template), template))
    problems = turn_order_problems(conversations, template).groupBy(F.col("conv_id").alias("id")).agg(F.count("*").alias("n"))
    joined = digests.join(problems, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.select(*digests.columns, F.coalesce("n", F.lit(0)).alias("turn_problems"))
