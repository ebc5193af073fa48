"""Format conversations for training, in built-in functions alone.

A template declares the markers around a turn, whose text is learned from, and a finite-state
machine whose states are the roles. The machine's state before a turn is the role of the turn before
it, so a conversation of any length is checked in independent slices.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    lag,
    length,
    lit,
    max_by,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from adtally.llm.joins import text_or_empty

TURNS_PER_SLICE = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """A turn reads ``turn_start``, role, ``role_end``, text, ``turn_end``, ``after_turn``.

    A conversation may open with one of ``first_roles``, go on by ``next_roles`` and close with one
    of ``last_roles``. The texts of ``loss_roles`` carry loss, and with ``loss_on_turn_end`` so does
    the marker after them. Inside texts and roles, ``escape`` and a digit stand for a marker.
    """

    turn_start: str
    turn_end: str
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    loss_roles: tuple[str, ...]
    loss_on_turn_end: bool = False
    role_end: str = "\n"
    after_turn: str = "\n"
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        markers = (self.turn_start, self.turn_end, self.role_end)
        if len(self.escape) != 1 or self.escape.isdigit():
            raise ValueError("The escape must be one character other than a digit")
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "A marker must not be empty, start with a digit or hold the escape"
            )
        endings = [marker[cut:] for marker in markers for cut in range(1, len(marker))]
        if any(marker.startswith(ending) for marker in markers for ending in endings):
            raise ValueError("Markers must not overlap, or a text could complete one")

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """``text`` without any marker."""
        for plain, code in self._codes(in_role):
            text = replace(text, lit(plain), lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        """Undo :meth:`escaped`."""
        for plain, code in reversed(self._codes(in_role=True)):
            text = replace(text, lit(code), lit(plain))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Whether the machine goes from ``state``, which is null at the start, to ``role``."""
        return reduce(
            lambda cases, move: cases.when(state == move[0], role.isin(*move[1])),
            self.next_roles.items(),
            when(state.isNull(), role.isin(*self.first_roles)),
        ).otherwise(False)

    def segments(self, role: Column, text: Column) -> Column:
        """The pieces of one turn, each a ``text`` and whether it carries ``loss``."""
        header = [
            lit(self.turn_start),
            self.escaped(role, in_role=True),
            lit(self.role_end),
        ]
        is_learned = role.isin(*self.loss_roles)
        pieces = [
            (concat(*header), lit(False)),
            (self.escaped(text), is_learned),
            (lit(self.turn_end), is_learned & lit(self.loss_on_turn_end)),
            (lit(self.after_turn), lit(False)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in pieces)
        )

    def _codes(self, in_role: bool) -> list[tuple[str, str]]:
        plain = [
            self.escape,
            self.turn_start,
            self.turn_end,
            *[self.role_end] * in_role,
        ]
        return [(text, f"{self.escape}{number}") for number, text in enumerate(plain)]


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("tool", "assistant"),
    },
    last_roles=("assistant",),
    loss_roles=("assistant",),
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_slice: int = TURNS_PER_SLICE,
) -> DataFrame:
    """Check and format each row of (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (from 0), ``in_order`` (the machine allows this role here),
    ``may_end`` (it accepts after this turn), ``segments``, the ``slice`` in which it was checked
    and its conversation's ``n_slices``. No turn is dropped: one out of order is flagged, and the
    machine goes on from its role.

    A null role or text is empty, and rows without ``conv_id`` are one conversation. Turns without
    a number come last, ties go by role and then text, and a repeated row is a turn of its own.
    """
    number = col("turn").cast("bigint")
    turns = turns.select(
        struct("conv_id", floor(number / turns_per_slice).alias("number")).alias(
            "slice"
        ),
        struct(number.isNull(), number, text_or_empty("role").alias("role")).alias(
            "rank"
        ),
        text_or_empty().alias("text"),
    )
    in_chat = Window.partitionBy("slice.conv_id").orderBy(
        asc_nulls_last("slice.number")
    )
    slices = (
        turns.groupBy("slice")
        .agg(count("*").alias("n_turns"), F.max("rank")["role"].alias("last_role"))
        .select(
            "slice",
            (F.sum("n_turns").over(in_chat) - col("n_turns")).alias("n_before"),
            lag("last_role").over(in_chat).alias("first_state"),
            count("*").over(Window.partitionBy("slice.conv_id")).alias("n_slices"),
        )
    )
    # As a part of the key, n_slices can be filtered on before any text is sorted.
    in_slice = Window.partitionBy("slice", "n_slices").orderBy("rank", "text")
    role = col("rank.role")
    state = coalesce(lag(role).over(in_slice), "first_state")
    return turns.join(slices, "slice").select(
        "slice.conv_id",
        (col("n_before") + row_number().over(in_slice) - 1).alias("position"),
        template.allows(state, role).alias("in_order"),
        role.isin(*template.last_roles).alias("may_end"),
        template.segments(role, col("text")).alias("segments"),
        "slice",
        "n_slices",
    )


def assemble_examples(
    formatted: DataFrame, max_turns: int | None = TURNS_PER_SLICE
) -> DataFrame:
    """Put the rows of :func:`format_turns` together as training examples.

    A conversation of over ``max_turns`` turns goes on in a further ``part``; None keeps it in one
    row, which must then fit a task. Returns ``conv_id``, ``part``, ``text``, its ``segments``,
    ``first_violation`` (the position of the first turn out of order, or null) and ``complete``.

    A conversation of one slice is put together where it was checked; only longer ones move again.
    """
    part = lit(0) if max_turns is None else floor(col("position") / max_turns)
    ordered = sort_array(collect_list(struct("position", "segments")))

    def gather(turns: DataFrame, *place: str) -> DataFrame:
        chats = turns.groupBy(*place, "conv_id", part.cast("bigint").alias("part")).agg(
            flatten(ordered["segments"]).alias("segments"),
            F.min(when(~col("in_order"), col("position"))).alias("first_violation"),
            max_by("may_end", "position").alias("complete"),
        )
        return chats.drop(*place).withColumn("text", array_join("segments.text", ""))

    is_short = col("n_slices") == 1
    return gather(formatted.filter(is_short), "slice").union(
        gather(formatted.filter(~is_short))
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Read the ``role`` and ``text`` of each turn back from a formatted text."""

    def read(turn: Column) -> Column:
        role = substring_index(turn, template.role_end, 1)
        rest = substr(turn, length(role) + len(template.role_end) + 1)
        said = substring_index(rest, template.turn_end, 1)
        return struct(
            template.unescaped(role).alias("role"),
            template.unescaped(said).alias("text"),
        )

    marker = "".join(f"\\x{{{ord(char):X}}}" for char in template.turn_start)
    return transform(F.filter(split(text, marker), lambda _, number: number > 0), read)


def extract_loss_text(segments: Column, template: ChatTemplate = CHATML) -> Column:
    """All text under the loss mask, unescaped, with nothing between the segments."""
    learned = F.filter(segments, lambda segment: segment["loss"])
    return template.unescaped(array_join(learned["text"], ""))
