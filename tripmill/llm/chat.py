"""Format conversations for fine-tuning: validate role order, apply a chat template and build the loss mask.

Only built-in SQL functions are used, so no Python runs on the executors.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tripmill.errors import SettingsError, require_choice
from tripmill.functions.expressions import (
    array,
    case,
    literal,
    named,
    struct,
    with_columns,
)
from tripmill.operators.joins import join_lookup
from tripmill.operators.ordering import with_row_number
from tripmill.storage.workspace import checkpoint

_ESCAPE = "\\"
_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class Segment:
    """A part of a turn: a fixed ``marker`` with the given ``text``, or the turn's ``role`` or ``content``.

    It is emitted for ``roles`` (all by default) and contributes to the training loss for ``loss_roles``.
    """

    kind: str
    text: str = ""
    roles: Sequence[str] = ()
    loss_roles: Sequence[str] = ()

    def __post_init__(self) -> None:
        require_choice("kind", self.kind, ("marker", "role", "content"))


@dataclass(frozen=True)
class RoleMachine:
    """A finite-state machine that validates role order. Its state is the previous turn's role."""

    first: Sequence[str] = ("system", "user")
    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last: Sequence[str] = ("assistant",)

    def allows(self, state: str, role: str) -> str:
        """Build a SQL predicate for whether ``role`` may follow ``state``. The initial state is null."""
        transitions = (
            (f"{state} = {literal(prev)}", _is_role_in(role, allowed))
            for prev, allowed in self.follows.items()
        )
        return case(
            [(f"{state} IS NULL", _is_role_in(role, self.first)), *transitions], "false"
        )


@dataclass(frozen=True)
class ChatTemplate:
    """The ``segments`` of each turn, the allowed role order, and the control strings reserved for markers.

    Roles and content are escaped by inserting a backslash after the first character of each of
    ``control_strings`` and doubling existing backslashes. Newlines in roles are also prefixed with a
    backslash. ``unescape_markers`` reverses the escaping.
    """

    segments: Sequence[Segment]
    control_strings: Sequence[str]
    machine: RoleMachine = field(default_factory=RoleMachine)

    def __post_init__(self) -> None:
        if any(
            len(control) < 2 or _ESCAPE in control for control in self.control_strings
        ):
            raise SettingsError(
                "a control string needs at least two characters, and no backslash"
            )

    def escaped(self, text: str) -> str:
        """Build SQL that escapes control strings and backslashes in ``text``."""
        start_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        pattern = "|".join([re.escape(_ESCAPE), *start_patterns])
        return f"regexp_replace({text}, {literal(pattern)}, {literal('$0' + re.escape(_ESCAPE))})"


CHATML = ChatTemplate(
    segments=(
        Segment("marker", "<|im_start|>"),
        Segment("role"),
        Segment("marker", "\n"),
        Segment("content", loss_roles=("assistant",)),
        Segment("marker", "<|im_end|>\n"),
    ),
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def unescape_markers(text: str) -> str:
    """Build SQL that restores the original role or content from escaped ``text``."""
    return (
        f"regexp_replace({text}, {literal('(?s)' + re.escape(_ESCAPE) + '(.)')}, '$1')"
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, max_turns: int = 1024
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation becomes ``n_parts`` examples, numbered by ``part_no``, of at most ``max_turns``
    turns, which bounds what a task collects per group. An example has ``n_turns``, ``segments``
    (``text``, ``loss``) and their concatenated ``text``. ``first_fault`` is the zero-based position in
    the conversation of the example's first turn with an invalid role transition, or null. ``ends_well``
    indicates whether its last role may end a conversation. Invalid conversations are still formatted;
    filtering them out is up to the caller.

    Null texts and roles are treated as empty strings, and null ids form one conversation. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows count as separate turns.
    """
    normalized_df = turns_df.selectExpr(
        "conv_id",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    first_fault = f"coalesce(run.fault, if({template.machine.allows('run.state', 'turn.role')}, NULL, run.place))"
    next_acc = struct(state="turn.role", place="run.place + 1", fault=first_fault)
    initial_acc = struct(
        state="state_before", place=f"part_no * {max_turns}", fault="bigint(NULL)"
    )
    return (
        _split_into_parts(normalized_df, max_turns)
        .groupBy("conv_id", "part_no", "n_parts", "state_before")
        .agg(
            *named(turns=f"sort_array(collect_list(struct({', '.join(_TURN_ORDER)})))")
        )
        .selectExpr(
            "conv_id",
            "part_no",
            "n_parts",
            "bigint(array_size(turns)) AS n_turns",
            f"aggregate(turns, {initial_acc}, (run, turn) -> {next_acc}).fault AS first_fault",
            f"{_is_role_in('element_at(turns, -1).role', template.machine.last)} AS ends_well",
            f"flatten(transform(turns, turn -> {_build_turn_segments(template)})) AS segments",
        )
        .selectExpr("*", "array_join(segments.text, '') AS text")
    )


def _split_into_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part_no``, ``n_parts`` and ``state_before``, the state machine's initial state for the part."""
    single_part_columns = {
        "part_no": "0L",
        "n_parts": "1L",
        "state_before": "string(NULL)",
    }
    oversized_df = checkpoint(
        df.groupBy("conv_id")
        .agg(*named(n_parts=f"ceil(count(*) / {max_turns})"))
        .filter("n_parts > 1")
    )
    if not oversized_df.row_count:
        return with_columns(df, single_part_columns)
    numbered_df = with_row_number(
        checkpoint(join_lookup(df, oversized_df, ["conv_id"])),
        ["conv_id"],
        _TURN_ORDER,
        "place",
        0,
    )
    split_df = with_columns(numbered_df, {"part_no": f"place DIV {max_turns}"})
    initial_states_df = split_df.filter(f"(place + 1) % {max_turns} = 0").selectExpr(
        "conv_id", "part_no + 1 AS part_no", "role AS state_before"
    )
    with_state_df = join_lookup(
        split_df,
        checkpoint(initial_states_df),
        ["conv_id", "part_no"],
        "left",
        may_be_hot=False,
    )
    return with_columns(
        join_lookup(df, oversized_df, ["conv_id"], "anti"), single_part_columns
    ).unionByName(with_state_df.drop("place"))


def _build_turn_segments(template: ChatTemplate) -> str:
    escaped_role = (
        f"replace({template.escaped('turn.role')}, '\\n', {literal(_ESCAPE)} || '\\n')"
    )
    text_by_kind = {"role": escaped_role, "content": template.escaped("turn.text")}

    def build_segment(segment: Segment) -> str:
        text = text_by_kind.get(segment.kind, literal(segment.text))
        value = struct(text=text, loss=_is_role_in("turn.role", segment.loss_roles))
        return (
            f"if({_is_role_in('turn.role', segment.roles)}, {value}, NULL)"
            if segment.roles
            else value
        )

    return f"array_compact({array(map(build_segment, template.segments))})"


def _is_role_in(role: str, roles: Sequence[str]) -> str:
    return f"({role} IN ({', '.join(map(literal, roles))}))" if roles else "false"
