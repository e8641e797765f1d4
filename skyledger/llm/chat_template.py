"""Declarative chat templates that define roles, turn order, markers and loss masking."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product

ESCAPE = "\\"
_ESCAPE_PATTERN = re.compile(re.escape(ESCAPE) + "(.)", re.DOTALL)


@dataclass(frozen=True)
class Role:
    """A template state: its turn markers, allowed next roles and whether it is a final state."""

    opening: str
    closing: str
    followed_by: tuple[str, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine whose state is the role of the previous turn.

    Turns with an undeclared role use ``unknown_markers`` to delimit the role and text. All markers
    and ``reserved`` strings are control strings. To prevent turn injection, text is escaped by
    inserting a backslash after each backslash and after the first character of each control string.
    """

    roles: Mapping[str, Role]
    first: tuple[str, ...]
    unknown_markers: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced = {
            *self.first,
            *(name for role in self.roles.values() for name in role.followed_by),
        }
        if undeclared := referenced - set(self.roles):
            raise ValueError(f"the template does not declare {sorted(undeclared)}")
        openings = [role.opening for role in self.roles.values()] + [
            self.unknown_markers[0]
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening of its own")
        if any(
            len(control) < 2 or ESCAPE in control for control in self.control_strings
        ):
            raise ValueError(
                "a control string needs two characters and may not hold a backslash"
            )
        for left, right in product(self.markers, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (left != right and left in right):
                raise ValueError(f"the markers {left!r} and {right!r} can overlap")

    @cached_property
    def markers(self) -> list[str]:
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({*role_markers, *self.unknown_markers})

    @property
    def control_strings(self) -> list[str]:
        return [*self.markers, *self.reserved]

    @cached_property
    def marker_pattern(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.markers)))


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": Role("<<SYS>>", "<</SYS>>", ("user",)),
        "user": Role("[INST]", "[/INST]", ("assistant",), may_end=True),
        "assistant": Role(
            "<s>", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", ("assistant", "tool")),
    },
    first=("system", "user"),
)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


class TurnParser:
    """Incremental parser for one formatted conversation, fed in chunks of any size."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._role_of = {role.opening: name for name, role in template.roles.items()}
        self._role = ""
        self._unread = ""

    def feed(self, chunk: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn completed by this chunk."""
        role_prefix, text_prefix, _ = self._template.unknown_markers
        text, position = self._unread + chunk, 0
        for marker in self._template.marker_pattern.finditer(text):
            content = unescape(text[position : marker.start()])
            position = marker.end()
            if marker[0] in self._role_of:
                self._role = self._role_of[marker[0]]
            elif marker[0] == text_prefix:
                self._role = content
            elif marker[0] != role_prefix:
                yield self._role, content
        self._unread = text[position:]
