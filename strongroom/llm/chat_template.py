"""Control strings that delimit chat turns, and reversible escaping for them in message text."""

import re
from collections.abc import Iterator, Mapping

PLACEHOLDER_START = "<|"
_DEFAULT_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


class ChatTemplate:
    """Chat format in which ``marks`` maps each role to its opening and closing markers.

    Any other role is written out by name using the ``other_role`` markers.

    Control strings in text are escaped by inserting a backslash after their first character.
    Sequences that already look escaped get another backslash, which makes escaping reversible.
    """

    def __init__(
        self,
        begin: str = "<s>",
        marks: Mapping[str, tuple[str, str]] | None = None,
        other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]"),
    ):
        self.begin = begin
        self.marks = dict(marks or _DEFAULT_ROLE_MARKERS)
        self.other_role = other_role
        self._roles = {prefix: role for role, (prefix, _) in self.marks.items()}
        markers = {
            begin,
            *other_role,
            *(marker for pair in self.marks.values() for marker in pair),
        }
        controls = sorted(
            markers | {PLACEHOLDER_START}, key=lambda marker: (-len(marker), marker)
        )
        reserved_chars = {"\\", *(control[:1] for control in controls)}
        if any(
            len(control) < 2 or reserved_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string needs a first character that none has further on"
            )
        if len({*self._roles, begin, other_role[0]}) < len(self.marks) + 2:
            raise ValueError("every role needs an opening mark of its own")

        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in controls
        ]
        self._unescaped = re.compile(
            "|".join(rf"{first}(?=\\*+{rest})" for first, rest in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*+{rest})" for first, rest in parts)
        )
        self._mark = re.compile(
            f"({'|'.join(re.escape(c) for c in controls if c in markers)})"
        )

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def frame(self, role: str) -> tuple[str, str]:
        """Return the prefix and suffix that wrap a turn's content for ``role``."""
        role_start, role_end, turn_end = self.other_role
        return self.marks.get(role) or (
            role_start + self.escape(role) + role_end,
            turn_end,
        )

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield each turn's role and unescaped content, leaving attachments as placeholders."""
        _, *segments = self._mark.split(formatted)
        role = ""
        for marker, text in zip(segments[::2], segments[1::2], strict=True):
            if marker == self.other_role[0]:
                role = self.unescape(text)
            elif marker in self._roles or marker == self.other_role[1]:
                yield self._roles.get(marker, role), self.unescape(text)
