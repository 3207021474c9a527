"""A chat template that round-trips losslessly for any message content."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

Turn = tuple[str, str]

_START = "<s>"
_ROLE = "[ROLE]"
_ROLE_END = "[/ROLE]"
_TURN_END = "[/TURN]"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class ChatTemplate:
    r"""Renders ``<s>`` followed by each message wrapped in its role's opening and closing markers.

    Roles without markers use a generic format: ``[ROLE]tool[/ROLE]text[/TURN]``. Control strings
    inside a message are escaped with a backslash after the first character, as in ``<\/s>``. If
    backslashes are already there, one more is added. All other text is unchanged.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = _ROLE_MARKERS,
        extra_controls: Sequence[str] = (),
    ):
        """``extra_controls`` lists additional strings to escape, such as special tokens."""
        self.markers = dict(markers)
        role_markers = (marker for pair in markers.values() for marker in pair)
        self.controls = list(
            dict.fromkeys(
                [_START, _ROLE, _ROLE_END, _TURN_END, *role_markers, *extra_controls]
            )
        )
        # This format keeps control strings from overlapping or forming across a text/marker boundary.
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", control)
            for control in self.controls
        ):
            raise ValueError(
                "a control string must be a name in one pair of <> or [] brackets"
            )
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        self._control = re.compile(f"({'|'.join(map(re.escape, self.controls))})")
        suffix_pattern = "|".join(
            rf"(?<={re.escape(control[0])})\\*{re.escape(control[1:])}"
            for control in self.controls
        )
        self._to_escape = re.compile(rf"([<\[])(?={suffix_pattern})")
        self._escaped = re.compile(rf"([<\[])(?={suffix_pattern})\\")

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the character span of each message in it."""
        parts, spans, length = [_START], [], len(_START)
        for role, text in turns:
            fallback_markers = f"{_ROLE}{self.escape(role)}{_ROLE_END}", _TURN_END
            opening, closing = self.markers.get(role, fallback_markers)
            text = self.escape(text)
            start = length + len(opening)
            spans.append((start, start + len(text)))
            parts += opening, text, closing
            length = start + len(text) + len(closing)
        return "".join(parts), spans

    def parse(self, formatted: str) -> Iterator[Turn]:
        """Parse text produced by :meth:`render` back into the original turns."""
        parts, role = self._control.split(formatted), ""
        for control, content in zip(parts[1::2], map(self.unescape, parts[2::2])):
            if control == _ROLE:
                role = content
            elif control == _ROLE_END or control in self._roles:
                yield self._roles.get(control, role), content
