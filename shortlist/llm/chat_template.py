"""Lossless chat template: rendered conversations can always be parsed back into their turns."""

import re
from collections.abc import Iterator

# Opening and closing delimiters for each standard role, and for turns without a role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    None: ("[TURN]", "[/TURN]"),
}
# A custom role is rendered as this marker and the role name, followed by a turn without a role.
ROLE_MARKER = "[ROLE]"
CONTROL_STRINGS = (
    ROLE_MARKER,
    *(delim for pair in ROLE_DELIMITERS.values() for delim in pair),
)

_CONTROL = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLES = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each control string."""
    return _CONTROL.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: str | None, text: str) -> tuple[str, str, str]:
    """Render a turn as its prefix, escaped body and closing delimiter."""
    opening, closing = ROLE_DELIMITERS.get(role, ROLE_DELIMITERS[None])
    role_prefix = "" if role in ROLE_DELIMITERS else ROLE_MARKER + escape(role)
    return role_prefix + opening, escape(text), closing


def parse(formatted: str) -> Iterator[tuple[str | None, str]]:
    """Yield the role and text of each turn in a rendered conversation."""
    extra_text, *parts = _CONTROL.split(formatted)
    segments = zip(parts[::2], parts[1::2])
    for opening, body in segments:
        custom_role = None
        if opening == ROLE_MARKER:
            custom_role, (opening, body) = unescape(body), next(segments, ("", ""))
        closing, trailing_text = next(segments, ("", ""))
        if extra_text or (opening, closing) not in _ROLES:
            raise ValueError("the text is not a rendered conversation")
        yield _ROLES[opening, closing] or custom_role, unescape(body)
        extra_text = trailing_text
    if extra_text:
        raise ValueError("the text is not a rendered conversation")
