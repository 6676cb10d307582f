"""The default chat template and its parser.

A conversation begins with `<s>`, and each turn is `<|role|>`, a newline, the content, `</s>` and a
newline. Within roles and content, the first character of every control string is replaced with a numeric
escape such as `&#60;`, so input text cannot terminate a turn or spoof another role.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

# This template's markers, those of other common templates, and the escape prefix.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "<|",
    "|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "&#",
)

_CONTROL_START_PATTERN = re.compile(
    "|".join(
        f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in CONTROL_STRINGS
    )
)
_ESCAPE_PATTERN = re.compile(r"&#(\d+);")
_TURN_PATTERN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape all control strings in `text`. Use `unescape` to restore the original."""
    return _CONTROL_START_PATTERN.sub(lambda match: f"&#{ord(match[0])};", text)


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


@lru_cache(maxsize=256)
def _render_tagged_turn(role: str, content: str) -> str:
    """Render one turn. Cached because a turn is re-rendered for every longer prefix of its conversation."""
    return f"<|{escape(role)}|>\n{escape(content)}</s>\n"


def tagged_template(messages: Sequence[Mapping[str, str]]) -> str:
    """Render messages, each with a `role` and a `content`."""
    return "<s>" + "".join(
        _render_tagged_turn(turn["role"], turn["content"]) for turn in messages
    )


def parse_tagged(text: str) -> Iterator[tuple[str, str]]:
    """Yield (role, content) for each turn in `tagged_template` output, or in any slice of it made of complete turns."""
    position = len("<s>") if text.startswith("<s>") else 0
    while position < len(text):
        if not (match := _TURN_PATTERN.match(text, position)):
            raise ValueError(f"No turn begins at character {position}.")
        yield unescape(match[1]), unescape(match[2])
        position = match.end()
