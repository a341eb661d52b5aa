"""Words of a text as bytes: runs of ASCII letters, digits and non-ASCII characters, ASCII letters lower-cased."""

from __future__ import annotations

_LOWERED = bytes(range(256)).lower()
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _LOWERED)


def spaced(text: str | None) -> bytes:
    """The text in UTF-8 with every ASCII character outside words turned into a space; null counts as empty.

    It has as many bytes as the text, so places in one are places in the other.
    """
    return (text or "").encode("utf-8", "replace").translate(_LETTERS)
