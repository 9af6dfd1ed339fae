"""Strict UTF-8 decoding and byte-level operations on payloads that may not be valid text."""

from eventsluice.functions.sql import literal

# Well-formed UTF-8 byte sequences from the Unicode standard, ordered by length.
_CHARACTER_PATTERNS = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]",
    r"(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}",
)
# Possessive quantifiers keep no backtracking state, so payloads of any length are safe.
_VALID_PREFIX = r"\A(?:" + "|".join(_CHARACTER_PATTERNS) + ")*+"


def decode_strict(payload: str) -> str:
    """Decode bytes as strict UTF-8; return null if they are invalid."""
    return f"IF(is_valid_utf8(string({payload})), string({payload}), NULL)"


def decode_latin1(payload: str) -> str:
    """Decode bytes as Latin-1 (one character per byte) so that string functions can't corrupt invalid UTF-8."""
    return f"decode({payload}, 'ISO-8859-1')"


def encode_latin1(text: str) -> str:
    """Encode text as Latin-1 bytes; the inverse of ``decode_latin1``."""
    return f"encode({text}, 'ISO-8859-1')"


def valid_prefix_length(payload: str) -> str:
    """Return the length in bytes of the longest valid UTF-8 prefix."""
    return (
        f"length(regexp_extract({decode_latin1(payload)}, {literal(_VALID_PREFIX)}, 0))"
    )
