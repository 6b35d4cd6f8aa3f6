"""Fast word splitting on UTF-8 bytes: one table lookup per byte, then a split on spaces."""

from __future__ import annotations

import re
import string


def _table(kept: str) -> bytes:
    """Maps A-Z to a-z, keeps ``kept`` and every byte of a non-ASCII character, blanks the rest."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for char in kept:
        table[ord(char)] = ord(char.lower())
    return bytes(table)


_LETTERS = _table(string.ascii_letters)
_LETTERS_AND_DIGITS = _table(string.ascii_letters + string.digits)

# Scripts written without spaces: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese with their punctuation.
_UNSPACED = (
    rb"(?:\xe0[\xb8-\xbf][\x80-\xbf]|\xe1[\x80-\x82\x9e\x9f][\x80-\xbf]|[\xe3-\xe9][\x80-\xbf]{2}"
    rb"|\xef[\xbc-\xbe][\x80-\xbf]|\xf0[\xa0-\xb3][\x80-\xbf]{2})"
)
_MAYBE_UNSPACED = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")
_PIECES = re.compile(rb"(?s)%b{1,3}|(?:(?!%b)[^ ][\x80-\xbf]{0,3}){1,64}" % (_UNSPACED, _UNSPACED))


def letter_words(text: bytes) -> list[bytes]:
    """Runs of letters; punctuation, digits and white space separate words."""
    return text.translate(_LETTERS).split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits; punctuation, control characters and white space separate words."""
    return text.translate(_LETTERS_AND_DIGITS).split()


def letter_pieces(text: bytes) -> list[bytes]:
    """Like ``letter_words``, with long runs cut between characters so that each piece is about a word.

    Text in scripts without spaces gives pieces of up to three characters, other runs pieces of up to 64.
    """
    spaced = text.translate(_LETTERS)
    words = spaced.split()
    if _MAYBE_UNSPACED.search(spaced) or max(map(len, words), default=0) > 64:
        return _PIECES.findall(spaced)
    return words
