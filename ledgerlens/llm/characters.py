"""Classify the characters in UTF-8 bytes as letters, numbers, whitespace or other."""

import numpy as np
from tokenizers import Regex, normalizers

OTHER, LETTER, NUMBER, SPACE = range(4)

_UNKNOWN = 255
_NEGATED_CLASS_PATTERNS = {LETTER: r"\P{L}+", NUMBER: r"\P{N}+", SPACE: r"\S+"}


class CharacterClasses:
    """A lazily populated lookup table from code point to character class.

    The classes come from the tokenizer library's regular expressions, because its Unicode version
    determines where texts are split. Python and the JVM use different Unicode versions.
    """

    def __init__(self):
        self._table = np.full(0x110000, _UNKNOWN, np.uint8)
        self._learn(np.arange(256))

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte of valid UTF-8, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._table[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        self._learn(np.unique(code_points[self._table[code_points] == _UNKNOWN]))
        classes[non_ascii] = np.repeat(
            self._table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return classes

    def _learn(self, code_points: np.ndarray) -> None:
        if not len(code_points):
            return
        characters = "".join(map(chr, code_points.tolist()))
        self._table[code_points] = OTHER
        for char_class, negated_pattern in _NEGATED_CLASS_PATTERNS.items():
            class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                characters
            )
            self._table[[ord(char) for char in class_chars]] = char_class
