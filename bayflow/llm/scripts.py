"""Vectorised word segmentation and Unicode script detection on code point arrays."""

import sys
from typing import NamedTuple

import numpy as np

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges map to _OTHER.
_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER = 1
N_SCRIPTS = len(_RANGES) + 2


class SegmentedText(NamedTuple):
    """A text segmented into single-script runs. ``letters`` is lower-cased, with 0 for non-letters and a trailing 0."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray


class CodePointTables:
    """Lookup tables from code point to script id and lower-case code point. Non-letters map to 0 in both."""

    def __init__(self):
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        is_letter = np.char.isalpha(code_points.view("U1"))
        is_upper = np.char.isupper(code_points.view("U1"))
        scripts = np.full(len(code_points), _OTHER, np.uint8)
        for script, ranges in enumerate(_RANGES.values(), _OTHER + 1):
            for first, last in ranges:
                scripts[first : last + 1] = script
        code_points[is_upper] = [
            ord(chr(code_point).lower()[0]) for code_point in code_points[is_upper]
        ]
        self._scripts = scripts * is_letter
        self._lower = code_points * is_letter

    def read(self, text: bytes) -> SegmentedText:
        code_points = np.frombuffer(
            f"{text.decode(errors='replace')} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        scripts = self._scripts.take(code_points)
        boundaries = np.flatnonzero(
            np.concatenate([scripts[:1] != 0, scripts[1:] != scripts[:-1]])
        )
        is_word = scripts[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word]
        return SegmentedText(
            self._lower.take(code_points),
            starts,
            boundaries[1:][is_word],
            scripts[starts].astype(np.intp),
        )
