"""Split text into pre-tokens. BPE merges never cross a pre-token boundary."""

import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import chain

from tokenizers import Regex, normalizers

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"

# The two supported split patterns. L, N and S stand for letters, numbers and whitespace.
_KEEP_SPACES_PATTERN = (
    _CONTRACTIONS + "| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_DROP_SPACES_PATTERN = _CONTRACTIONS + "|[{L}]+|[{N}]|[^{S}{L}{N}]+"
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NORMALIZER_STEPS = ["NFC", "Replace", "Lowercase"]

# Text below U+0300 (combining marks) is already NFC and lowercases the same in all Unicode versions.
_NON_LATIN = re.compile(r"[^\x00-\u02ff]")
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


class PreTokenizer:
    """Normaliser and pre-tokenizer configured from a tokenizer file."""

    def __init__(self, description: dict):
        pre_tokenizer = description["pre_tokenizer"] or {}
        normalizer = description["normalizer"]
        *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if byte_level.get("type") != "ByteLevel" or byte_level["add_prefix_space"]:
            raise ValueError(
                "only byte-level pre-tokenizers without a prefix space are supported"
            )
        patterns = [split.get("pattern", {}).get("Regex") for split in splits]
        steps = normalizer and [
            step["type"] for step in normalizer.get("normalizers", [])
        ]

        if byte_level["use_regex"] and not patterns and normalizer is None:
            template, self._normalizer = _KEEP_SPACES_PATTERN, None
        elif (
            patterns == [_DROP_SPACES_PATTERN.format(**_CHARACTER_CLASSES)]
            and steps == _NORMALIZER_STEPS
        ):
            # Skip the Replace step: it only normalises whitespace, which this pattern drops.
            template = _DROP_SPACES_PATTERN
            self._normalizer = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            )
        else:
            raise ValueError("unsupported normaliser or split pattern")

        # Matching a character class is one table lookup within the Basic Multilingual Plane (BMP),
        # but a scan over many ranges beyond it.
        self._basic, self._full = (
            re.compile(
                template.format(
                    **{
                        k: _expand_character_class(c, end)
                        for k, c in _CHARACTER_CLASSES.items()
                    }
                )
            )
            for end in ("\uffff", "\U0010ffff")
        )

    def normalize(self, text: str) -> str:
        if self._normalizer is None:
            return text
        return (
            self._normalizer.normalize_str(text)
            if _NON_LATIN.search(text)
            else text.lower()
        )

    def last_safe_cut(self, text: str, max_index: int) -> int:
        """Return the last split index up to `max_index` that does not affect normalisation."""
        index = max(min(max_index, len(text) - 1), 0)
        while (
            self._normalizer is not None
            and index
            and _is_combining_character(text[index])
        ):
            index -= 1
        return index

    def pieces(self, normalized: str) -> list[str]:
        is_bmp_only = len(normalized.encode("utf-16-le")) == 2 * len(normalized)
        return (self._basic if is_bmp_only else self._full).findall(normalized)


def split_into_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Split text into chunks of about `chunk_size` characters without changing its pre-tokens."""
    start = 0
    while boundary := _SPACE_AFTER_WORD.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def pop_incomplete_suffix(normalized: str, pretokens: list[str]) -> str:
    """Remove and return the suffix of `pretokens` that further input could still change."""
    if not pretokens or not normalized.endswith(pretokens[-1]):
        return ""
    tail = pretokens.pop()
    may_become_contraction = pretokens[-1:] == ["'"] and normalized[-2:] == "'" + tail
    return pretokens.pop() + tail if may_become_contraction else tail


def _is_combining_character(character: str) -> bool:
    is_medial_or_final_jamo = "\u1160" <= character <= "\u11ff"
    return is_medial_or_final_jamo or unicodedata.category(character).startswith("M")


def _expand_character_class(character_class: str, end: str) -> str:
    ranges = (
        (first, min(last, end))
        for first, last in _get_character_ranges(character_class)
        if first <= end
    )
    return "".join(f"{re.escape(first)}-{re.escape(last)}" for first, last in ranges)


@cache
def _get_character_ranges(character_class: str) -> list[tuple[str, str]]:
    """Return a class's ranges from `tokenizers`, whose Unicode version differs from Python's."""
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    class_filter = normalizers.Replace(Regex(f"[^{character_class}]++"), "!")
    return [
        (run[0], run[-1])
        for run in class_filter.normalize_str(all_chars).split("!")
        if run
    ]
