"""A byte-level BPE vocabulary loaded from a Hugging Face `tokenizers` JSON file."""

import json
import os
import re
from collections.abc import Callable, Mapping
from functools import cache
from itertools import pairwise, permutations, repeat
from pathlib import Path

from duebook.llm.bpe.pretokens import PreTokenizer

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_SPECIAL_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _byte_alphabet() -> list[str]:
    """Map bytes to characters: visible bytes to themselves, the rest to U+0100 onwards."""
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != 32 for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]


class Vocabulary:
    """BPE tokens and merge rules. `spellings` maps token ids to strings, `contents` to bytes."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        if model["type"] != "BPE" or any(
            model.get(name) for name in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError("only plain BPE models are supported")
        if any(
            token[name]
            for token in added_tokens
            for name in _UNSUPPORTED_SPECIAL_OPTIONS
        ):
            raise ValueError("added tokens must match literally")

        self.splitter = PreTokenizer(description)
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.has_decoder = description["decoder"] is not None
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        if any(inner in outer for inner, outer in permutations(self.specials, 2)):
            raise ValueError("no added token may contain another")
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )

        ids = model["vocab"] | self.specials
        alphabet = _byte_alphabet()
        self.spellings = {token_id: token for token, token_id in ids.items()}
        self._inner_bytes = [ids[char] for char in alphabet]
        self._final_bytes = [ids[char + self.word_end] for char in alphabet]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }
        self._merged = [merged for _, _, merged in self.merges]

        self.contents = {
            token_id: special.encode() for special, token_id in self.specials.items()
        }
        for byte_ids in (self._inner_bytes, self._final_bytes):
            self.contents |= {
                token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
            }
        for left, right, merged in self.merges:
            if (
                merged in self.contents
                or left not in self.contents
                or right not in self.contents
            ):
                raise ValueError(
                    "each token must come from one merge of earlier tokens"
                )
            self.contents[merged] = self.contents[left] + self.contents[right]
        self.lookahead = self._sufficient_lookahead()

    def split_at_specials(self, text: str) -> list[str]:
        """Split `text` into plain segments (even indices) and special tokens (odd indices)."""
        return self._special.split(text)

    def merge(self, piece: bytes, ends_word: bool = True) -> list[int]:
        """Encode a short pre-token to ids, applying merges by rank, leftmost first on ties."""
        tokens = list(map(self._inner_bytes.__getitem__, piece))
        if ends_word and piece:
            tokens[-1] = self._final_bytes[piece[-1]]
        get_rank = self._ranks.get
        no_merge_rank = len(self.merges)
        # A trailing None sentinel avoids bounds checks at both ends.
        tokens.append(None)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank))) or [
            no_merge_rank
        ]
        while (rank := min(ranks)) < no_merge_rank:
            i = ranks.index(rank)
            del tokens[i], ranks[i]
            merged = tokens[i] = self._merged[rank]
            ranks[i - 1] = get_rank((tokens[i - 1], merged), no_merge_rank)
            ranks[i] = get_rank((merged, tokens[i + 1]), no_merge_rank)
        return tokens[:-1]

    def settle(self, piece: bytes, is_whole: bool) -> tuple[list[int], bytes]:
        """Return the token ids that further input cannot change, and the remaining bytes.

        Uses a sliding window of twice the lookahead. Tokens that end in the first half of the
        window are final; the remainder is re-encoded with the bytes that follow.
        """
        ids = []
        start = 0
        window_size = 2 * self.lookahead
        while len(piece) - start > window_size:
            midpoint = start + self.lookahead
            for token_id in self.merge(
                piece[start : start + window_size], ends_word=False
            ):
                if start + len(self.contents[token_id]) > midpoint:
                    break
                ids.append(token_id)
                start += len(self.contents[token_id])
        return (
            (ids + self.merge(piece[start:]), b"") if is_whole else (ids, piece[start:])
        )

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the trailing bytes whose tokens can change with more input.

        Apply the merges in order to a piece, with and without more input. Both results agree to the
        left of a boundary, initially the end of the piece. A merge (a, b) moves the boundary only
        if `a` is directly left of it and `b` directly right. It then moves back by the length of
        `a`, leaving `a` or `ab` directly to its right. `max_offsets` holds the boundary's maximum
        distance from the end while a given token is in that position.

        The result is at least the longest token's length, so every window finalises a token.
        """
        max_offsets = dict.fromkeys(self.contents, 0)
        for left, right, merged in self.merges:
            max_offsets[left] = max_offsets[merged] = max(
                max_offsets[left], max_offsets[right] + len(self.contents[left])
            )
        return max(*max_offsets.values(), *map(len, self.contents.values()))


@cache
def read_vocabulary(path: str | Path) -> Vocabulary:
    return Vocabulary(json.loads(Path(path).read_text(encoding="utf-8")))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the file's path in `directory` (default: $TOKENIZER_DIR). Only the driver needs it."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class PreTokenCache(dict):
    """A cache of results per pre-token, seeded with `known` and filled on each miss.

    When full, it evicts the newest quarter of its entries. Frequent pre-tokens tend to be seen
    early, so they stay cached.
    """

    LONGEST_PIECE = 40

    def __init__(self, compute: Callable[[str], object], known: Mapping, capacity: int):
        super().__init__(known)
        self._compute, self._capacity = compute, capacity

    def __missing__(self, piece: str) -> object:
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 4):
                self.popitem()
        result = self._compute(piece)
        if len(piece) <= self.LONGEST_PIECE:
            self[piece] = result
        return result
