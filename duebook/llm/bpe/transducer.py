"""Streaming BPE encoder and decoder (transducers) with memory use independent of text length.

A fixed merge list needs only a bounded lookahead, as shown by Berglund and van der Merwe,
"Formalizing BPE Tokenization" (2023). `Vocabulary` computes this bound.
"""

import codecs
from array import array

import numpy as np

from duebook.llm.bpe.pretokens import pop_incomplete_suffix
from duebook.llm.bpe.vocabulary import PreTokenCache, Vocabulary

# Number of leading characters needed to determine a longer pre-token's character class.
_LEAD = 3
# About 60 MB per worker.
_MAX_CACHE_ENTRIES = 340_000


class EncoderTables:
    """Lookup tables shared by all encoders of a vocabulary. Ids are packed as 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest_special = max(map(len, vocabulary.specials), default=0)
        self.packed_ids = PreTokenCache(self._merge, {}, _MAX_CACHE_ENTRIES)

    def _merge(self, pretoken: str) -> bytes:
        ids, _ = self.vocabulary.settle(pretoken.encode(), is_whole=True)
        return _pack_ids(ids)


class StreamEncoder:
    """Incremental encoder that emits each token id once further input cannot change it.

    Between calls it buffers a possible special-token prefix, a few characters of the last
    pre-token and at most twice the lookahead in bytes. Only normalisation can require more, since
    a run of consecutive combining marks must be buffered in full.
    """

    def __init__(self, tables: EncoderTables):
        self._tables = tables
        self._vocabulary = tables.vocabulary
        self._raw = ""
        self._unfinished = ""
        self._window = b""

    @property
    def held(self) -> int:
        """Number of characters and bytes currently buffered."""
        return len(self._raw) + len(self._unfinished) + len(self._window)

    def feed(self, text: str, final: bool = False) -> np.ndarray:
        """Encode a chunk and return the newly stable ids. If `final`, flush and reset."""
        *parts, tail = self._vocabulary.split_at_specials(self._raw + text)
        packed = []
        for segment, special in zip(parts[::2], parts[1::2]):
            packed += [
                self._plain(segment, True),
                _pack_ids([self._vocabulary.specials[special]]),
            ]
        max_index = len(tail) - self._tables.longest_special
        splitter = self._vocabulary.splitter
        split_index = len(tail) if final else splitter.last_safe_cut(tail, max_index)
        packed.append(self._plain(tail[:split_index], final))
        self._raw = tail[split_index:]
        return np.frombuffer(b"".join(packed), np.int32)

    def _plain(self, text: str, final: bool) -> bytes:
        splitter = self._vocabulary.splitter
        normalized = self._unfinished + splitter.normalize(text)
        pretokens = splitter.pieces(normalized)
        tail = "" if final else pop_incomplete_suffix(normalized, pretokens)

        packed = (
            self._slide(pretokens.pop(0)[_LEAD:], True)
            if self._window and pretokens
            else b""
        )
        packed += b"".join(map(self._tables.packed_ids.__getitem__, pretokens))
        if len(tail) > _LEAD + 1:
            # Keep the prefix so the pattern matches the same run again, and the last character
            # because it may still belong to the next pre-token or end the word.
            packed += self._slide(tail[_LEAD if self._window else 0 : -1], False)
            tail = tail[:_LEAD] + tail[-1]
        self._unfinished = tail
        return packed

    def _slide(self, text: str, ends_pretoken: bool) -> bytes:
        """Append to the current pre-token and emit the tokens that precede the lookahead window."""
        ids, self._window = self._vocabulary.settle(
            self._window + text.encode(), ends_pretoken
        )
        return _pack_ids(ids)


class DecoderTables:
    """Lookup table from token id to decoded bytes.

    If the tokenizer file defines no decoder, the output is the space-separated token strings,
    matching `tokenizers`. With `readable`, the output is words instead, each followed by a space.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self.separates = not (vocabulary.has_decoder or readable)
        # The extra last entry is the fallback for out-of-vocabulary ids.
        self.output = np.full(max(vocabulary.spellings) + 2, b"", object)
        for token_id, token in vocabulary.spellings.items():
            if self.separates:
                self.output[token_id] = b" " + token.encode()
            else:
                ends_word = bool(vocabulary.word_end) and token.endswith(
                    vocabulary.word_end
                )
                self.output[token_id] = (
                    vocabulary.contents.get(token_id, b"") + b" " * ends_word
                )


class StreamDecoder:
    """Incremental decoder that buffers at most three bytes of an incomplete UTF-8 character.

    Invalid byte sequences decode to U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, tables: DecoderTables):
        self._output = tables.output
        self._skip_separator = tables.separates
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        data = b"".join(self._output[ids.clip(-1, len(self._output) - 1)].tolist())
        if data and self._skip_separator:
            data, self._skip_separator = data[1:], False
        return self._characters.decode(data, final)


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
