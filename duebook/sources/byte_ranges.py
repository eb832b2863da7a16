"""Executor-side helpers to list, read and write raw feed files and find record boundaries.

A *split point* is a bracket or comma that delimits the items of a container directly inside the
top-level object. To find split points, a task needs the parser state at the start of its byte
range: whether it is inside a string, and the nesting depth. `summarize` computes each range's
effect on both, so that Spark can derive the state with a prefix sum. This follows the structural
index of Li et al., "Mison: A Fast JSON Parser for Data Analytics" (VLDB 2017).

This module is pickled by value for workers, so any project module it imports must be too.
"""

import codecs
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem

from duebook.sources.outsized_json import read_value, tokenize

ENTRY_SCHEMA = "feed string, path string, size long, modified long"
SUMMARY_SCHEMA = (
    "file_id long, path string, start long, quotes long, rise long, rise_quoted long"
)
PIECE_SCHEMA = """file_id long, start long, seq long, section long, lead string, trail string,
    text binary, skimmed boolean"""

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LOOKAHEAD_BYTES = 1 << 16
_SCAN_CHUNK_BYTES = 1 << 22

_DEPTH_DELTA = np.zeros(256, np.int64)
_DEPTH_DELTA[list(b"[{")] = 1
_DEPTH_DELTA[list(b"]}")] = -1
_IS_DELIMITER = np.isin(np.arange(256), list(b'[]{},"'))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def expand(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each entry without a `size` with its path's listing. Directories keep a null size."""
    fields = {
        "feed": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
    for batch in batches:
        entries = batch.to_pylist()
        files = [entry for entry in entries if entry.get("size") is not None]
        yield pa.RecordBatch.from_pylist(files, pa.schema(fields))
        for entry in entries:
            if entry.get("size") is None:
                children = [
                    entry | child for child in _list_entries(entry["path"], recursive)
                ]
                yield pa.RecordBatch.from_pylist(children, pa.schema(fields))


def _list_entries(uri: str, recursive: bool) -> Iterator[dict]:
    fs, path = resolve_filesystem(uri)
    root_info = fs.get_file_info(path)
    selector = FileSelector(path, recursive=recursive)
    for info in [root_info] if root_info.is_file else fs.get_file_info(selector):
        rel_path = info.path.removeprefix(path)
        if "/_" in rel_path or "/." in rel_path:
            continue
        if info.is_file:
            yield {
                "path": uri + rel_path,
                "size": info.size,
                "modified": info.mtime_ns // 1000,
            }
        elif not recursive:
            yield {"path": uri + rel_path}


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `path` with a `body` column holding the file contents."""
    for batch in batches:
        for i, (_, file) in enumerate(_open_files([batch.select(["path"])])):
            row = batch.slice(i, 1).drop_columns("path")
            yield row.append_column("body", pa.array([file.read()], pa.binary()))


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Atomically write each `body` to its `path`, so task retries never expose a partial file."""
    for batch in batches:
        for uri, body in zip(batch["path"].to_pylist(), batch["body"]):
            fs, path = resolve_filesystem(uri)
            temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            fs.move(temp_path, path)
        yield batch.select(["path"])


def summarize(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compute each byte range's unescaped quote count and net change in nesting depth.

    `rise` is the depth change if the range starts outside a string, `rise_quoted` if inside one.
    """
    for row, file in _open_files(batches):
        start, end = _align_range_bounds(file, row["start"], range_bytes)
        _, delimiters, quote_parity = _find_delimiters(_read(file, start, end))
        depth_deltas = _DEPTH_DELTA[delimiters]
        summary = {
            "quotes": int(np.count_nonzero(delimiters == ord('"'))),
            "rise": int(depth_deltas[~quote_parity].sum()),
            "rise_quoted": int(depth_deltas[quote_parity].sum()),
        }
        yield pa.RecordBatch.from_pylist([row | summary])


def cut_pieces(
    batches: Iterator[pa.RecordBatch], range_bytes: int, piece_limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the text from each split point in a range to the next, with both delimiters.

    The start and end of the file count as split points with empty delimiters. `section` increments
    after each container. A piece that overruns its range by `piece_limit` bytes is streamed instead
    of buffered and is flagged as `skimmed`.
    """
    for row, file in _open_files(batches):
        start, end = _align_range_bounds(file, row["start"], range_bytes)
        lookahead = min(_LOOKAHEAD_BYTES, piece_limit)
        while True:
            data = _read(file, start, end + lookahead)
            splits = _find_split_points(data, row["in_string"], row["depth"])
            in_range = splits[splits < end - start].tolist()
            past_end = splits[splits >= end - start].tolist()
            is_complete = bool(past_end) or start + len(data) == file.size()
            piece_starts = in_range if row["start"] else [-1, *in_range]
            if is_complete or not piece_starts or lookahead == piece_limit:
                break
            lookahead = min(lookahead * 8, piece_limit)
        if not piece_starts:
            continue
        piece_ends = [*piece_starts[1:], past_end[0] if past_end else len(data)]
        pieces = [
            (
                data[max(lo, 0) : lo + 1].decode(),
                data[hi : hi + 1].decode(),
                data[lo + 1 : hi],
            )
            for lo, hi in zip(piece_starts, piece_ends)
        ]
        if not is_complete:
            pieces[-1] = _scan_oversized_piece(
                file, start + piece_starts[-1] + 1, pieces[-1][0]
            )
        yield _build_piece_batch(row, pieces, is_complete)


def _scan_oversized_piece(
    file: pa.NativeFile, start: int, lead: str
) -> tuple[str, str, bytes | None]:
    """Stream one piece, validating its containers and discarding their contents.

    Return the leading delimiter, trailing delimiter and text. The text is None if malformed.
    """
    offsets = range(start, file.size(), _SCAN_CHUNK_BYTES)
    tokens = tokenize(
        codecs.iterdecode(
            (_read(file, pos, pos + _SCAN_CHUNK_BYTES) for pos in offsets), "utf-8"
        )
    )
    is_item, output = lead in ("[", "{", ","), []
    try:
        if not lead:
            output.append(next(tokens, ""))
        while (token := next(tokens, "")) not in (
            ("", ",", "]", "}") if is_item else ("", "[", "{")
        ):
            output.append(
                str(read_value(token, tokens, False)) if token in ("[", "{") else token
            )
    except ValueError:
        return lead, "", None
    return lead, token, " ".join(output).encode()


def _build_piece_batch(
    row: dict, pieces: list[tuple], is_complete: bool
) -> pa.RecordBatch:
    leading_delimiters, trailing_delimiters, texts = zip(*pieces)
    return pa.record_batch(
        {
            "file_id": np.full(len(pieces), row["file_id"]),
            "start": np.full(len(pieces), row["start"]),
            "seq": np.arange(len(pieces)),
            "section": np.cumsum(np.isin(leading_delimiters, ["]", "}"])),
            "lead": leading_delimiters,
            "trail": trailing_delimiters,
            "text": pa.array(texts, pa.binary()),
            "skimmed": [False] * (len(pieces) - 1) + [not is_complete],
        }
    )


def _open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for row in batch.to_pylist():
            fs, path = resolve_filesystem(row["path"])
            with fs.open_input_file(path) as file:
                yield row, file


def _read(file: pa.NativeFile, start: int, end: int) -> bytes:
    return file.read_at(min(end, file.size()) - start, start)


def _align_range_bounds(
    file: pa.NativeFile, start: int, range_bytes: int
) -> tuple[int, int]:
    """Return the range's bounds, advanced past backslashes to avoid splitting escape sequences."""

    def align_offset(offset: int) -> int:
        while 0 < offset < file.size():
            chunk = _read(file, offset - 1, offset + 255)
            backslash_count = len(chunk) - len(chunk.lstrip(b"\\"))
            if not backslash_count:
                break
            offset += backslash_count
        return min(offset, file.size())

    return align_offset(start), align_offset(start + range_bytes)


def _find_delimiters(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find brackets, commas and unescaped quotes.

    Return their offsets, their byte values and the running quote parity (True if odd) at each.
    """
    masked_bytes = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_DELIMITER[masked_bytes])
    delimiters = masked_bytes[offsets]
    return offsets, delimiters, np.logical_xor.accumulate(delimiters == ord('"'))


def _find_split_points(data: bytes, in_string: bool, depth: int) -> np.ndarray:
    offsets, delimiters, quote_parity = _find_delimiters(data)
    is_structural = (quote_parity == in_string) & (delimiters != ord('"'))
    depth_deltas = _DEPTH_DELTA[delimiters[is_structural]]
    inner_depth = depth + np.cumsum(depth_deltas) + (depth_deltas < 0)
    return offsets[is_structural][inner_depth == 2]
