"""Byte-level BPE encoding and decoding with a local rank file.

Every match of the split pattern is encoded by itself.  Long texts are first cut at places where
a match must end whatever follows, so that the pattern never runs over a very long string; the ids
are the same as those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import Column

from adyield.llm.batches import column_function

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 1 << 16

# Unicode white space, as the split pattern's \s has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_SPACE = re.compile(f"[{SPACE}]{{4096,}}")
# A match ends between a visible character and a blank, and where a run of ASCII letters or digits ends.
SAFE_BOUNDARY = re.compile(rf"(?<=[^{SPACE}\x1c-\x1f])(?=[ \n])|(?<=[A-Za-z])(?=[\x00-@\[-`{{-\x7f])|(?<=[0-9])(?=[\x00-/:-\x7f])")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, split_pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return tiktoken.Encoding("local", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = PART_CHARS):
    """Consecutive parts of text, cut at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if not cut or cut.start() == len(text):
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    """The token ids of a whole text, without special tokens; none for a null or empty text."""
    ids, start = [], 0

    def visible(piece: str):
        ids.extend(encoding.encode_to_numpy(part, disallowed_special=()) for part in safe_parts(piece) if part)

    text = text or ""
    for run in LONG_SPACE.finditer(text):
        # The pattern takes a run of white space as one match, without its last character if text follows.
        end = run.end() if run.end() == len(text) else run.end() - 1
        visible(text[start:run.start()])
        ids.append(np.array(encoding._encode_single_piece(text[run.start():end]), dtype=np.uint32))
        start = end
    visible(text[start:])
    return np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, dtype=np.int32)


def encode(text: Column | str, rank_file: str) -> Column:
    """Token ids (array<int>) of every text.  rank_file must exist on every machine."""
    return column_function(lambda t: encode_text(t, load_encoding(rank_file)), "array<int>")(text)


def decode(ids: Column | str, rank_file: str) -> Column:
    """The raw bytes that the ids stand for; no bytes for null."""
    return column_function(lambda r: b"" if r is None else load_encoding(rank_file).decode_bytes(r.tolist()), "binary")(ids)
