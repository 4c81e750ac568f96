"""Fast encoders that give the same ids as the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from fabscope.llm.pieces import with_odd_pieces

# The pattern by which byte-level BPE splits a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_bpe(definition: bytes) -> Callable[[str], np.ndarray]:
    """Encoder for a byte-level BPE file of the tokenizers library whose ids follow the order of its merges.

    tiktoken merges the same vocabulary several times faster. Special tokens
    found in a text are recognised, as the tokenizers library does by default.
    """
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    to_byte = byte_characters()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_str(definition.decode())

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # the pattern gives up on about a million blanks in a row; the slower library does not
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def word_edges(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the words of the texts ``raw[edges[i]:edges[i + 1]]`` begin, white space going with the word before it."""
    blank = np.isin(raw, [*b" \t\n\r"])
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[edges[:-1][edges[:-1] < len(raw)]] = True
    return np.append(np.flatnonzero(begins), len(raw))


def word_bpe(definition: bytes) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Ids, joined, and edges of lists of words, for a lower-casing BPE file whose words end with a marked character.

    No merge reaches over white space, so words can be encoded apart. They are
    merged by tiktoken, all at once, with a zero byte in place of the end mark.
    Words that hold a zero byte or a special token go through the tokenizers library.
    """
    tokenizer = Tokenizer.from_str(definition.decode())
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    to_byte = byte_characters()
    mark = parsed["model"]["end_of_word_suffix"]
    ranks = {
        bytes(to_byte[c] for c in token.removesuffix(mark)) + b"\0" * token.endswith(mark): i
        for token, i in parsed["model"]["vocab"].items() if token not in special}
    merges = tiktoken.Encoding("word-end", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
    normal = tokenizer.normalizer.normalize_str
    parts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def split(word: bytes) -> str:
        """The parts of the word in lower case, a zero byte after each."""
        word = word.rstrip(b" \t\n\r")
        if word.isalpha():  # ASCII letters only
            return word.lower().decode() + "\0"
        text = word.lower().decode() if word.isascii() else normal(word.decode())
        return "".join([p + "\0" for p in parts.findall(text)])

    def merge(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # two more zero bytes between words become two tokens of their own
        ids = merges.encode_to_numpy("\0\0".join(map(split, words)))
        between = ids == ranks[b"\0"]
        ends = np.flatnonzero(between)[:2 * len(words) - 2:2]
        return ids[~between], np.concatenate([[0], ends - 2 * np.arange(len(ends)), [len(ids) - np.count_nonzero(between)]])

    return with_odd_pieces(merge, lambda w: np.array(tokenizer.encode(w.decode(), add_special_tokens=False).ids, "<u4"), (b"\0", b"<|"))
