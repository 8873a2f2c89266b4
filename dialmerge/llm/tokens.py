"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A tokenizer first cuts a text into pieces (words, numbers, signs) and then
encodes every piece by itself.  Texts repeat most of their words, so here a
batch's distinct words are found first, cut where the tokenizer cuts, and each
worker remembers the ids of the pieces it has seen.  The tokenizer's own model
encodes the pieces.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

_PIECES = 1 << 19      # pieces a worker remembers before it starts afresh
_CHARACTERS = 1 << 22  # of text encoded at a time
#: How byte-level tokenizers cut: endings, then words, numbers and signs with a space before them, then white space.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Characters whose class may depend on the Unicode version; the tokenizer itself cuts words that hold one.
_RARE = regex.compile("[\x1c-\x1f\u0530-\U0010ffff]")
_INNER_SPACE = regex.compile(r"[^\S ]")


def load_spec(path: str) -> str:
    """The tokenizer file's text, which travels to the workers with the task."""
    return Path(path).read_text("utf-8")


@lru_cache(maxsize=2)
def encoder(spec: str) -> "Encoder":
    return Encoder(spec)


def portions(batch: pa.RecordBatch, text: str = "text"):
    """Parts of a batch with a bounded amount of text, or one longer text."""
    group = np.cumsum(pc.utf8_length(batch[text]).to_numpy(zero_copy_only=False), dtype=np.int64) // _CHARACTERS
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(group)]):
        yield batch.slice(start, end - start)


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Pieces(dict):
    """The ids of every piece asked for, as bytes."""

    def __init__(self, model, dtype):
        super().__init__()
        self.model, self.code, self.characters = model, dtype.char, _byte_characters()

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self.characters)
        self[piece] = ids = array(self.code, [t.id for t in self.model.tokenize(spelled)]).tobytes()
        return ids


class Encoder:
    """Encodes batches of texts as the tokenizer does; a special token's string in a text becomes that token."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        self.pattern = self._pattern(parts)
        self.pieces = _Pieces(self.tokenizer.model, self.dtype)

    def _pattern(self, parts: dict):
        """How the tokenizer cuts, if it cuts at every space; else None, and texts are encoded whole."""
        split, norm = parts.get("pre_tokenizer") or {}, parts.get("normalizer")
        self.joins_space = True  # a space belongs to the word after it; else white space is dropped
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or regex.search(r"\s", t["content"])
               for t in parts.get("added_tokens") or []):
            return None
        if split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and norm is None:
            return regex.compile(_BYTE_LEVEL)
        steps = split.get("pretokenizers") or []
        if [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"] \
                and not steps[1].get("use_regex", True) and not steps[1].get("add_prefix_space") \
                and [n["type"] for n in (norm or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"] \
                and norm["normalizers"][1] == {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}:
            self.joins_space = False
            return regex.compile(f"{steps[0]['pattern']['Regex']}| ")
        return None

    def forget(self) -> None:
        """Drop the pieces remembered so far."""
        self.pieces.clear()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def _odd(self, text: str) -> bool:
        """Whether only the tokenizer itself can be trusted to cut the text."""
        return bool(_RARE.search(text) or any(s in text for s in self.special)
                    or not self.joins_space and _INNER_SPACE.search(text))

    def _head(self, text: str) -> bytes:
        """The ids of a text's beginning, as bytes."""
        if self._odd(text):
            return self._whole(text)
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each follow a space, in one array, and how many belong to each."""
        text, odd = " " + " ".join(words), {}
        if self._odd(text):
            odd = {i: self._whole(" " + w) for i, w in enumerate(words) if self._odd(w)}
            text = " " + " ".join("a" if i in odd else w for i, w in enumerate(words))
        if not self.joins_space:
            text = self.tokenizer.normalizer.normalize_str(text)
            self.pieces[" "] = b""
        pieces = self.pattern.findall(text)
        found = list(map(self.pieces.__getitem__, pieces))
        first = np.flatnonzero(np.fromiter((p[0] == " " for p in pieces), bool, len(pieces)))
        for i, ids in odd.items():  # in place of the "a"
            found[first[i]] = ids
            if not self.joins_space:
                found[first[i] + 1] = b""
        sizes = np.add.reduceat(np.fromiter(map(len, found), np.int64, len(found)), first) // self.dtype.itemsize
        return np.frombuffer(b"".join(found), self.dtype), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and how many belong to each text.  There must be no NULL."""
        if self.pattern is None:
            found = [np.array(e.ids, self.dtype) for e in
                     self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.empty(0, self.dtype), *found]), np.array([len(f) for f in found], np.int64)
        if len(self.pieces) > _PIECES:
            self.forget()
        heads = [b""] * len(texts)
        if self.joins_space:
            # a text's first word follows no space; a text in which a space meets other white space is encoded in one go
            cut = [(t, "", "") if _LOOSE_SPACE.search(t) else t.partition(" ") for t in texts.to_pylist()]
            heads = [self._head(first) for first, _, _ in cut]
            parts = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cut], pa.string()), " ")
        else:
            parts = pc.ascii_split_whitespace(texts)
        offsets = parts.offsets.to_numpy().astype(np.int64)
        offsets -= offsets[0]
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        distinct = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        words = pc.binary_join(distinct, " ")[0].as_py().split(" ")
        ids, size = self._words([w or "a" for w in words])
        begin = np.cumsum(size) - size
        sizes = (size * np.fromiter(map(bool, words), bool, len(words)))[codes]
        after = np.cumsum(sizes)
        ids = ids[np.arange(sizes.sum()) + np.repeat(begin[codes] - after + sizes, sizes)]
        ends = np.concatenate([[0], after])[offsets]
        head = np.array([len(h) for h in heads], np.int64) // self.dtype.itemsize
        ids = np.insert(ids, np.repeat(ends[:-1], head), np.frombuffer(b"".join(heads), self.dtype))
        return ids, np.diff(ends) + head
