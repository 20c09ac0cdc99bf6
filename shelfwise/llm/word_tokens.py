"""Token ids of a BPE vocabulary with word ends, for many texts at once.

Such a tokenizer lowers the case, drops white space and encodes each word by
itself, so equal words have equal ids.  Each portion of texts is split at
spaces, its distinct words are encoded once, and their ids are put together by
array operations.  ``tiktoken`` does the merging: a space stands for the word
end, as it can't occur within a word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

WORD_END = "</w>"
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS = regex.compile(WORD_PATTERN)
MARK = "A"  # parts distinct words; lower-cased text has no such letter
PORTION = 8_000_000  # bytes of text that are encoded at once


class WordTokenizer:
    """Encodes texts by the ``tokenizer.json`` at ``path``; refuses files that split or change texts otherwise."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (steps != ["NFC", "Replace", "Lowercase"] or spec["model"].get("end_of_word_suffix") != WORD_END
                or splits[0].get("pattern") != {"Regex": WORD_PATTERN}):
            raise ValueError(f"{path} is no lower-casing BPE tokenizer with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # The vocabulary writes bytes as printable characters: printable Latin-1
        # bytes as themselves, the others in order from U+0100.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                word = token.removesuffix(WORD_END)
                ranks[bytes(byte_of[c] for c in word) + b" " * (word != token)] = i
        self.mark = ranks[MARK.encode() + b" "]
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids (uint32) of each text; a null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy()) // PORTION
        for first, size in zip(*np.unique(ends, return_index=True, return_counts=True)[1:], strict=True):
            yield from self._encode_portion(texts.slice(first, size))

    def _encode_portion(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for content in self.special:  # special tokens stand by themselves
            texts = pc.replace_substring(texts, content, f" {content} ")
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        ids, start, length = self._encode_words(words.dictionary)
        at = words.indices.to_numpy()
        size = length[at]
        end = np.cumsum(size)
        joined = ids[np.repeat(start[at] - end + size, size) + np.arange(size.sum())]
        word_ends = np.cumsum(pc.list_value_length(split).to_numpy())
        yield from np.split(joined, end[word_ends[:-1] - 1])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, start, length): word ``i`` has ``ids[start[i]:start[i] + length[i]]``."""
        text = unicodedata.normalize("NFC", " ".join(words.to_pylist()) + " ")
        text = text.replace("Σ", "σ").lower()  # letter by letter, without the final form of sigma
        parts = WORDS.findall(text.replace(" ", f" {MARK} "))
        ids = self.encoding.encode_to_numpy(" ".join([*parts, ""]))
        marks = np.flatnonzero(ids == self.mark)
        start = np.concatenate([[0], marks[:-1] + 1])
        length = marks - start
        for content, i in self.special.items():
            at = pc.index(words, content).as_py()
            if at >= 0:
                start[at], length[at] = len(ids), 1
                ids = np.append(ids, i)
        return ids.astype("<u4"), start, length
