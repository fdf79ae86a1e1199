"""Batch encoding of texts to token ids using a ``tokenizers`` vocabulary file."""

import json
import re
from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from calmroads.llm.arrays import lengths_to_offsets, ranges
from calmroads.llm.memo import HashCache
from calmroads.llm.text import split_on_whitespace
from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_CACHED_IDS = 1 << 24

# Pre-tokenizers that drop whitespace and split letters from punctuation, and normalizers that preserve those splits.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def supports_per_word_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding each word from ``split_on_whitespace`` is guaranteed to match encoding the whole text."""
    config = json.loads(tokenizer_json)
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in _WORD_PRE_TOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )


class TokenEncoder:
    """Encodes whole texts without adding special tokens.

    With ``by_word``, each distinct word is encoded once and cached, which is several times faster than encoding whole
    texts. The cache is keyed by a 64-bit word hash and is cleared completely when full.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = by_word
        self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = HashCache(np.int64), array("I")

    def _append_ids(self, strings: list[str], ids: array) -> np.ndarray:
        """Append each string's token ids to ``ids`` and return the offsets that delimit them."""
        offsets = [len(ids)]
        for batch in batched(strings, 128):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            offsets = self._append_ids(texts.to_pylist(), ids := array("I"))
            return np.array(ids, np.uint32), offsets
        if not self.known.room or len(self.known_ids) > _MAX_CACHED_IDS:
            self._forget()
        words = split_on_whitespace(texts)

        def encode_uncached(indices: np.ndarray) -> np.ndarray:
            offsets = self._append_ids(words.strings(indices), self.known_ids)
            return offsets[:-1] << 32 | np.diff(offsets)

        packed_spans = self.known.recall(words.hashes, encode_uncached)
        lengths = packed_spans & 0xFFFFFFFF
        ids = np.frombuffer(self.known_ids, np.uint32).take(
            ranges(packed_spans >> 32, lengths)
        )
        return ids, lengths_to_offsets(lengths)[words.word_offsets]
