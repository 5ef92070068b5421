"""Batch tokenization with a byte-level BPE tokenizer file, encoding each distinct word only once per batch."""

import json
from itertools import chain

import numpy as np
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from newslake.llm.ragged import Ragged

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to their own code points; the rest are remapped in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_REMAPPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# A space followed by up to 100 characters of Latin, Greek or Cyrillic text with no trailing whitespace.
_SIMPLE_WORD_PATTERN = r"^ [\n!-~\x{A1}-\x{52F}]{0,99}[!-~\x{A1}-\x{52F}]$"


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


def _is_plain_bpe(config: dict) -> bool:
    """Return whether the tokenizer only splits on ``_SPLIT_PATTERN`` and applies merges in token ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        model.get("dropout"),
        model.get("end_of_word_suffix"),
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in config["added_tokens"]
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(unsupported) and merged_ids == sorted(merged_ids)


class BatchTokenizer:
    """Produces the same token IDs as ``tokenizers`` for a given tokenizer JSON, without adding special tokens.

    Plain byte-level BPE never merges across the boundary at a word's leading space, so texts are split there and each
    distinct word is encoded once. Simple words use ``tiktoken`` with the same vocabulary, which is several times faster.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._general = Tokenizer.from_str(tokenizer_json)
        self._general.no_truncation()
        self._general.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._fast = None
        if _is_plain_bpe(config):
            vocabulary = {
                token: rank
                for token, rank in config["model"]["vocab"].items()
                if token not in self._added
            }
            ranks = {token_to_bytes(token): rank for token, rank in vocabulary.items()}
            self._fast = tiktoken.Encoding(
                "plain",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))
            self._opens_word = np.arange(256) > ord(" ")
            self._opens_word[
                [
                    *_UNICODE_SPACE_LEAD_BYTES,
                    *(token.encode()[0] for token in self._added),
                ]
            ] = False

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as uint32 token IDs."""
        if self._fast is None:
            return self._encode_singly(texts)
        is_word_boundary = np.zeros(len(texts.values), bool)
        is_word_boundary[:-1] = (texts.values[:-1] == ord(" ")) & self._opens_word[
            texts.values[1:]
        ]
        words, text_offsets = texts.cut(is_word_boundary)
        unique_words, inverse_indices = words.distinct()

        word_strings = unique_words.to_strings()
        is_simple = np.array(
            pc.match_substring_regex(word_strings, _SIMPLE_WORD_PATTERN)
        )
        for token in self._added:
            is_simple &= ~np.asarray(pc.match_substring(word_strings, token))
        fast_indices = np.flatnonzero(is_simple)
        slow_indices = np.flatnonzero(~is_simple)
        ids = Ragged.stacked(
            [
                self._encode_together(unique_words.take(fast_indices)),
                self._encode_singly(unique_words.take(slow_indices)),
            ]
        )
        inverse_permutation = np.argsort(
            np.concatenate([fast_indices, slow_indices]), kind="stable"
        )
        return ids.take(inverse_permutation[inverse_indices]).joined(text_offsets)

    def _encode_together(self, words: Ragged) -> Ragged:
        ids = self._fast.encode_to_numpy(words.values.tobytes().decode()).astype("<u4")
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), words.offsets, side="right"
            ),
        )

    def _encode_singly(self, texts: Ragged) -> Ragged:
        strings = (text.tobytes().decode(errors="replace") for text in texts)
        ids = [
            self._general.encode(string, add_special_tokens=False).ids
            for string in strings
        ]
        return Ragged.of_lengths(
            np.fromiter(chain.from_iterable(ids), "<u4"), [len(row) for row in ids]
        )
