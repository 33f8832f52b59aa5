"""Encode text to the same token IDs as ``tokenizers``, without adding special tokens."""

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Byte-level pre-tokenization pattern, which splits text into words before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space after a non-whitespace character always starts a new pre-token, so it is a safe split.
_SEGMENT_PATTERN = re.compile(r".{1,65536}.*?(?:(?<=\S)(?= )|\Z)", re.DOTALL)
_MAX_TIKTOKEN_LENGTH = 500_000


class BytePairEncoder:
    """A tokenizer loaded from the contents of its JSON file.

    Standard byte-level BPE uses ``tiktoken``, which produces the same IDs five times as fast but
    overflows its stack on a million consecutive spaces. Other cases fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: bytes):
        self._content = tokenizer_json
        self._general: Tokenizer | None = None
        self._fast = _build_tiktoken_encoding(json.loads(tokenizer_json))

    def encode(self, text: str) -> np.ndarray:
        needs_split = self._fast and len(text) > _MAX_TIKTOKEN_LENGTH
        segments = _SEGMENT_PATTERN.findall(text) if needs_split else [text]
        return np.concatenate([self._ids(segment) for segment in segments])

    def _ids(self, text: str) -> np.ndarray:
        if self._fast and len(text) <= _MAX_TIKTOKEN_LENGTH:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        self._general = self._general or Tokenizer.from_buffer(self._content)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert standard byte-level BPE with IDs in merge order to ``tiktoken``, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added = config["added_tokens"]
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    is_standard_byte_level = required_options.items() <= (pre_tokenizer or {}).items()
    if config["normalizer"] or model["type"] != "BPE" or not is_standard_byte_level:
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    has_match_options = any(
        tok["lstrip"] or tok["rstrip"] or tok["single_word"] for tok in added
    )
    if has_match_options or merge_ids != sorted(merge_ids):
        return None

    # The vocab stores printable bytes as Latin-1 characters and maps the rest to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
    )
    special = {tok["content"]: tok["id"] for tok in added}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "file",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special,
    )
