"""Split texts at a tokenizer's pre-token boundaries so each span can be encoded independently."""

import json
import re
import string
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

from tillhouse.llm.support.texts import CharacterClassifier, Spans, Texts

# Contraction suffixes that byte-level tokenizers keep attached to the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The split rule of word-level tokenizers that drop whitespace, and the normalizers they use.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_SPACE = 0


def get_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[Texts], Spans]:
    """Return a function that splits texts into spans that encode to the same ids as the full text.

    Unrecognized tokenizer configurations fall back to one span per text, which is always correct.
    """
    config = json.loads(tokenizer.to_str())
    added_tokens = config["added_tokens"]
    if any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    ):
        return Texts.whole
    if any(
        token["normalized"] or re.search(r"\s", token["content"])
        for token in added_tokens
    ):
        return Texts.whole
    special_tokens = [token["content"] for token in added_tokens]
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            if not normalizers:
                return _ByteLevelPreTokenizer(tokenizer, special_tokens)
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            if split == _WORD_SPLIT and all(
                step in _WORD_NORMALIZERS for step in normalizers
            ):
                return _WordPreTokenizer(special_tokens)
    return Texts.whole


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


class _WordPreTokenizer:
    """Splits on whitespace, and between an ASCII letter and the punctuation that follows it."""

    def __init__(self, special_tokens: list[str]) -> None:
        punctuation = set(string.punctuation).difference(*special_tokens)
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))

    def __call__(self, texts: Texts) -> Spans:
        is_punct = np.frombuffer(texts.data.tobytes().translate(self._is_mark), bool)
        is_letter = (texts.data | 32) - ord("a") < 26
        return texts.runs(
            texts.is_word_byte(), np.flatnonzero(is_letter[:-1] & is_punct[1:]) + 1
        )


class _ByteLevelPreTokenizer:
    """Splits texts into byte-level BPE pre-tokens.

    Pre-tokens are special tokens, contractions, whitespace, and runs of letters, digits or other
    characters. Each run includes its leading space.
    """

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = CharacterClassifier(self._kind_of)
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def _kind_of(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode tables may differ from Python's."""
        for char_class, probe in enumerate("a1!", start=_SPACE + 1):
            if len(self._split(probe + character)) == 1:
                return char_class
        return _SPACE

    def __call__(self, texts: Texts) -> Spans:
        data, size = texts.data, len(texts.data)
        special_spans = self._special_spans(texts)
        is_segment_end = np.zeros(len(texts.padded), bool)
        is_segment_end[texts.offsets] = True
        is_segment_end[[offset for span in special_spans for offset in span]] = True

        char_classes = self._kinds.of_bytes(texts)
        is_boundary = is_segment_end.copy()
        is_boundary[1:size] |= (char_classes[1:] != char_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_segment_end[1:size]
        )
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:size])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, start=1):
                matches = matches[
                    (texts.padded[matches + i] == byte) & ~is_segment_end[matches + i]
                ]
            is_boundary[matches + 1] = False
            is_boundary[matches + 1 + len(suffix)] = True
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary)
        return texts.spans(boundaries[:-1], boundaries[1:])

    def _special_spans(self, texts: Texts) -> list[tuple[int, int]]:
        content = memoryview(texts.data)
        if not (self._special and self._special.search(content)):
            return []
        text_bounds = zip(texts.offsets[:-1], texts.offsets[1:])
        return [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(content, *bounds)
        ]
