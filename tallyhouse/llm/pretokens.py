"""Split text into pre-tokens, the units within which a BPE tokenizer applies merges.

The output is "marked" text: the UTF-8 bytes of each pre-token followed by the END delimiter.
Special tokens are also prefixed with SPECIAL. Neither byte occurs in valid UTF-8, so marked text
can be split at any offset without losing pre-token boundaries.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Mapping
from functools import cache
from typing import Any

import regex
import tokenizers

from tallyhouse.llm.texts import Texts

END, SPECIAL = b"\xff", b"\xfe"
_END, _SPECIAL = (marker.decode(errors="surrogateescape") for marker in (END, SPECIAL))

# Byte-level vocabularies map printable bytes to the same code point, and the rest to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
)

# The built-in split pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


class PreTokenizer:
    """Applies the special tokens, normalizer and split pattern of a `tokenizers` JSON file.

    Character categories and composition rules depend on the Unicode version. Text containing a
    version-dependent character therefore falls back to the `tokenizers` library, which is the
    reference implementation but several times slower.
    """

    def __init__(self, spec: Mapping[str, Any]):
        for token in spec["added_tokens"]:
            if any(
                token[option]
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            ):
                raise ValueError(
                    f"The options of the token {token['content']} are not supported"
                )
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        self._normalizers = _get_component_steps(spec["normalizer"], "normalizers")
        self._pattern = regex.compile(_get_split_pattern(spec["pre_tokenizer"]))
        empty_model_spec = {**spec, "model": {"type": "BPE", "vocab": {}, "merges": []}}
        self._library = tokenizers.Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalize("")

    def mark(self, texts: Texts) -> Texts:
        """Pre-tokenize each text and return it with boundary markers inserted."""
        return Texts.joining(map(self._mark, texts.strings()))

    def _mark(self, text: str) -> bytes:
        pre_tokens = []
        for index, part in enumerate(self._specials.split(text)):
            pre_tokens += [_SPECIAL + part] if index % 2 else self._split(part)
        return _END.join([*pre_tokens, ""]).encode(errors="surrogateescape")

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _unicode_version_dependent_pattern().search(text):
            return self._pattern.findall(self._normalize(text))
        if self._normalizers:
            text = self._library.normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [token_bytes(pre_token).decode() for pre_token, _ in pre_tokens]

    def _normalize(self, text: str) -> str:
        for step in self._normalizers:
            match step:
                case {"type": "NFC"}:
                    text = unicodedata.normalize("NFC", text)
                case {"type": "Lowercase"}:
                    # Match per-character lowercasing, which does not apply the final-sigma rule.
                    text = text.replace("Σ", "σ").lower()
                case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                    text = _irregular_whitespace_pattern().sub(" ", text)
                case _:
                    raise ValueError(f"The normalizer {step} is not supported")
        return text


def _get_component_steps(
    component: Mapping[str, Any] | None, sequence_key: str
) -> list[Mapping[str, Any]]:
    return [] if component is None else component.get(sequence_key, [component])


def _get_split_pattern(pre_tokenizer: Mapping[str, Any] | None) -> str:
    match _get_component_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"The pre-tokenizer {pre_tokenizer} is not supported")


@cache
def _irregular_whitespace_pattern() -> re.Pattern[str]:
    """Return a regex matching any run of Unicode whitespace other than a single space."""
    space = r"[^\S\x1c-\x1f]"
    return re.compile(f"{space}(?:{space}+|(?<! ))")


@cache
def _unicode_version_dependent_pattern() -> re.Pattern[str]:
    """Return a regex matching characters whose handling may depend on the Unicode version.

    Only pictographs and BMP characters with the same major category as in Unicode 3.2 are excluded.
    """
    old_category = unicodedata.ucd_3_2_0.category
    new_category = unicodedata.category
    bmp_chars = map(chr, range(0x10000))
    stable_chars = "".join(
        c
        for c in bmp_chars
        if old_category(c) != "Cn" and old_category(c)[0] == new_category(c)[0]
    )
    return re.compile(f"[^{re.escape(stable_chars)}\U0001f300-\U0001faff]")
