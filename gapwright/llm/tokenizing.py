"""Encode texts with a ``tokenizers`` file, using a cache to avoid encoding every text in full.

Two common tokenizer families never merge across the start of a word, and words repeat heavily in
a corpus. Texts are therefore split into fragments at points where the tokenizer is guaranteed to
split too, and only fragments missing from the worker's cache are passed to the library. All other
tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gapwright.llm.arrays import to_binary_array, build_binary_array, flatten_bytes

_MAX_CACHE_BYTES = 48 << 20
_SCAN_BYTES = 1 << 18
_FRAGMENTS_PER_CALL = 512
# Upper bound for Latin, Greek and Cyrillic letters, which normalize individually and never combine.
_ALPHABETS_END = 0x530
_SEPARATOR = "\0"
_ID_LIST_TYPE = pa.large_list(pa.uint32())

# Preprocessing steps of the two supported families, as they appear in tokenizer files:
# byte-level BPE, and lowercasing BPE with end-of-word suffixes.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_preprocessing_steps(definition: dict) -> list[dict]:
    """Return the normalizers and pre-tokenizers, omitting settings that do not affect token ids."""
    steps = []
    for section, list_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(section):
            steps += step.get(list_key, [step])
    return [
        {key: step[key] for key in step.keys() - {"trim_offsets"}} for step in steps
    ]


def is_byte_level(definition: dict) -> bool:
    return get_preprocessing_steps(definition) == [_BYTE_LEVEL]


def read_definition(path: str) -> str:
    """Read a tokenizer file. Dropout is rejected because it makes retries nondeterministic."""
    content = Path(path).read_text(encoding="utf-8")
    if json.loads(content)["model"].get("dropout"):
        raise ValueError(f"{path} encodes at random, which is not supported")
    return content


def splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether encoding a text's fragments gives the same ids as encoding the whole text."""
    if (
        not is_byte_level(definition)
        and get_preprocessing_steps(definition) != _WORD_LEVEL
    ):
        return False
    for token in definition["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        is_word = token["content"].lstrip(" ").isalpha()
        if (
            any(token[flag] for flag in flags)
            or is_word
            or _find_safe_split_points(token_bytes).any()
        ):
            return False
    return True


def byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Visible bytes map to themselves, others to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where both tokenizer families split, regardless of context.

    These are a space or line feed after non-whitespace, a letter after such a line feed, and a
    period or comma after a letter. Split points that require UTF-8 decoding to detect are skipped.
    """
    prev_byte = np.append(np.uint8(0), data)[:-1]
    is_ascii_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # U+00C0 to U+00FF are all letters except for two symbols. All non-ASCII whitespace ends in a
    # byte from 0x80 to 0xAF, and none falls between U+00C0 and U+07FF.
    ends_letter = is_ascii_letter | ((prev_byte == 0xC3) & (data | 0x20 != 0xB7))
    ends_non_space = ((data > 0x20) & (data < 0x80)) | (data > 0xAF)
    ends_non_space |= (prev_byte > 0xC2) & (prev_byte < 0xE0)
    is_line_break = ends_non_space[:-1] & (data[1:] == ord("\n"))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_line_break | (ends_non_space[:-1] & (data[1:] == ord(" ")))
    split_mask[1:-1] |= ends_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    split_mask[2:-1] |= is_line_break[:-1] & is_ascii_letter[2:]
    return split_mask


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _FragmentEncoder:
    """Encodes short texts through two fast paths: one for plain words and one for the rest."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._separating = _load_tokenizer(definition)
        self._separating.add_special_tokens([_SEPARATOR])
        alphabet = {
            c: self._spelled(c) for c in map(chr, range(_ALPHABETS_END)) if c.isalpha()
        }
        letters = {
            letter: pieces[0] for letter, pieces in alphabet.items() if len(pieces) == 1
        }
        self._plain_word = f"^ ?[{''.join(letters)}]+$"
        self._spelling = str.maketrans(letters | {" ": "".join(self._spelled(" "))})

    def encode(self, fragments: pa.Array) -> pa.BinaryArray:
        """Return each fragment's ids as packed 32-bit integers, the cheapest form to copy."""
        texts = fragments.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        word_rows = np.flatnonzero(is_word)
        other_rows = np.flatnonzero(~is_word)
        chunks = [
            encode_fn(
                texts.take(rows[start : start + _FRAGMENTS_PER_CALL])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encode_fn, rows in (
                (self._encode_words, word_rows),
                (self._encode_others, other_rows),
            )
            for start in range(0, len(rows), _FRAGMENTS_PER_CALL)
        ]
        id_lists = pa.chunked_array(chunks, _ID_LIST_TYPE).combine_chunks()
        encoded = build_binary_array(
            id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        ).cast(pa.binary())
        return encoded.take(np.argsort(np.append(word_rows, other_rows), kind="stable"))

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode plain words directly with the model, since each is a single pre-token."""
        tokenize = self._separating.model.tokenize
        char_map = self._spelling
        ids = [
            [token.id for token in tokenize(word.translate(char_map))] for word in words
        ]
        return pa.array(ids, _ID_LIST_TYPE)

    def _encode_others(self, texts: list[str]) -> pa.LargeListArray:
        """Encode texts in one call, joined by a separator token, or singly if any contains it."""
        joined = _SEPARATOR.join([*texts, ""])
        if joined.count(_SEPARATOR) > len(texts):
            ids_per_text = [
                self._unchanged.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
            return pa.array(ids_per_text, _ID_LIST_TYPE)
        (encoding,) = self._separating.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        separator_indices = np.flatnonzero(
            ids == self._separating.token_to_id(_SEPARATOR)
        )
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separator_indices))

    @cached_property
    def _unchanged(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def _spelled(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces that the model receives."""
        if normalizer := self._separating.normalizer:
            text = normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._separating.pre_tokenizer.pre_tokenize_str(text)
        ]


class CachedEncoder:
    """Batched, cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(
        self, definition: str, max_cache_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        self._library = _FragmentEncoder(definition)
        self._max_cache_bytes = max_cache_bytes
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and the text offsets."""
        if self._fragments.nbytes + self._ids.nbytes > self._max_cache_bytes:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        splits = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _SCAN_BYTES):
            splits[start : start + _SCAN_BYTES + 1] = _find_safe_split_points(
                data[start : start + _SCAN_BYTES]
            )
        splits[text_offsets] = True
        splits = np.flatnonzero(splits)
        fragments = build_binary_array(data, splits).dictionary_encode()
        fragment_ids = self._look_up(fragments.dictionary.cast(pa.binary()))
        # The allocator would otherwise retain the memory of every stale copy of the cache.
        pa.default_memory_pool().release_unused()
        encoded, byte_offsets = flatten_bytes(
            to_binary_array(fragment_ids).take(fragments.indices)
        )
        offsets = byte_offsets[np.searchsorted(splits, text_offsets)] // 4
        ids = np.insert(encoded.view(np.uint32), offsets[1:], end_id)
        del fragments, fragment_ids, encoded
        pa.default_memory_pool().release_unused()
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self._fragments = self._ids = pa.array([], pa.binary())

    def _look_up(self, fragments: pa.Array) -> pa.BinaryArray:
        input_indices = pc.index_in(self._fragments, fragments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        new_fragments = fragments.take(misses)
        self._fragments = pa.concat_arrays([self._fragments, new_fragments])
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays([self._ids, self._library.encode(new_fragments)])
        return self._ids.take(cache_indices)


class WholeTextEncoder:
    """Uncached fallback for ``CachedEncoder``, for tokenizers with no known safe split points."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = _load_tokenizer(definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        ids_per_text = [
            np.array([*encode(text.as_py() or "").ids, end_id], np.uint32)
            for text in texts
        ]
        id_lists = pa.array(ids_per_text, _ID_LIST_TYPE)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


@lru_cache(maxsize=1)
def cached_encoder(definition: str) -> CachedEncoder | WholeTextEncoder:
    """Return this worker process's encoder, cached to reuse encoded fragments across tasks."""
    encoder_cls = (
        CachedEncoder
        if splits_at_word_boundaries(json.loads(definition))
        else WholeTextEncoder
    )
    return encoder_cls(definition)
