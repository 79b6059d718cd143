"""Count tokens with a byte-level BPE tokenizer compiled into two deterministic transducers.

The *splitter* implements the pre-tokenizer regex and marks the start of each piece (pre-token).
Texts are split into chunks and each chunk is run from all states at once. A parallel prefix scan
then composes the resulting state maps to find the actual start state of each chunk.

The *merger* implements the BPE merge rules. It reads the bytes of a piece, and each transition
emits the number of tokens finalized by that byte. Its states are compiled lazily, since a corpus
reaches only a small fraction of them.
"""

from __future__ import annotations

import json
import re
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from gapwright.llm.arrays import (
    to_binary_array,
    build_binary_array,
    flatten_bytes,
    iter_slices,
)
from gapwright.llm.cluster import ship_package
from gapwright.llm.tokenizing import (
    byte_alphabet,
    splits_at_word_boundaries,
    is_byte_level,
    read_definition,
)

# Letters used in the contractions 's 't 'm 'd, 're 've and 'll get their own symbols.
_Symbol = IntEnum(
    "_Symbol", "END LETTER STMD RV E L DIGIT MARK QUOTE SPACE BLANK", start=0
)
_State = IntEnum(
    "_State", "START LETTERS DIGITS MARKS QUOTE NEED_E NEED_L SPACE BLANK", start=0
)
_SYMBOL_BY_NAME = {
    "stmd": _Symbol.STMD,
    "rv": _Symbol.RV,
    "e": _Symbol.E,
    "l": _Symbol.L,
    "'": _Symbol.QUOTE,
    " ": _Symbol.SPACE,
}
_INITIAL_STATE_BY_SYMBOL = {
    _Symbol.END: _State.START,
    _Symbol.DIGIT: _State.DIGITS,
    _Symbol.MARK: _State.MARKS,
    _Symbol.QUOTE: _State.QUOTE,
    _Symbol.SPACE: _State.SPACE,
    _Symbol.BLANK: _State.BLANK,
}
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _Symbol.STMD): _State.START,
    (_State.QUOTE, _Symbol.RV): _State.NEED_E,
    (_State.QUOTE, _Symbol.L): _State.NEED_L,
    (_State.NEED_E, _Symbol.E): _State.START,
    (_State.NEED_L, _Symbol.L): _State.START,
}
# Splitter output flags: a piece starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEFORE = 1, 2
_CHUNK_CHARACTERS = 128
_UNSEEN = 255
_MAX_TRANSITIONS = 1_000_000


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` without adding special tokens.

    A special token that appears in a text counts as one token. Null or empty texts count as zero.
    Each row is counted independently and without truncation, regardless of ids or duplicates.
    """
    definition_json = read_definition(tokenizer_path)
    definition = json.loads(definition_json)
    model = definition["model"]
    unsupported_options = (
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if not (
        is_plain_bpe
        and is_byte_level(definition)
        and splits_at_word_boundaries(definition)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    ship_package(documents.sparkSession)
    definition_bc = documents.sparkSession.sparkContext.broadcast(definition_json)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = _get_cached_counter(definition_bc.value)
        return pa.array(
            np.concatenate([counter.count(texts[rows]) for rows in iter_slices(texts)])
        )

    return documents.withColumn("n_tokens", n_tokens("text"))


def _split_transition(state: _State, symbol: _Symbol) -> tuple[_State, int]:
    """Return the splitter's next state and the split flags it emits."""
    initial_state = _INITIAL_STATE_BY_SYMBOL.get(symbol, _State.LETTERS)
    run_state = _State.MARKS if symbol == _Symbol.QUOTE else initial_state
    if (state, symbol) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, symbol], 0
    if state == _State.QUOTE:
        return _split_transition(_State.MARKS, symbol)
    if state in (_State.NEED_E, _State.NEED_L):
        next_state, split_flags = _split_transition(_State.LETTERS, symbol)
        return next_state, split_flags | _CUT_BEFORE
    if state == _State.START or symbol == _Symbol.END:
        return initial_state, _CUT_HERE
    if state in (_State.SPACE, _State.BLANK):
        # Split off the last whitespace character: a space joins the next piece, others stand alone.
        if initial_state in (_State.SPACE, _State.BLANK):
            return initial_state, 0
        return (
            (run_state, _CUT_BEFORE)
            if state == _State.SPACE
            else (initial_state, _CUT_BEFORE | _CUT_HERE)
        )
    return (state, 0) if run_state == state else (initial_state, _CUT_HERE)


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Run a prefix scan in O(log n) steps: output row ``i`` composes state maps ``0`` to ``i``."""
    state_maps, stride = state_maps.copy(), 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class Splitter:
    """Splits texts into the same pieces as the byte-level pre-tokenizer regex."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._pre_tokenizer = tokenizer.pre_tokenizer
        transitions = [
            _split_transition(state, symbol) for symbol in _Symbol for state in _State
        ]
        self._next, self._cuts = np.array(transitions, np.uint8).T.copy()
        self._symbols = np.full(0x110000, _UNSEEN, np.uint8)
        for characters, symbol in _SYMBOL_BY_NAME.items():
            self._symbols[list(characters.encode())] = symbol

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the final end offset."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = np.searchsorted(char_offsets, text_offsets[1:])
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        split_flags = self._run(
            np.insert(self._classify(code_points), text_ends, _Symbol.END)
        )
        split_flags[:-1] |= split_flags[1:] // _CUT_BEFORE
        is_piece_start = np.delete(
            split_flags & _CUT_HERE, text_ends + np.arange(len(text_ends))
        )
        return np.append(
            char_offsets[np.flatnonzero(is_piece_start.view(bool))], len(data)
        )

    def _run(self, symbols: np.ndarray) -> np.ndarray:
        padded = np.pad(symbols * len(_State), (0, -len(symbols) % _CHUNK_CHARACTERS))
        steps = padded.reshape(-1, _CHUNK_CHARACTERS).T.copy()
        state_maps = np.arange(len(_State), dtype=np.uint8)[:, None]
        for step in steps:
            state_maps = self._next.take(step + state_maps)
        states = np.insert(
            compose_prefixes(state_maps.T)[:-1, _State.START], 0, _State.START
        )
        for step in steps:
            step += states
            states = self._next.take(step)
        return self._cuts.take(steps.T.ravel()[: len(symbols)])

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._symbols.take(code_points)
        unseen_indices = np.flatnonzero(symbols == _UNSEEN)
        for code_point in np.unique(code_points[unseen_indices]):
            self._symbols[code_point] = self._probe(chr(code_point))
        symbols[unseen_indices] = self._symbols[code_points[unseen_indices]]
        return symbols

    def _probe(self, character: str) -> _Symbol:
        """Classify a character by probing the pre-tokenizer, to match its Unicode version."""
        for prefix, symbol in (
            ("a", _Symbol.LETTER),
            ("0", _Symbol.DIGIT),
            ("!", _Symbol.MARK),
        ):
            if len(self._pre_tokenizer.pre_tokenize_str(prefix + character)) == 1:
                return symbol
        return _Symbol.BLANK


class Merger:
    """Counts the tokens in a piece. Each state is a suffix that later merges can still change."""

    def __init__(
        self, tokenizer: Tokenizer, max_transitions: int = _MAX_TRANSITIONS
    ) -> None:
        self._model = tokenizer.model
        self._alphabet = byte_alphabet()
        self._max_transitions = max_transitions
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._unfinished = {
            token[:end] for token in vocabulary for end in range(len(token))
        }
        self._token_ends = lru_cache(1 << 16)(self._find_token_ends)
        self._reset()

    def count(self, piece: bytes) -> int:
        if len(self._transitions) > self._max_transitions:
            self._reset()
        # States are multiples of 256, so state + byte is a unique transition key. The value packs
        # the next state and the number of emitted tokens in the same way.
        transitions = self._transitions
        state = 0
        total = 0
        for byte in piece:
            transition = transitions.get(state + byte) or self._compile(state, byte)
            emitted = transition & 255
            state = transition - emitted
            total += emitted
        return total + self._emitted_at_end[state >> 8]

    def _reset(self) -> None:
        self._transitions: dict[int, int] = {}
        self._states, self._pending, self._emitted_at_end = {"": 0}, [""], [0]

    def _compile(self, state: int, byte: int) -> int:
        """Compute and cache one transition.

        For any continuation, there is a token boundary at some position where the remaining text
        is a proper prefix of a vocabulary token, and the text before it tokenizes independently.
        The leading tokens common to all such candidate tokenizations are therefore final.
        """
        text = self._pending[state >> 8] + self._alphabet[byte]
        boundaries = [
            end for end in range(len(text) + 1) if text[end:] in self._unfinished
        ]
        tokenizations = [self._token_ends(text[:end]) for end in boundaries]
        final_ends = commonprefix(tokenizations)
        pending = text[final_ends[-1] :] if final_ends else text
        if pending not in self._states:
            self._states[pending] = len(self._pending) << 8
            self._pending.append(pending)
            self._emitted_at_end.append(len(tokenizations[-1]) - len(final_ends))
        transition = self._transitions[state + byte] = self._states[pending] + len(
            final_ends
        )
        return transition

    def _find_token_ends(self, text: str) -> tuple[int, ...]:
        return tuple(
            accumulate([len(token.value) for token in self._model.tokenize(text)])
        )


class TokenCounter:
    """Counts tokens by running the splitter and merger on the segments between special tokens."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._splitter = Splitter(tokenizer)
        self._merger = Merger(tokenizer)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or r"\z."
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = pc.split_pattern_regex(to_binary_array(texts), self._special)
        data, segment_offsets = flatten_bytes(segments.values)
        offsets = self._splitter.piece_offsets(data, segment_offsets)
        pieces = build_binary_array(data, offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._merger.count, unique_pieces), np.int64, len(unique_pieces)
        )
        cumulative_counts = np.append(0, np.cumsum(counts[pieces.indices.to_numpy()]))
        first_segments = segments.offsets.to_numpy()
        first_pieces = np.searchsorted(offsets, segment_offsets[first_segments])
        return np.diff(cumulative_counts[first_pieces]) + np.diff(first_segments) - 1


@lru_cache(maxsize=1)
def _get_cached_counter(definition: str) -> TokenCounter:
    """Return this worker process's counter, cached to reuse compiled states across tasks."""
    return TokenCounter(definition)
