"""Compute exact token counts without tokenizing by running a finite-state transducer over text chunks in parallel.

A transducer is sequential, but its effect on a chunk is a map from entry state to exit state and emitted count, and
these maps compose associatively. All chunks of a block are therefore processed at once, and a parallel prefix scan
composes their maps (Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines", 2014). Per-character cost
and working memory do not grow with text length. Each task counts its own rows, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.frames import utf8_bytes
from shelfcast.llm.tasks import Columns, text_udf
from shelfcast.llm.transducer import PAD_SYMBOL, START, State, Transducer, Vocabulary

CHUNK = 256
# Number of preceding characters used to predict a chunk's entry state.
LOOKBACK = 16
BLOCK_CHARACTERS = 2**21
# A worker resets its transition table above this many states (about 150 MB). This costs time but does not affect counts.
MAX_STATES = 80_000


def count_tokens(docs_df: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, matching SentencePiece with this BPE model.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null or empty texts have
    zero bytes and tokens. Duplicate rows and null ids are counted like any other row, and other columns are ignored.
    """
    model = Path(model_file).read_bytes()
    _get_token_counter(
        model
    )  # Fail fast on an unsupported model, before any task starts.
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def count_batch(texts: list[bytes]) -> Columns:
        token_counts = _get_token_counter(broadcast_model.value).count(
            [text.decode(errors="replace") for text in texts]
        )
        return {"n_bytes": [len(text) for text in texts], "n_tokens": token_counts}

    counts = text_udf(count_batch, "n_bytes long, n_tokens long", BLOCK_CHARACTERS)(
        utf8_bytes()
    )
    return docs_df.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


@dataclass(frozen=True)
class _StateMaps:
    """State maps for all chunks, from sorted (chunk, entry state) ``keys`` to exit state and emitted count."""

    keys: np.ndarray
    exits: np.ndarray
    counts: np.ndarray


class TokenCounter:
    """Counts tokens in blocks of texts, caching compiled transitions across blocks."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._machine = Transducer(vocabulary)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's token count. Texts longer than a block are split, carrying state between blocks."""
        totals = np.zeros(len(texts), np.int64)
        active_states, offset = {
            row: START for row, text in enumerate(texts) if text
        }, 0
        while active_states:
            if len(self._machine.states) > MAX_STATES:
                self._machine = Transducer(self._vocabulary)
            prefix, end = (
                "" if offset else self._vocabulary.prefix
            ), offset + BLOCK_CHARACTERS
            rows = list(active_states)
            exit_states, counts = self._transduce(
                [prefix + texts[row][offset:end] for row in rows],
                [*active_states.values()],
            )
            totals[rows] += counts
            active_states, offset = {}, end
            for row, state_id in zip(rows, exit_states.tolist()):
                if len(texts[row]) > end:
                    active_states[row] = self._machine.states[state_id]
                else:
                    totals[row] += self._machine.pending(state_id)
        return totals

    def _transduce(
        self, texts: Sequence[str], entry_states: Sequence[State]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exit state and emitted count for each text."""
        chunk_offsets = lengths_to_offsets(
            np.array([-(-len(text) // CHUNK) for text in texts])
        )
        symbols = np.full(
            chunk_offsets[-1] * CHUNK, PAD_SYMBOL, self._machine.symbols("").dtype
        )
        for text, start in zip(texts, (chunk_offsets * CHUNK).tolist()):
            symbols[start : start + len(text)] = self._machine.symbols(text)
        symbol_matrix = np.ascontiguousarray(symbols.reshape(-1, CHUNK).T)
        is_last_chunk = np.zeros(chunk_offsets[-1], bool)
        is_last_chunk[chunk_offsets[1:] - 1] = True

        predicted_states, _ = self._machine.run(
            np.zeros(chunk_offsets[-1], np.int32),
            np.roll(symbol_matrix[-LOOKBACK:], 1, axis=1),
        )
        predicted_states[chunk_offsets[:-1]] = [
            self._machine.number(state) for state in entry_states
        ]
        composed_maps = _compose_state_maps(
            self._state_maps(symbol_matrix, predicted_states, is_last_chunk),
            is_last_chunk,
        )
        first_indices = np.searchsorted(
            composed_maps.keys,
            _keys(chunk_offsets[:-1], predicted_states[chunk_offsets[:-1]]),
        )
        return composed_maps.exits[first_indices], composed_maps.counts[first_indices]

    def _state_maps(
        self,
        symbol_matrix: np.ndarray,
        predicted_states: np.ndarray,
        is_last_chunk: np.ndarray,
    ) -> _StateMaps:
        """Build each chunk's state map for its predicted entry state and every exit state of the previous chunk.

        For prose, states converge within a word, so one iteration is enough. Long periodic runs need one per phase.
        """
        visited_keys = np.empty(0, np.int64)
        exit_states = []
        counts = []
        pending_keys = _keys(np.arange(len(predicted_states)), predicted_states)
        while len(pending_keys):
            chunk_ids = pending_keys >> 32
            reached_states, emitted = self._machine.run(
                pending_keys.astype(np.int32), symbol_matrix.take(chunk_ids, axis=1)
            )
            visited_keys = np.concatenate([visited_keys, pending_keys])
            exit_states = [*exit_states, reached_states]
            counts = [*counts, emitted]
            pending_keys = np.setdiff1d(
                _keys(chunk_ids + 1, reached_states)[~is_last_chunk[chunk_ids]],
                visited_keys,
            )
        order = np.argsort(visited_keys)
        return _StateMaps(
            visited_keys[order],
            np.concatenate(exit_states)[order],
            np.concatenate(counts, dtype=np.int64)[order],
        )


def _keys(chunk_ids: np.ndarray, state_ids: np.ndarray) -> np.ndarray:
    return chunk_ids << 32 | state_ids


def _compose_state_maps(maps: _StateMaps, is_last_chunk: np.ndarray) -> _StateMaps:
    """Compose each map through to the end of its text with a Hillis-Steele scan, doubling its span each iteration."""
    chunk_ids = maps.keys >> 32
    exit_states = maps.exits.copy()
    counts = maps.counts.copy()
    successors = np.where(
        is_last_chunk[chunk_ids],
        -1,
        np.searchsorted(maps.keys, _keys(chunk_ids + 1, maps.exits)),
    )
    while len(active_indices := np.flatnonzero(successors >= 0)):
        next_indices = successors[active_indices]
        counts[active_indices] += counts[next_indices]
        exit_states[active_indices], successors[active_indices] = (
            exit_states[next_indices],
            successors[next_indices],
        )
    return _StateMaps(maps.keys, exit_states, counts)


@lru_cache(maxsize=1)
def _get_token_counter(model: bytes) -> TokenCounter:
    return TokenCounter(Vocabulary(model))
