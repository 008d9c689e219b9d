"""Compile a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

BPE has a prefix property: the tokens before any token boundary are the tokenization of the text up to that boundary.
The transducer therefore only needs to track the possible start positions of the current token. A state consists of
these candidates and their token counts relative to the minimum. Consuming a character transitions to another state and
emits the increase in the minimum count. Token length is bounded, so the number of states is finite
(see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). A corpus reaches few of
them, so transitions are compiled lazily on first use.
"""

from collections.abc import Mapping
from math import inf

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as proto

from shelfcast.errors import InputError

# A possible start of the current token: (previous token, text since that position, relative token count before it).
Candidate = tuple[str, str, int]
State = tuple[Candidate, ...]

SPACE_MARK = "▁"
START: State = (("", "", 0),)
# Characters that appear in no merge use their token count as their symbol: one, or one per byte if out of vocabulary.
FIRST_MERGING_SYMBOL = 5
PAD_SYMBOL = 0
# A transition is packed into a positive integer: next state in the high bits, emitted count plus one in the low bits.
COUNT_BITS = 8


class Vocabulary:
    """The merges of a BPE model, indexed to check whether a boundary between two tokens is preserved."""

    def __init__(self, model_file: bytes) -> None:
        model = proto.ModelProto.FromString(model_file)
        _validate_plain_bpe(model)
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece.NORMAL
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {
            piece: rank_by_score[score]
            for piece, score in scores.items()
            if len(piece) > 1
        }
        self.prefix = SPACE_MARK if model.normalizer_spec.add_dummy_prefix else ""
        self.characters = {piece for piece in scores if len(piece) == 1}
        self._halves = {
            piece: merge_pair
            for piece in ranks
            if (merge_pair := _find_last_merge(piece, ranks))
        }
        self._ranks = {piece: ranks[piece] for piece in self._halves}
        self.alphabet = sorted(
            {character for piece in self._halves for character in piece}
        )
        # Token prefix -> left merge operand within it -> rank of its earliest merge that extends past the prefix.
        self._openings: dict[str, dict[str, int]] = {}
        for piece in sorted(self._halves, key=self._ranks.get):
            left = self._halves[piece][0]
            for length in range(len(left), len(piece)):
                self._openings.setdefault(piece[:length], {}).setdefault(
                    left, self._ranks[piece]
                )

    def cost(self, token: str) -> int:
        """Return the number of ids a token encodes to."""
        return 1 if len(token) > 1 or token in self.characters else len(token.encode())

    def can_follow(self, prev_token: str, token: str) -> bool:
        """Return whether ``token`` is a valid token that remains intact after ``prev_token``."""
        return (len(token) == 1 or token in self._halves) and self._stay_apart(
            prev_token, token, inf
        )

    def can_grow(self, prev_token: str, text: str) -> bool:
        """Return whether ``text`` can be the prefix of a longer token after ``prev_token``."""
        prefix_merges = self._openings.get(text, {})
        return any(
            self._stay_apart(prev_token, left, rank + 1)
            for left, rank in prefix_merges.items()
        )

    def _stay_apart(self, left: str, right: str, rank_limit: float) -> bool:
        """Check that no merge across two tokens would apply first, by undoing their own merges in reverse order.

        Rank ties are resolved in favour of the leftmost merge.
        """
        while left:
            if self._ranks.get(left + right, inf) < rank_limit:
                return False
            left_rank = self._ranks.get(left, -1)
            right_rank = self._ranks.get(right, -1)
            if left_rank > right_rank:
                left = self._halves[left][1]
                rank_limit = min(rank_limit, left_rank)
            elif right_rank >= 0:
                right = self._halves[right][0]
                rank_limit = min(rank_limit, right_rank + 1)
            else:
                break
        return True


class Transducer:
    """A lazily compiled transition table for a vocabulary. State 0 is the start state."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._width = FIRST_MERGING_SYMBOL + len(vocabulary.alphabet)
        utf8_lengths = np.repeat(
            [1, 2, 3, 4], np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        )
        self._symbols = utf8_lengths.astype(np.min_scalar_type(self._width))
        self._symbols[[ord(character) for character in vocabulary.characters]] = 1
        self._symbols[[ord(character) for character in vocabulary.alphabet]] = range(
            FIRST_MERGING_SYMBOL, self._width
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARK)]
        self.states: list[State] = []
        self._numbers: dict[State, int] = {}
        self._table = np.zeros(1024 * self._width, np.int32)
        self.number(START)

    def symbols(self, text: str) -> np.ndarray:
        """Return the input symbol for each character."""
        return self._symbols.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def number(self, state: State) -> int:
        """Return a state's id (its row in the transition table), registering the state if it is new."""
        if state not in self._numbers:
            self._numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) * self._width > len(self._table):
                self._table.resize(len(self._table) * 3 // 2, refcheck=False)
        return self._numbers[state]

    def pending(self, state_id: int) -> int:
        """Return the number of tokens left to emit if the text ends in this state."""
        return self.states[state_id][-1][2]

    def run(
        self, state_ids: np.ndarray, symbol_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``symbol_matrix`` from its state in lockstep. Return exit states and emitted counts."""
        emitted = np.full(len(state_ids), -len(symbol_matrix), np.int32)
        for symbols in symbol_matrix:
            table_indices = state_ids * self._width + symbols
            transitions = self._table.take(table_indices)
            if not transitions.all():
                for table_index in set(table_indices[transitions == 0].tolist()):
                    self._compile(table_index)
                transitions = self._table.take(table_indices)
            emitted += transitions & (2**COUNT_BITS - 1)
            state_ids = transitions >> COUNT_BITS
        return state_ids, emitted

    def _compile(self, table_index: int) -> None:
        state_id, symbol = divmod(table_index, self._width)
        if symbol == PAD_SYMBOL:
            next_state, emitted = self.states[state_id], 0
        elif symbol < FIRST_MERGING_SYMBOL:
            next_state = START
            emitted = self.pending(state_id) + symbol
        else:
            character = self._vocabulary.alphabet[symbol - FIRST_MERGING_SYMBOL]
            next_state, emitted = self._read(self.states[state_id], character)
        transition = self.number(next_state) << COUNT_BITS | emitted + 1
        self._table[table_index] = transition

    def _read(self, state: State, character: str) -> tuple[State, int]:
        """Consume a character and return the next state and emitted count.

        Exactly one candidate ends a token at the new character. If no later candidate does, it must be the earliest,
        so that candidate's previous token can be dropped. This merges many equivalent states.
        """
        vocabulary = self._vocabulary
        extended = [
            (prev_token, text + character, count) for prev_token, text, count in state
        ]
        _, token, count = next(
            candidate
            for candidate in reversed(extended)
            if vocabulary.can_follow(*candidate[:2])
        )
        viable_candidates = [
            candidate for candidate in extended if vocabulary.can_grow(*candidate[:2])
        ]
        viable_candidates.append((token, "", count + vocabulary.cost(token)))
        min_count = min(count for _, _, count in viable_candidates)
        return (
            tuple(
                (prev_token if i else "", text, n - min_count)
                for i, (prev_token, text, n) in enumerate(viable_candidates)
            ),
            min_count,
        )


def _validate_plain_bpe(model: proto.ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type != trainer.BPE
        or not (trainer.byte_fallback and normalizer.escape_whitespaces)
        or trainer.treat_whitespace_as_suffix
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces
        )
    ):
        raise InputError(
            "only BPE models with byte fallback, no normalisation and no user pieces can be compiled"
        )


def _find_last_merge(piece: str, ranks: Mapping[str, int]) -> tuple[str, str] | None:
    """Return the two tokens that BPE merges to produce ``piece``, or None if the piece is unreachable."""
    parts, prev_rank = list(piece), -1
    while True:
        rank, index = min(
            (ranks.get(parts[i] + parts[i + 1], inf), i) for i in range(len(parts) - 1)
        )
        if rank == inf:
            return None
        if rank < prev_rank:
            raise InputError(
                f"the piece {piece!r} is built by merges that are not in the order of their scores"
            )
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[index : index + 2], prev_rank = [parts[index] + parts[index + 1]], rank
