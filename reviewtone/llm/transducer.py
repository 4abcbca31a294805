"""A SentencePiece model compiled into weighted finite-state transducers.

Text passes through the deterministic normaliser and then through the lexicon, a trie that consumes characters
and emits pieces, with byte fallback for out-of-vocabulary characters. Composing it with an input gives a
lattice over the input positions, and the encoding is its shortest path in the tropical (min, +) semiring.

The weight of a unigram piece is its negative log probability. BPE scores are merge ranks and are not additive,
so for BPE the lexicon is composed with a bigram acceptor instead: a pair of adjacent pieces has weight 0 if
running BPE on their concatenation reproduces the pair, and infinite weight otherwise. The only finite path is the
BPE encoding (cf. Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
"""

import re
from array import array
from math import inf

from reviewtone.llm.piece_model import PieceType, PieceModel

SPACE = "▁"
# In a unigram model, an unknown character has the weight of the least likely piece plus this penalty.
UNKNOWN_PENALTY = 10.0

_FALLBACK = -1
_MAX_CACHED_BIGRAMS = 600_000


class Normaliser:
    """Applies the model's character map by longest-prefix matching and normalises spaces."""

    def __init__(self, model: PieceModel):
        self._model = model
        trie_bytes = int.from_bytes(model.character_map[:4], "little")
        self._units = array("I", model.character_map[4 : 4 + trie_bytes])
        self._outputs = model.character_map[4 + trie_bytes :]
        self._symbols = _compile_symbol_pattern(model)

    def __call__(self, text: str) -> str:
        """Normalise ``text`` for input to the lexicon."""
        if not text:
            return ""
        if self._units:
            parts = self._symbols.split(text)
            text = "".join(
                part if i % 2 else self._rewrite(part.encode())
                for i, part in enumerate(parts)
            )
        if self._model.remove_extra_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + SPACE)
        return (" " + text if text and self._model.add_dummy_prefix else text).replace(
            " ", SPACE
        )

    def _rewrite(self, data: bytes) -> str:
        """Apply the character map, a double-array trie over bytes whose leaves point to replacement strings."""
        buffer, start = bytearray(), 0
        while start < len(data):
            state = self._base(0)
            output = data[start : start + 1]
            match_end = start + 1
            for position in range(start, len(data)):
                state ^= data[position]
                if (
                    self._units[state] & 0x800000FF != data[position]
                    or not data[position]
                ):
                    break
                is_final = self._units[state] & 0x100
                state = self._base(state)
                if is_final:
                    offset = self._units[state] & 0x7FFFFFFF
                    output = self._outputs[offset : self._outputs.index(0, offset)]
                    match_end = position + 1
            buffer += output
            start = match_end
        return buffer.decode()

    def _base(self, state: int) -> int:
        unit = self._units[state]
        return state ^ ((unit >> 10) << (8 if unit & 0x200 else 0))


class Lexicon:
    """A transducer from normalised text to token ids, with byte fallback."""

    def __init__(self, model: PieceModel):
        self._is_bpe = model.is_bpe
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            piece.text: piece.score
            for piece in model.pieces
            if piece.kind is PieceType.NORMAL
        }
        ids = {
            kind: {p.text: id for id, p in enumerate(model.pieces) if p.kind is kind}
            for kind in PieceType
        }
        self._symbol_ids = ids[PieceType.USER_DEFINED]
        self._symbols = _compile_symbol_pattern(model)
        self._byte_ids = (
            [ids[PieceType.BYTE][f"<0x{byte:02X}>"] for byte in range(256)]
            if ids[PieceType.BYTE]
            else None
        )
        self.unknown_id = next(iter(ids[PieceType.UNKNOWN].values()))
        self._fallback_weight = (
            0.0 if model.is_bpe else UNKNOWN_PENALTY - min(self._scores.values())
        )
        self._bigrams: dict[int, float] = {}

        # Each trie state maps a character to (next state, id of the piece ending there or None, piece weight).
        self._start: dict[str, tuple] = {}
        for text, id in (
            ids[PieceType.NORMAL] | ({} if model.is_bpe else self._symbol_ids)
        ).items():
            state = self._start
            for character in text[:-1]:
                state = state.setdefault(character, ({}, None, inf))[0]
            weight = (
                0.0 if model.is_bpe else -self._scores.get(text, 0.1 * (len(text) - 1))
            )
            state[text[-1]] = (state.get(text[-1], [{}])[0], id, weight)

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids on the shortest path through the composition of ``text`` with the lexicon."""
        if not (self._is_bpe and self._symbol_ids):
            return self._relax(text)
        # BPE treats user-defined symbols as atomic and never merges them with their neighbours.
        parts = enumerate(self._symbols.split(text))
        return [
            id
            for i, part in parts
            for id in ([self._symbol_ids[part]] if i % 2 else self._relax(part))
        ]

    def _relax(self, text: str) -> list[int]:
        """Run Viterbi search, building the lattice arcs on the fly and relaxing them from left to right.

        Each lattice state is an input position. With the bigram acceptor it also includes the previous piece, but
        only one such state per position is reachable at finite weight, since every prefix has a unique encoding.
        """
        size, bigrams = len(text), self._bigrams
        distance = [0.0] + [inf] * size
        backpointer = [0] * (size + 1)
        output = [_FALLBACK] * (size + 1)
        for start in range(size):
            state = self._start
            end = start
            prefix_weight = distance[start]
            previous = output[start] if self._is_bpe else _FALLBACK
            while end < size and (arc := state.get(text[end])):
                state, piece, weight = arc
                end += 1
                if (total := prefix_weight + weight) < distance[end]:
                    if previous != _FALLBACK:
                        cached_weight = bigrams.get(previous << 32 | piece)
                        total += (
                            self._bigram_weight(previous, piece)
                            if cached_weight is None
                            else cached_weight
                        )
                    if total < distance[end]:
                        distance[end], backpointer[end], output[end] = (
                            total,
                            start,
                            piece,
                        )
            if (
                text[start] not in self._scores
                and (total := prefix_weight + self._fallback_weight)
                < distance[start + 1]
            ):
                distance[start + 1], backpointer[start + 1], output[start + 1] = (
                    total,
                    start,
                    _FALLBACK,
                )

        reversed_ids: list[int] = []
        while size:
            if output[size] != _FALLBACK:
                reversed_ids.append(output[size])
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte] for byte in reversed(text[size - 1].encode())
                ]
            else:
                reversed_ids.append(self.unknown_id)
            size = backpointer[size]
        return reversed_ids[::-1]

    def _bigram_weight(self, left: int, right: int) -> float:
        """Compute and cache one arc weight of the bigram acceptor, which has too many arcs to precompute."""
        pair = [self._texts[left], self._texts[right]]
        get_score = self._scores.get
        symbols = list("".join(pair))
        merge_scores = [get_score(a + b, -inf) for a, b in zip(symbols, symbols[1:])]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del merge_scores[i]
            for j in range(max(i - 1, 0), min(i + 1, len(merge_scores))):
                merge_scores[j] = get_score(symbols[j] + symbols[j + 1], -inf)
        if len(self._bigrams) >= _MAX_CACHED_BIGRAMS:
            self._bigrams.clear()
        weight = self._bigrams[left << 32 | right] = 0.0 if symbols == pair else inf
        return weight


def _compile_symbol_pattern(model: PieceModel) -> re.Pattern:
    """Compile a regex that captures the longest matching user-defined symbol."""
    symbols = sorted(
        (piece.text for piece in model.pieces if piece.kind is PieceType.USER_DEFINED),
        key=len,
        reverse=True,
    )
    return re.compile(f"({'|'.join(map(re.escape, symbols)) or '(?!)'})")
