"""A deterministic finite-state transducer that counts the byte-pair tokens of a word.

Two facts make byte-pair encoding finite-state. A row of tokens is what the merges make of its
text exactly when the merges also keep each pair of neighbours apart. And a token that ends later
can only start where the text since then begins a piece. A state therefore holds these starts, each
with the text since then, the token before it and the number of tokens up to it.

A transition reads one character and carries the change in the number of tokens. States and
transitions are compiled from the scored vocabulary when they are first reached, then shared by
all words.
"""

from __future__ import annotations

from vitrine.llm.batches import Memo


class State:
    """``starts``: text since a start, the token before it, and its number of tokens less the latest one's."""

    __slots__ = ("starts", "moves")

    def __init__(self, starts: tuple[tuple[str, str, int], ...]):
        self.starts = starts
        self.moves: dict[str, tuple[State, int]] = {}


FIRST = (("", "", 0),)


class WordTransducer:
    """Counts tokens for ``scores``, which maps each piece to its score; pieces with higher ones merge first.

    Scores must differ. A character that is no piece counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float], state_limit: int = 1 << 18):
        self.scores = scores
        self.beginnings = {piece[:end] for piece in scores for end in range(1, len(piece))}
        self.halves = Memo(lambda piece: self.merge(piece, 2))
        self.neighbours = Memo(self._apart, limit=1 << 18)
        self.start = State(FIRST)
        self.states: dict[tuple, State] = {}
        self.state_limit = state_limit

    def merge(self, text: str, least: int = 1) -> list[str]:
        """The tokens of a short text, by merging the best pair of neighbours until none is a piece or ``least`` are left."""
        parts = list(text)
        while len(parts) > least:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether the merges keep two tokens apart; an empty first one asks for the second one alone.

        The merges within both tokens are undone, the latest first. At no time may the parts that
        then meet form a piece that would have been merged before the next merge within them.
        """
        a, b = pair
        if not a:
            return self.merge(b) == [b]
        scores, undone, right = self.scores, float("-inf"), False
        while True:
            joint = scores.get(a + b)
            if joint is not None and (joint > undone or joint == undone and right):  # of equal pairs the left one comes first
                return False
            left_score = scores[a] if len(a) > 1 else float("inf")
            right_score = scores[b] if len(b) > 1 else float("inf")
            if min(left_score, right_score) == float("inf"):
                return True
            if min(left_score, right_score) < undone:  # a piece scores higher than its parts
                return self.merge(pair[0] + pair[1]) == list(pair)
            right = right_score <= left_score
            if right:
                undone, b = right_score, self.halves[b][0]
            else:
                undone, a = left_score, self.halves[a][1]

    def _compile(self, state: State, char: str) -> tuple[State, int]:
        """The state after ``char`` and the change in the number of tokens."""
        scores, beginnings, neighbours = self.scores, self.beginnings, self.neighbours
        last, grown = None, []
        for text, token, count in state.starts:
            text += char
            if last is None and text in scores and char in scores and neighbours[token, text]:
                last, emitted = text, count + 1
            if text in beginnings:
                grown.append((text, token, count))
        if last is None:
            last, emitted = char, len(char.encode("utf-8", "surrogatepass"))
        starts = (*[(text, token, count - emitted) for text, token, count in grown], ("", last, 0))
        if starts not in self.states:
            if len(self.states) >= self.state_limit:  # start afresh; what was dropped is compiled again
                for old in self.states.values():
                    old.moves.clear()  # states refer to each other in circles
                self.states.clear()
                self.start = State(FIRST)
            self.states[starts] = State(starts)
        return self.states[starts], emitted

    def count(self, word: str) -> int:
        """Number of tokens of ``word``, in time that grows with its length."""
        state, total = self.start, 0
        for char in word:
            move = state.moves.get(char)
            if move is None:
                move = state.moves[char] = self._compile(state, char)
            state, emitted = move
            total += emitted
        return total
