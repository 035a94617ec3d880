"""A byte-pair tokenizer compiled, as texts need it, into a deterministic transducer.

A sequence of tokens is what byte-pair merging gives for a word exactly when merging would keep
every two neighbours apart. So each prefix of a word has one possible last token, and the last
tokens of the few positions where a longer token may still begin are all that the future depends
on. They are the transducer's states. A transition reads one byte and says by how much the number
of tokens grows; states and transitions are made when a word first needs them and then kept.
"""

from __future__ import annotations

from functools import lru_cache

# States after which the transducer starts afresh, to bound a worker's memory.
MAX_STATES = 150_000


@lru_cache(None)
def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class State(dict):
    """Transitions of one state: byte symbol -> (next state, tokens added)."""

    __slots__ = ("machine", "suffix", "lasts", "counts", "ends")

    def __init__(self, machine, suffix, lasts, counts):
        self.machine, self.suffix, self.lasts, self.counts, self.ends = machine, suffix, lasts, counts, {}

    def __missing__(self, symbol):
        self[symbol] = out = self.machine.transition(self, symbol)
        return out

    def end(self, symbol):
        """The last token of the word that ends with ``symbol``, and the tokens added."""
        if symbol not in self.ends:
            token, at = self.machine.last_token(self, symbol, self.machine.end)
            self.ends[symbol] = token, self.counts[at] + 1
        return self.ends[symbol]


class WordTransducer:
    """Token ids and counts of single words under byte-pair merges with an end-of-word mark."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.vocab, self.end = vocab, end
        self.ranks = {pair: i for i, pair in enumerate(map(tuple, merges))}
        made = {a + b: (a, b, i) for (a, b), i in self.ranks.items()}
        self.tokens = {""} | {t for t in vocab if t in made or len(t.removesuffix(end)) == 1}
        self.begins = {t.removesuffix(end)[:n] for t in self.tokens for n in range(len(t.removesuffix(end)))}
        self.right = {t: self._edge(t, 1, made) for t in self.tokens if not t.endswith(end)}
        self.left = {t: self._edge(t, 0, made) for t in self.tokens}
        self.apart = lru_cache(200_000)(self._apart)
        self.reset()

    def reset(self) -> None:
        self.states: dict = {}
        self.root = State(self, "", ("",), (0,))

    @staticmethod
    def _edge(token: str, side: int, made: dict) -> list[tuple[str, float]]:
        """The tokens that ``token`` had at one edge while it was merged, each with the merge that ended it."""
        out, ended = [], float("inf")
        while True:
            out.append((token, ended))
            if token not in made:
                return out
            ended, token = made[token][2], made[token][side]

    def _apart(self, a: str, b: str) -> bool:
        """Whether merging the text of tokens ``a`` and ``b`` gives just these two.

        It doesn't if a merge across their border comes before the merges that build them; among
        equal merges the leftmost comes first.
        """
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                rank = self.ranks.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    return False
        return True

    def last_token(self, state: State, symbol: str, end: str = "") -> tuple[str, int]:
        text, n = state.suffix + symbol, len(state.suffix)
        for at in range(n + 1):
            token = text[at:] + end
            if token in self.tokens and (not state.lasts[at] or self.apart(state.lasts[at], token)):
                return token, at
        raise ValueError(f"no token for {symbol!r}")

    def _state(self, suffix: str, lasts: tuple, counts: tuple) -> State:
        key = suffix, lasts, counts
        if key not in self.states:
            if len(self.states) > MAX_STATES:
                self.reset()
            self.states[key] = State(self, suffix, lasts, counts)
        return self.states[key]

    def transition(self, state: State, symbol: str) -> tuple[State, int]:
        token, at = self.last_token(state, symbol)
        added = state.counts[at] + 1
        suffix, lasts = state.suffix + symbol, (*state.lasts, token)
        counts = (*(c - added for c in state.counts), 0)
        cut = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.begins)
        return self._state(suffix[cut:], lasts[cut:], counts[cut:]), added

    def count(self, word: str) -> int:
        state, n = self.root, 0
        for symbol in word[:-1]:
            state, added = state[symbol]
            n += added
        return n + state.end(word[-1])[1]

    def ids(self, word: str) -> list[int]:
        state, lasts = self.root, [""]
        for symbol in word[:-1]:
            state, _ = state[symbol]
            lasts.append(state.lasts[-1])
        token, out, at = state.end(word[-1])[0], [], len(word)
        while at > 0:
            out.append(self.vocab[token])
            at -= len(token.removesuffix(self.end)) if at == len(word) else len(token)
            token = lasts[at]
        return out[::-1]
