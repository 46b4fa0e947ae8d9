"""Byte-pair encoding (BPE) as a streaming transducer with bounded lookahead.

Later input can change the tokens of a prefix only through a chain of merges that propagates to the
left, each later in the merge list than the previous one. The merge list alone therefore bounds how far
back a change can reach (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), and a
token that ends at least that far from the unread input is final.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of symbols that must follow a token for it to be final, regardless of later input.

    ``max_distance[token]`` is the farthest from the unread input that the token can start and still
    depend on it, given the merges processed so far. Whether a left token merges depends on the unread
    input if its right neighbor does, and the merged token starts where the left token did.
    """
    max_distance: dict[str, int] = {}
    merge_operands: set[str] = set()
    for left, right in merges:
        if left + right in merge_operands:
            raise ValueError(
                f"{left + right!r} is merged further before the merge that makes it"
            )
        merge_operands.update((left, right))
        max_distance[left] = max(
            max_distance.get(left, 0), len(left) + max_distance.get(right, 0)
        )
        max_distance[left + right] = max(
            max_distance.get(left + right, 0), max_distance[left]
        )
    # Add one because the last symbol read is not final either: it may turn out to end the word.
    return max(max_distance.values(), default=0) + 1


class MergeTransducer:
    """Applies BPE merges to the symbols of one word. ``end_of_word_suffix`` is appended to the last symbol."""

    def __init__(self, merges: Sequence[tuple[str, str]], end_of_word_suffix: str = ""):
        self.lookahead = compute_lookahead(merges)
        max_token_length = max((len(left + right) for left, right in merges), default=1)
        self.capacity = 3 * self.lookahead + max_token_length
        self._word_end = end_of_word_suffix
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """Yield tokens as they become final, buffering at most ``capacity`` symbols."""
        symbols = iter(symbols)
        buffer = list(islice(symbols, self.capacity))
        while len(buffer) == self.capacity:
            consumed = 0
            for token in self._merge(buffer.copy()):
                if consumed + len(token) > len(buffer) - self.lookahead:
                    break
                consumed += len(token)
                yield token
            buffer = [*buffer[consumed:], *islice(symbols, consumed)]
        if buffer:
            buffer[-1] += self._word_end
            yield from self._merge(buffer)

    def _merge(self, tokens: list[str]) -> list[str]:
        """Repeatedly merge the lowest-ranked pair, leftmost first, until no merge applies."""
        get_rank = self._ranks.get
        ranks = list(map(get_rank, pairwise(tokens), repeat(math.inf)))
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), math.inf)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), math.inf)
        return tokens
