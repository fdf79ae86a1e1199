"""Detect known words that are split across consecutive tokens, such as "blo ck head"."""

from collections.abc import Collection, Iterator, Sequence
from itertools import combinations

import numpy as np

from calmroads.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


class WordFragmentIndex:
    """Assigns an ID, starting at 1, to each substring (*fragment*) of a small word list. Other strings have ID 0.

    A sequence made up entirely of ``common_fragments`` is treated as ordinary text, even if it spells a listed word.
    """

    def __init__(
        self, words: Sequence[bytes], common_fragments: Collection[bytes] = ()
    ) -> None:
        spans = [
            (word, start, end)
            for word in words
            for start, end in combinations(range(len(word) + 1), 2)
        ]
        fragments = sorted({b"", *(word[start:end] for word, start, end in spans)})
        self.numbers = ids = {
            fragment: fragment_id for fragment_id, fragment in enumerate(fragments)
        }
        self._unusual = np.array(
            [fragment not in common_fragments for fragment in fragments]
        )
        self._opens = np.isin(
            np.arange(len(fragments)), [ids[word[:end]] for word, _, end in spans]
        )
        self._word = np.full(len(fragments), -1)
        self._word[[ids[word] for word in words]] = np.arange(len(words))
        # Each transition maps a word prefix and the next fragment to a longer prefix.
        transitions = {
            ids[word[:start]] << 32 | ids[word[start:end]]: ids[word[:end]]
            for word, start, end in spans
        }
        self._steps, self._longer = np.array(
            [*sorted(transitions.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()

    def find(
        self, fragment_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the last positions and word indices of sequences of two or more fragments that spell a word.

        ``offsets`` delimit the texts. Matches never cross a text boundary.
        """
        next_ids = np.append(fragment_ids, 0)
        next_ids[offsets] = 0
        positions = np.flatnonzero(self._opens[fragment_ids])
        prefix_ids = fragment_ids[positions].astype(np.int64)
        has_uncommon = self._unusual[fragment_ids[positions]]
        while len(positions):
            keys = prefix_ids << 32 | next_ids[positions + 1]
            transition_idx = np.searchsorted(self._steps, keys)
            has_transition = self._steps[transition_idx] == keys
            positions = positions[has_transition] + 1
            prefix_ids = self._longer[transition_idx[has_transition]]
            has_uncommon = (
                has_uncommon[has_transition] | self._unusual[next_ids[positions]]
            )
            is_match = has_uncommon & (self._word[prefix_ids] >= 0)
            yield positions[is_match], self._word[prefix_ids[is_match]]
