"""Count the BPE tokens in every prefix of a text chunk using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023).
The encoding of a prefix is therefore that of a shorter prefix plus one token: the only token that ends at that position
and is compatible with the preceding token.
"""

import json
from array import array
from collections.abc import Iterable, Iterator
from os.path import commonprefix

from epitally.llm.chunks import Chunker, BoundedCache

_START = -1

# Maximum lookback within which a new character can change word boundaries. Longer than any special token.
_REACH = 24


class BpeMerges:
    """Merge rules of a BPE model, used to find which tokens can end a prefix and which token pairs are compatible."""

    def __init__(self, model: dict) -> None:
        self._ids: dict[str, int] = model["vocab"]
        self._word_end: str = model["end_of_word_suffix"] or ""
        self._ranks: dict[tuple[int, int], int] = {}
        self._made_by: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[self._ids[left], self._ids[right]] = rank
            self._made_by.setdefault(
                self._ids[left + right], (rank, self._ids[left], self._ids[right])
            )
        self._beginnings = {
            token[:stop] for token in self._ids for stop in range(len(token) + 1)
        }
        self.steps = BoundedCache(self._step)
        self.may_follow = BoundedCache(self._may_follow)

    def _step(
        self, symbols: str
    ) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]]]:
        """Return the longest suffix that is a token prefix, and the word-internal and word-final tokens ending here."""
        while symbols not in self._beginnings:
            symbols = symbols[1:]
        suffixes = [symbols[start:] for start in range(len(symbols))]
        inner_tokens, final_tokens = (
            [
                (self._ids[suffix + marker], len(suffix))
                for suffix in suffixes
                if self._is_token(suffix, marker)
            ]
            for marker in ("", self._word_end)
        )
        return symbols, inner_tokens, final_tokens

    def _is_token(self, symbols: str, marker: str) -> bool:
        """Return whether BPE encodes the symbols as one token. Some vocabulary entries may be unreachable by merges."""
        token = self._ids.get(symbols + marker)
        return token is not None and (
            len(symbols) == 1 or token in self._made_by and self._arises(token)
        )

    def _arises(self, token: int) -> bool:
        if token not in self._made_by:
            return True
        rank, left, right = self._made_by[token]
        return (
            self._stay_apart(left, right, rank)
            and self._arises(left)
            and self._arises(right)
        )

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        return pair[0] == _START or self._stay_apart(*pair, len(self._ranks))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge across the token boundary precedes ``rank_limit`` or the tokens' own merges."""
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_tail = self._made_by.get(left, (-1, left, left))
            right_rank, right_head, _ = self._made_by.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False


class PrefixTable:
    """Dynamic programming table for the most recent word. Rows for a prefix shared with the next word are reused."""

    def __init__(self, merges: BpeMerges) -> None:
        self._merges = merges
        self._after, self._word = 0, ""
        # Per prefix: the suffix that may extend to a token, and the last token and token count if the word continues.
        self._rows = [("", _START, 0)]
        self._counts = [0]

    def counts(self, word: str, offset: int = 0) -> list[int]:
        """Return token counts by prefix length, treating each prefix as a whole word. Valid until the next call.

        ``word`` continues from the first ``offset`` symbols of the previous word, which are not copied or compared.
        """
        rows = self._rows
        counts = self._counts
        steps = self._merges.steps
        may_follow = self._merges.may_follow
        prev_word = self._word[offset - self._after :] if offset >= self._after else ""
        common_length = len(
            prev_word if word.startswith(prev_word) else commonprefix([word, prev_word])
        )
        del rows[offset + common_length + 1 :], counts[offset + common_length + 1 :]
        self._after, self._word = offset, word
        suffix = rows[-1][0]
        for symbol in word[common_length:]:
            suffix, inner_tokens, final_tokens = steps[suffix + symbol]
            for token, length in final_tokens:
                _, prev_token, count = rows[-length]
                if may_follow[prev_token, token]:
                    counts.append(count + 1)
                    break
            for token, length in inner_tokens:
                _, prev_token, count = rows[-length]
                if may_follow[prev_token, token]:
                    rows.append((suffix, token, count + 1))
                    break
        return counts


class PrefixCounter:
    """Counts the tokens in every prefix of a chunk, as if each were normalised, split and encoded independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self.chunker = Chunker(tokenizer_json)
        merges = BpeMerges(json.loads(tokenizer_json)["model"])
        self._table = PrefixTable(merges)
        self._table_of_first_word = PrefixTable(merges)
        self._words = BoundedCache(self.chunker.words)

    def counts(self, chunks: Iterable[str]) -> array:
        """Return the prefix token count at each character of each chunk. Sorted chunks reuse most of the computation."""
        prefix_counts = array("i")
        for chunk in chunks:
            word = self.chunker.as_one_word(chunk)
            prefix_counts.extend(
                self._of_one_word(chunk, word) if word else self._of_any_text(chunk)
            )
        return prefix_counts

    def _of_one_word(self, chunk: str, word: str) -> list[int]:
        counts = self._table.counts(word)
        if chunk.isascii():
            return counts[-len(chunk) :]
        stop, symbols_by_codepoint = 0, self.chunker.spellings
        return [
            counts[stop := stop + len(symbols_by_codepoint[ord(character)])]
            for character in chunk
        ]

    def _of_any_text(self, chunk: str) -> Iterator[int]:
        """Yield prefix token counts for a chunk whose word boundaries shift as it grows, re-splitting only its tail.

        The text before ``start`` consists of complete words totalling ``n_finalised`` tokens, followed by the first
        ``offset`` symbols of a word that continues past ``start``.
        """
        start, n_finalised, offset = 0, 0, 0
        for stop in range(1, len(chunk) + 1):
            words = self._words[chunk[start:stop]]
            yield n_finalised + self._total(offset, words)
            if stop - start >= 2 * _REACH:
                head = self._words[chunk[start : stop - _REACH]]
                tail = self._words[chunk[stop - _REACH : stop]]
                if head + tail == words:
                    start = stop - _REACH
                    n_finalised = n_finalised + self._total(offset, head)
                    offset = 0
                elif (
                    head
                    and tail
                    and head[-1]
                    and [*head[:-1], head[-1] + tail[0], *tail[1:]] == words
                ):
                    start = stop - _REACH
                    n_finalised = n_finalised + self._total(offset, head[:-1])
                    offset = (
                        len(
                            self._table_of_first_word.counts(
                                head[-1], offset if len(head) == 1 else 0
                            )
                        )
                        - 1
                    )

    def _total(self, offset: int, words: list[str]) -> int:
        if offset and words:
            return self._table_of_first_word.counts(words[0], offset)[-1] + self._total(
                "", words[1:]
            )
        return sum(self._table.counts(word)[-1] if word else 1 for word in words)
