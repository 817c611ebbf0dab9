"""Byte pair encoding by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is *compatible*: encoding
the pair's bytes alone yields the same two tokens. Each prefix of a text therefore has exactly one
valid last token, the one compatible with the last token of the preceding prefix. A table of these
tokens determines the encoding of every prefix, and no entry depends on later bytes.
"""

import math
from collections.abc import Mapping

_MAX_CACHED_PAIRS = 300_000


class Vocabulary:
    """A BPE vocabulary indexed by token id. Ids are also merge ranks: lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = [len(token) for token in self.tokens]
        # Map every token suffix to its id, or to -1 if the suffix is not itself a token.
        self.endings = {
            token[start:]: -1 for token in ranks for start in range(1, len(token))
        }
        self.endings.update(ranks)
        self._halves: dict[int, tuple[int, int]] = {}
        self._merges: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token, ranks)
                self._merges[self._halves[rank]] = rank

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in an encoding.

        Their merges are undone in reverse order. The tokens are incompatible if, at any step, the
        two parts at the boundary would have merged with each other instead. Ties in rank are
        resolved left to right.
        """
        merge_pairs, merges = self._halves, self._merges
        next_merge = math.inf
        while merges.get((left, right), next_merge) >= next_merge:
            if left in merge_pairs and (left > right or right not in merge_pairs):
                next_merge, left = left, merge_pairs[left][1]
            elif right in merge_pairs:
                next_merge = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
        rank = ranks[token]
        for split in range(1, len(token)):
            left = ranks.get(token[:split], rank)
            right = ranks.get(token[split:], rank)
            if left < rank and right < rank and self.compatible(left, right):
                return left, right
        raise ValueError(f"Token {rank} is not a merge of two tokens of lower rank")


class PrefixTable:
    """An incrementally updated table of the valid last token of each prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._data = b""
        self._last = [-1]
        self._verdicts: dict[int, bool] = {}

    def append(self, new_bytes: bytes) -> None:
        """Append bytes to the string, leaving existing entries unchanged."""
        data = self._data = self._data + new_bytes
        last_tokens = self._last
        pair_cache = self._verdicts
        suffixes = self._vocabulary.endings
        compatible = self._vocabulary.compatible
        vocab_size = len(self._vocabulary.tokens)
        for end in range(len(last_tokens), len(data) + 1):
            start, is_valid = end, False
            while not is_valid:
                start -= 1
                token = suffixes[data[start:end]]
                if token < 0:
                    continue
                pair_key = last_tokens[start] * vocab_size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    if len(pair_cache) >= _MAX_CACHED_PAIRS:
                        pair_cache.clear()
                    is_valid = pair_cache[pair_key] = start == 0 or compatible(
                        last_tokens[start], token
                    )
            last_tokens.append(token)

    def rewrite(self, data: bytes) -> None:
        """Replace the string, reusing the entries for the longest common prefix."""
        prefix_length = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_length += 1
        self._data = data[:prefix_length]
        del self._last[prefix_length + 1 :]
        self.append(data[prefix_length:])

    def ids(self) -> list[int]:
        """Return the token ids of the full string."""
        last_tokens = self._last
        lengths = self._vocabulary.lengths
        ids, end = [], len(self._data)
        while end:
            ids.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        ids.reverse()
        return ids
