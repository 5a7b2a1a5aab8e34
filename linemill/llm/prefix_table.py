"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding repeatedly merges the adjacent pair whose concatenation has the lowest rank. A
token sequence is a valid encoding if and only if every adjacent pair, encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So among the
tokens that are suffixes of a prefix, exactly one is compatible with the last token before it.
Storing that token for every prefix lets the encoding be recovered by backtracking in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

_MAX_CACHED_PAIRS = 2**18


class Vocabulary:
    """BPE token ranks, with a cached compatibility check for adjacent tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self.may_follow = lru_cache(_MAX_CACHED_PAIRS)(self._may_follow)
        self._history = cache(self._merge_alone)

    def _may_follow(self, previous: bytes, token: bytes) -> bool:
        """Return whether encoding `previous + token` yields exactly these tokens.

        `previous` is empty at the start of the input. Each side merges as it would in isolation,
        unless a merge across the token boundary takes priority.
        """
        left_steps = self._history(previous)
        right_steps = self._history(token)
        left_idx = right_idx = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_rank = self.ranks.get(tail + head, math.inf) if tail else math.inf
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_idx += 1
            elif left_rank < math.inf:
                left_idx += 1
            else:
                return head == token

    def _merge_alone(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """Return `(next merge rank, first part, last part)` before each merge and after the last."""
        parts = [bytes([byte]) for byte in token] or [b""]
        steps = []
        while True:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(ranks, default=math.inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return steps
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


class PrefixTable:
    """An editable byte string where `last[n]` is the last token encoding its first `n` bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [b""]

    def append(self, suffix: bytes) -> None:
        """Append bytes without changing any existing table entries."""
        data = self.data = self.data + suffix
        last_tokens = self.last
        vocabulary = self.vocabulary
        ranks = vocabulary.ranks
        token_prefixes = vocabulary.beginnings
        may_follow = vocabulary.may_follow
        min_start = max(0, len(last_tokens) - vocabulary.longest)
        for end in range(len(last_tokens), len(data) + 1):
            while data[min_start:end] not in token_prefixes:
                min_start += 1
            for start in range(min_start, end):
                token = data[start:end]
                if token in ranks and may_follow(last_tokens[start], token):
                    last_tokens.append(token)
                    break

    def truncate(self, length: int) -> None:
        """Truncate to the first `length` bytes, which need no re-encoding."""
        self.data = self.data[:length]
        del self.last[length + 1 :]

    def replace(self, start: int, end: int, replacement: bytes) -> None:
        """Replace `data[start:end]` with `replacement`, recomputing only entries near the edit.

        An entry looks back at most the maximum token length. Once that many consecutive entries
        after the edit match their old values, all remaining entries can be reused.
        """
        tail = self.data[end:]
        old_entries = self.last[end + 1 :]
        self.truncate(start)
        self.append(replacement)
        lookback = self.vocabulary.longest
        for offset in range(lookback, len(tail) + lookback, lookback):
            self.append(tail[offset - lookback : offset])
            if self.last[-lookback:] == old_entries[offset - lookback : offset]:
                self.data += tail[offset:]
                self.last += old_entries[offset:]
                return

    def ids(self) -> list[int]:
        """Return the token ids (ranks) that encode the whole string."""
        ranks = self.vocabulary.ranks
        token_ids = []
        end = len(self.data)
        while end:
            token = self.last[end]
            token_ids.append(ranks[token])
            end -= len(token)
        return token_ids[::-1]
