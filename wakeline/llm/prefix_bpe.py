"""Byte-pair encoding using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Of the tokens that match the end of a prefix, exactly one can therefore follow the
last token of the preceding bytes. A table of these last tokens determines the encoding of every
prefix, and its entries remain valid when later bytes are appended or changed.
"""

import base64
from functools import lru_cache
from itertools import pairwise

import ahocorasick

# Sentinel for the last token of the empty prefix.
_MISSING = -1


class Vocabulary:
    """A vocabulary loaded from a rank file (one Base64 token and rank per line). Ranks are ids."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._may_follow = lru_cache(maxsize=1 << 18)(self._stay_apart)

    def last_tokens(
        self, data: bytes, prefix_table: list[int] | None = None
    ) -> list[int]:
        """Return the last token of each prefix of ``data``, starting with the empty prefix.

        ``prefix_table`` is an existing table for a prefix of ``data``; its entries are reused.
        """
        table = list(prefix_table or [_MISSING])
        next_pos = len(table) - 1
        is_valid_pair = self._may_follow
        for end_pos, (token, length) in self._endings.iter(data.decode("latin-1")):
            if end_pos == next_pos and is_valid_pair(table[-length], token):
                table.append(token)
                next_pos += 1
        return table

    def read_off(self, table: list[int]) -> list[int]:
        """Backtrack through ``table`` and return the token ids of its longest prefix."""
        ids, end = [], len(table) - 1
        while end:
            ids.append(table[end])
            end -= len(self.tokens[table[end]])
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the two tokens' concatenated bytes yields the same pair."""
        expected = [self.tokens[token] for token in (left, right) if token != _MISSING]
        data = b"".join(expected)
        parts = [data[pos : pos + 1] for pos in range(len(data))]
        while merges := [
            (self.ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in self.ranks
        ]:
            pos = min(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == expected
