"""Batch byte-pair encoding (BPE) of words, using a trie to reuse work on shared prefixes.

If a token sequence is the BPE encoding of its own text, then so is every contiguous subsequence.
Conversely, a sequence is valid if all its adjacent pairs are (Berglund and van der Merwe, 2023).
The encoding of a prefix is therefore the encoding of a shorter prefix plus one token: the only
token that ends there and is compatible with the shorter prefix's last token. A depth-first
traversal of the trie tracks these last tokens, so each shared prefix is encoded only once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

# Sentinel token id for the position before the start of a word.
_START = -1
_PAIR_CACHE_SIZE = 1 << 18


class TrieEncoder:
    """BPE encoder for words of base symbols. ``word_end`` is the end-of-word token suffix."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ):
        self._rank_of: dict[tuple[int, int], int] = {}
        # Maps each merged token to (merge rank, left token, right token).
        self._origin: dict[int, tuple[int, int, int]] = {}
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        def is_final(token: str) -> bool:
            return bool(word_end) and token.endswith(word_end) and token != word_end

        reachable = {t for t in vocabulary if len(t) == 1 + is_final(t) * len(word_end)}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            # A merge never applies if an earlier merge crosses the boundary between its two parts.
            if left in reachable and right in reachable and self._stay_apart(*pair):
                self._rank_of[pair] = rank
                self._origin[vocabulary[left + right]] = (rank, *pair)
                reachable.add(left + right)
        self._inner = {t: vocabulary[t] for t in reachable if not is_final(t)}
        final_tokens = {
            t.removesuffix(word_end): vocabulary[t] for t in reachable if is_final(t)
        }
        self._final = final_tokens if word_end else self._inner

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word. Words must not be empty."""
        encodings = {}
        # Last token of each prefix on the current path and its length, indexed by prefix length.
        last_tokens, token_lengths = [_START], [0]
        for word, prefix_length in _walk_depth_first(_build_trie(set(words))):
            prefix_length = min(prefix_length, len(word) - 1, len(last_tokens) - 1)
            del last_tokens[prefix_length + 1 :], token_lengths[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                tokens = self._inner if end < len(word) else self._final
                for start in range(end - 1, -1, -1):
                    token = tokens.get(word[start:end])
                    if token is not None and self._may_follow(
                        last_tokens[start], token
                    ):
                        break
                else:
                    raise ValueError(f"the vocabulary cannot spell {word[end - 1]!r}")
                last_tokens.append(token)
                token_lengths.append(end - start)

            # Pop the word-final token, because longer words cannot reuse it as part of a prefix.
            reversed_tokens = [last_tokens.pop()]
            end = len(word) - token_lengths.pop()
            while end:
                reversed_tokens.append(last_tokens[end])
                end -= token_lengths[end]
            encodings[word] = reversed_tokens[::-1]
        return encodings

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether re-encoding the two tokens' symbols yields the same two tokens.

        Their merges are undone in reverse rank order. At each step, the two tokens at the boundary
        must not have a merge that takes priority over the one just undone.
        """
        rank_limit = float("inf")
        base_origin = (-1, _START, _START)
        while self._rank_of.get((left, right), rank_limit) >= rank_limit:
            left_rank, _, left_end = self._origin.get(left, base_origin)
            right_rank, right_start, _ = self._origin.get(right, base_origin)
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the boundary merge wins a tie.
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: set[str]) -> dict:
    """Build a nested-dict trie. The empty key ends a word; a one-word subtree is just that word."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) is not word:
            if isinstance(child, str):
                child = node[word[depth]] = {child[depth + 1 : depth + 2]: child}
            node, depth = child, depth + 1
    return root


def _walk_depth_first(root: dict) -> Iterator[tuple[str, int]]:
    """Yield each word in the trie with the depth the traversal backtracked to before reaching it."""
    stack, backtrack_depth = [iter(root.values())], 0
    while stack:
        child = next(stack[-1], None)
        if isinstance(child, dict):
            stack.append(iter(child.values()))
            continue
        if child is None:
            stack.pop()
        else:
            yield child, backtrack_depth
        backtrack_depth = len(stack) - 1
