"""Tokenise text batches with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import counts_to_offsets, concat_ranges


@dataclass(frozen=True)
class TokenisedTexts:
    """Encoded texts: text ``i`` is the ``spellings`` at ``codes[offsets[i]:offsets[i + 1]]``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenisedTexts:
        """Split texts on ASCII whitespace without normalising. Null texts have no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets -= np.searchsorted(empty_idx, offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_idx), offsets)

    @classmethod
    def terms(cls, texts: pa.Array, *, keep_symbols: bool = False) -> TokenisedTexts:
        """Tokenise into lower-case NFKC alphanumeric terms, optionally keeping runs of symbols."""
        words = cls.split(texts)
        normalised = pc.utf8_lower(pc.utf8_normalize(words.spellings, "NFKC"))
        replacement = r" \0 " if keep_symbols else " "
        subtokens = cls.split(
            pc.replace_substring_regex(normalised, r"[^\pL\pM\pN]+", replacement)
        )
        counts = np.diff(subtokens.offsets)[words.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[words.codes], counts)]
        return cls(subtokens.spellings, codes, counts_to_offsets(counts)[words.offsets])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for every token. Different seeds give independent hashes."""
        vocabulary = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = map(xxhash.xxh3_64_intdigest, vocabulary, repeat(seed))
        return np.fromiter(digests, np.uint64, len(vocabulary))[self.codes]

    def where(self, mask: np.ndarray) -> TokenisedTexts:
        """Return the same texts with only the tokens selected by ``mask``."""
        return TokenisedTexts(
            self.spellings, self.codes[mask], counts_to_offsets(mask)[self.offsets]
        )

    def as_lists(self) -> pa.Array:
        """Return each text as a list of tokens."""
        return pa.LargeListArray.from_arrays(
            self.offsets, self.spellings.take(self.codes)
        )

    def joined(self, separator: str = " ") -> pa.Array:
        """Join each text's tokens into a single string."""
        return pc.binary_join(
            self.as_lists(), pa.scalar(separator, self.spellings.type)
        )
