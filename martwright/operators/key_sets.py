"""Filter a large table by key, using a Bloom filter to avoid shuffling the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.joins import semi_join, anti_join
from martwright.session import get_conf_bytes

# Each key sets a few bits in one 64-bit word. At this load the false positive rate is about 2%.
KEYS_PER_WORD = 6
BITS_PER_KEY = 5

# Size of one Bloom filter word in a broadcast table.
WORD_BYTES = 32


class KeySet:
    """A key set of any size, with a Bloom filter that prefilters a table during the scan.

    Only the filter is broadcast, never the keys, and its size is capped at the session's broadcast
    threshold. With too many keys for that size, :meth:`likely` returns more false positives, but
    exact results are unaffected. Duplicate keys are allowed, and comparisons are null-safe.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        """Build a filter sized for an approximate key ``count``, counting the keys if omitted."""
        threshold = get_conf_bytes(
            keys.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self._keys = keys.hint("merge")
        self._words = None
        self.count = count
        if threshold < WORD_BYTES:
            return
        self.count = count = max(keys.count() if count is None else count, 1)
        num_words = min(count // KEYS_PER_WORD + 1, threshold // WORD_BYTES)
        # A Bloom filter is most selective when about half of its bits are set.
        hash_indices = range(max(min(BITS_PER_KEY, 40 * num_words // count), 1))
        key_sql = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in keys.dtypes
        )
        self._word = f"pmod(xxhash64({key_sql}), {num_words})"
        self._mask = " | ".join(
            f"shiftleft(1L, (hash({key_sql}) >> {6 * n}) & 63)" for n in hash_indices
        )
        word_index = F.expr(self._word).alias("_word")
        self._words = F.broadcast(
            summarise(keys, [word_index], _bits=f"bit_or({self._mask})")
        )

    def likely(self, df: DataFrame) -> DataFrame:
        """Return rows that pass the Bloom filter, including false positives, without a shuffle."""
        return self._sifted(df, True)

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`likely` excludes, without a shuffle."""
        return self._sifted(df, False)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        return semi_join(self.likely(df), self._keys)

    def mistaken(self, df: DataFrame) -> DataFrame:
        """Return the false positives: rows in :meth:`likely` but not in :meth:`matching`."""
        return anti_join(self.likely(df), self._keys)

    def _sifted(self, df: DataFrame, should_pass: bool) -> DataFrame:
        if self._words is None:
            return df.where(F.lit(should_pass))
        probed = df.join(self._words, F.expr(f"{self._word} = _word"), "left")
        might_contain = f"(coalesce(_bits, 0) & ({self._mask})) = ({self._mask})"
        # Spark pushes semi and anti joins below other joins, which here would shuffle every row.
        # A no-op generator blocks the pushdown, because the join keys then come from its output.
        pushdown_barrier = f"inline(array(struct({', '.join(df.columns)})))"
        return probed.where(f"({might_contain}) = {should_pass}").selectExpr(
            pushdown_barrier
        )
