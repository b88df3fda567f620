"""Pre-filter rows by id with a Bloom filter so that non-matching rows are not shuffled.

The filter is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each id sets a few bits in
one of a fixed number of 64-bit words. Only non-zero words are broadcast, so the filter is small for
few ids and bounded for any number. Beyond tens of millions of ids, the false positive rate rises,
which only sends more rows to the exact matching step downstream.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, pmod, xxhash64

N_WORDS = 1 << 21

_BITS_PER_ID = 3


def split_by_id_filter(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` may be in ``ids`` and rows that definitely are not.

    ``ids`` has a single column, in which null is treated as a regular id. All columns of ``docs``
    are preserved. For a given set of ids, rows with the same ``doc_id`` always go to the same side.
    """
    word_index, bitmask = _probe(ids[0])
    bloom_filter = ids.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    word_index, bitmask = _probe(docs["doc_id"])
    might_contain = (word_index == bloom_filter["word"]) & (
        bloom_filter["bits"].bitwiseAND(bitmask) == bitmask
    )
    return tuple(
        docs.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def _probe(doc_id: Column) -> tuple[Column, Column]:
    key = doc_id.cast("long")
    one = lit(1).cast("long")
    # shiftleft uses only the low six bits of the shift amount, so the hash needs no modulo.
    bits = [
        call_function("shiftleft", one, F.hash(key, lit(i)))
        for i in range(_BITS_PER_ID)
    ]
    return pmod(xxhash64(key), lit(N_WORDS)), reduce(lambda a, b: a.bitwiseOR(b), bits)
