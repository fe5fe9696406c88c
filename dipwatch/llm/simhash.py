"""SimHash fingerprints of word windows and their multi-index keys, built from native SQL expressions.

Bit b of a fingerprint is the majority value of bit b across the window's word hashes (Charikar, 2002). The keys
follow multi-index hashing (Norouzi et al., "Fast Search in Hamming Space", 2012).
"""

from collections import defaultdict
from itertools import combinations, count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COUNTER_BITS = 6
LARGEST_WINDOW = 2**_COUNTER_BITS - 1
_WORDS_PER_LAYER = 21

BLOCKS = 4
_BLOCK_BITS = 64 // BLOCKS


def fingerprint_windows(windows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute the ``fingerprint`` of ``size`` word ``hashes`` from ``start``, keeping the integer ``passthrough_cols``.

    The size must be odd and at most ``LARGEST_WINDOW``. Each window is padded to that length with equal numbers of
    all-zero and all-one words. A tree of bitwise full adders then counts the set bits in all 64 positions at once,
    and the top bit of each count is the majority. This takes five operations per word, all in generated code.
    """
    word_exprs = (
        f"IF({i} < size, coalesce(hashes[start + {i}], 0), {-(i % 2)})"
        for i in range(LARGEST_WINDOW)
    )
    aliases = (f"bits_{i}" for i in count())
    cols_by_weight: dict[int, list[str]] = {}
    while _COUNTER_BITS - 1 not in cols_by_weight:
        layer = [(0, word_expr) for word_expr in islice(word_exprs, _WORDS_PER_LAYER)]
        for weight, pending in cols_by_weight.items():
            while len(pending) >= 3:
                a = pending.pop()
                b = pending.pop()
                c = pending.pop()
                layer += [
                    (weight, f"{a} ^ {b} ^ {c}"),
                    (weight + 1, f"{a} & {b} | {c} & ({a} ^ {b})"),
                ]
            layer += [(weight, _passthrough_expr(name)) for name in pending]
        cols_by_weight = defaultdict(list)
        select_exprs = [
            f"{_passthrough_expr(name)} AS {name}"
            for name in (*passthrough_cols, "start", "size")
        ]
        for (weight, expr), name in zip(layer, aliases):
            cols_by_weight[weight].append(name)
            select_exprs.append(f"{expr} AS {name}")
        windows = windows.selectExpr("hashes", *select_exprs)
    return windows.select(
        *passthrough_cols,
        "start",
        "size",
        F.col(cols_by_weight[_COUNTER_BITS - 1][0]).alias("fingerprint"),
    )


def _passthrough_expr(name: str) -> str:
    # Spark codegen splits a projection into its own method only if it references every input twice. A single method
    # for all layers would be too large for the JVM to compile.
    return f"{name} | {name}"


def probe_keys() -> Column:
    """Return one lookup key per block of a row's ``fingerprint``. Keys are specific to the window ``size``."""

    def block_key(block: int) -> Column:
        block_value = F.shiftrightunsigned(
            "fingerprint", block * _BLOCK_BITS
        ).bitwiseAND(2**_BLOCK_BITS - 1)
        return F.shiftleft(F.col("size") * BLOCKS + block, _BLOCK_BITS).bitwiseOR(
            block_value
        )

    return F.array(*map(block_key, range(BLOCKS)))


def index_keys(radius: int) -> Column:
    """Return keys that match at least one of the ``probe_keys`` of any fingerprint within Hamming distance ``radius``.

    Each block is indexed under all values within a per-block distance. These distances are chosen so that a
    fingerprint exceeding them in every block differs in at least ``radius + 1`` bits.
    """

    def neighbour_keys(block: int) -> Column:
        distances = range((radius - block) // BLOCKS + 1)
        masks = [
            sum(1 << bit for bit in bits)
            for dist in distances
            for bits in combinations(range(_BLOCK_BITS), dist)
        ]
        key = probe_keys()[block]
        return F.transform(
            F.from_json(F.lit(str(masks)), "array<long>"),
            lambda mask: key.bitwiseXOR(mask),
        )

    return F.concat(*map(neighbour_keys, range(BLOCKS)))
