"""SQL expressions that encode sets of ids as bitmaps, one per block of 64 consecutive ids.

The encoding is exact for any ids. The denser the ids, the fewer rows a set needs.
"""


def id_to_block(id_expr: str) -> str:
    """Return a SQL expression for the id's block number."""
    return f"shiftright(bigint({id_expr}), 6)"


def id_to_bit(id_expr: str) -> str:
    """Return a SQL expression for the id's bit mask within its block."""
    return f"shiftleft(1L, int(bigint({id_expr}) & 63))"


def bitmap_to_ids(block: str, bitmap: str) -> str:
    """Return a SQL expression that decodes a block's ``bitmap`` into an array of ids."""
    return f"transform(filter(sequence(0, 63), n -> getbit({bitmap}, n) = 1), n -> shiftleft({block}, 6) + n)"
