"""A Hilbert curve sort key that preserves spatial locality."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 28

# State transition table for the Hilbert curve. Entry 4 * state + 2 * (x bit) + (y bit) is
# 4 * (rank of that quadrant along the curve) + (state inside the quadrant).
_HILBERT_TRANSITIONS = (1, 4, 15, 8, 0, 14, 5, 9, 10, 13, 6, 3, 11, 7, 12, 2)


def hilbert_index(lon: str, lat: str) -> Column:
    """Return the index of a position on a global Hilbert curve, at a resolution of about 15 centimetres."""
    x, y = (
        f"floor(({degrees} + 180) / 360 * {(1 << _BITS) - 1})" for degrees in (lon, lat)
    )
    lookup_table = ",".join(
        str(_four_bit_transition(state, i, j))
        for state in range(4)
        for i in range(16)
        for j in range(16)
    )
    lookup_index = "(code & 3) * 256 + (shiftright(cell[0], k) & 15) * 16 + (shiftright(cell[1], k) & 15)"
    next_code = f"shiftleft(shiftright(code, 2), 10) + CAST(split('{lookup_table}', ',') AS array<int>)[int({lookup_index})]"
    final_code = (
        f"aggregate(sequence({_BITS - 4}, 0, -4), 0L, (code, k) -> {next_code})"
    )
    return F.expr(
        f"shiftright(transform(array(array({x}, {y})), cell -> {final_code})[0], 2)"
    )


def _four_bit_transition(code: int, x: int, y: int) -> int:
    """Apply ``_HILBERT_TRANSITIONS`` to four bits of each coordinate and return the combined entry."""
    for bit in (3, 2, 1, 0):
        code = (code >> 2 << 4) + _HILBERT_TRANSITIONS[
            4 * (code & 3) + 2 * (x >> bit & 1) + (y >> bit & 1)
        ]
    return code
