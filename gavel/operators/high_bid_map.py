"""What a run of bid calls does to the high bid, whatever it was before.

The bids of one auction depend on each other only through its high bid. So a
busy auction can be cut into slices of calls: each slice is first summed up
as a map from the high bid on entry to the one on exit, and chaining these
few maps gives every slice its entry value. Then all slices are judged at
the same time.

An automatic bid adds the increment, a valid amount replaces the high bid.
Over the possible entry values a slice is therefore a list of pieces, on each
of which the exit is either fixed or the entry plus a constant. Neighbouring
fixed exits lie less than an increment apart, as a bid that beats one by more
beats the others too, so the list stays short however long the slice is.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple


class Piece(NamedTuple):
    """Entries up to ``upto`` (None: all above the piece before) leave at ``value``, or at entry + ``value``."""

    upto: Decimal | None
    fixed: bool
    value: Decimal


class HighBidMap:
    """The map of the calls seen so far, for an auction with one cap and opening price."""

    def __init__(self, increment: Decimal, cap: Decimal | None, pieces: list[Piece] | None = None,
                 from_none: Decimal | None = None):
        self.increment, self.cap = increment, cap
        self.pieces = pieces or [Piece(None, False, Decimal(0))]
        # The exit for an auction that had no bid yet.
        self.from_none = from_none

    def add(self, amount: Decimal | None) -> None:
        """Take in one more call; an ``amount`` of None is an automatic bid."""
        if amount is not None and self.cap is not None and amount > self.cap:
            return
        pieces: list[Piece] = []
        below = None
        for piece in self.pieces:
            for new in self._after(piece, amount):
                if new.upto is not None and below is not None and new.upto <= below:
                    continue
                if pieces and pieces[-1][1:] == new[1:]:
                    pieces[-1] = new
                else:
                    pieces.append(new)
                below = new.upto
        self.pieces = pieces

    def _after(self, piece: Piece, amount: Decimal | None) -> tuple[Piece, ...]:
        """``piece`` once the call is judged: it may change only for its lower entries."""
        upto, fixed, value = piece
        if amount is None:
            limit = None if self.cap is None else self.cap - self.increment
            changed = value + self.increment
        else:
            limit, changed = amount - self.increment, amount
        if fixed:
            return (Piece(upto, True, changed) if limit is None or value <= limit else piece,)
        if limit is None:
            return (Piece(upto, False, changed),)
        edge = limit - value
        if upto is not None and upto <= edge:
            return (Piece(upto, amount is not None, changed),)
        return Piece(edge, amount is not None, changed), piece

    def exit(self, high: Decimal | None) -> Decimal | None:
        if high is None:
            return self.from_none
        piece = next(p for p in self.pieces if p.upto is None or high <= p.upto)
        return piece.value if piece.fixed else high + piece.value
