"""Writers for count tables, id lists and rankings, with exact read-back."""

__all__ = [
]
