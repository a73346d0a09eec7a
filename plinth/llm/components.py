"""Connected components, as the text operators use them."""

from plinth.operators.components import connected_components

__all__ = ["connected_components"]
