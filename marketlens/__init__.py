"""Returns, profit, stock, advertising and support analytics for multi-channel retail."""

__version__ = "0.1.0"
