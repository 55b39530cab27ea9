"""Returns analysis: most-returned products, return reasons and refund costs."""
