"""Column expressions: text parsing grammars and text normalization."""
