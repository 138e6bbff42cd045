"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing and tokenisation.

Nothing else in the library depends on this package. Unless an operator documents otherwise, null text is treated
as empty, positions are zero-based, end-exclusive code point offsets, and every text is processed in full.
"""
