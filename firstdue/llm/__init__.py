"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, score, mix, archive and tokenize documents. They build on the
library's general helpers, and nothing else in the library depends on them.
"""
