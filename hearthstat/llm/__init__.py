"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package.

Operators that decode text replace invalid UTF-8 bytes with U+FFFD. A Python task processes a few
megabytes of text at a time; a single larger document can need up to twenty times its size in memory.
"""
