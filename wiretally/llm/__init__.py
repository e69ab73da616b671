"""Operators that turn a text corpus into training data. The core library does not require them."""
