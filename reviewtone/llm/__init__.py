"""Operators that turn a raw text corpus into training data for language models.

Each module contains one operator or a shared helper; ``queries`` applies them to a folder of tables.
Operators read only their documented input columns, so extra columns cannot collide with internal ones.
"""
