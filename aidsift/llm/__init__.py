"""Text corpus preparation for language model training.

Nothing else in aidsift imports this subpackage.
"""
