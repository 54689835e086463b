"""Text operators for preparing language-model training data.

Each module holds one operator with its own interface; ``jobs`` binds them to
the ``documents``, ``pages``, ``labels``, ``benchmark`` tables. Nothing outside
this package imports it.
"""
