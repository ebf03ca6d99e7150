"""Catalog operators: DataFrame-to-DataFrame functions over a :class:`Catalog`."""
