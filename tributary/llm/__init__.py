"""Operators for building language-model training data from web-scale text.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with its
parameters documented; ``queries`` applies them to whole tables in one folder.
"""
