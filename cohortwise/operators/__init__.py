"""Operators that transform DataFrames or fit small models to them."""
