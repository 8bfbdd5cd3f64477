"""Reusable operators that transform DataFrames or fit small statistics. None depends on a storage path."""
