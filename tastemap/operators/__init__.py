"""Composable operators that take DataFrames rather than data directories."""
