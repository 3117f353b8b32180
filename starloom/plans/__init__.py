"""Dimensions, facts and sync jobs composed from the operators.

``masters``, ``purchasing``, ``inventory`` and ``maintenance`` hold pure
builders from source DataFrames to warehouse tables; ``sync`` holds the table
synchronisation policies; ``jobs`` and ``refresh`` wire them to extract
folders and versioned warehouse tables.
"""
