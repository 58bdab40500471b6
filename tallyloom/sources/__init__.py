"""Storage I/O for ledger files, tables, exports and the warehouse."""
