"""Writers for text outputs, sharded exports and reports."""
