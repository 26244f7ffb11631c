"""Column expressions: CIGAR blocks, exact rounding, barcode and path text rules."""
