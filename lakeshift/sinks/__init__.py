"""Writers: exports, batched table and JDBC loads, stacked extracts."""
