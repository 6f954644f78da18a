"""Jobs: compositions of operators that read a directory of tables."""
