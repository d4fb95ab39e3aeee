"""DataFrame operators: relational forms Spark lacks, set-based table changes and integrity checks."""
