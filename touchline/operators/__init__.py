"""DataFrame -> DataFrame operators: parsers, quality checks and reports."""
