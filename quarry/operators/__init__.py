"""DataFrame -> DataFrame building blocks. They know no table names."""
