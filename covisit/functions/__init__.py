"""Column expressions: text formats of logs, pair files and served records; time math."""
