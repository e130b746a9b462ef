"""Column expressions shared by the jobs: tokenizers, parsers, time helpers."""
