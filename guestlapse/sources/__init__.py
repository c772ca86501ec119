"""Readers and writers: Parquet tables, headered CSV exchange files and the versioned store."""
