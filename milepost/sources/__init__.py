"""I/O for Parquet tables, raw text files, CSV folders and temporary storage."""
