"""Readers and writers: tables, text files, TSV files, counter outputs, the request store."""
