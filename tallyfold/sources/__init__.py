"""Readers and writers: text files, typed tables and JDBC databases."""
